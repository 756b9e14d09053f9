"""Aggregation of hash counts from blocks of documents into corpus-wide totals.

This is a grouped sum joined back to its input, using packed arrays instead of one row per hash.
Each sender range-partitions its counts into shards by hash. With many senders it becomes a tree
aggregation: each shard is pre-aggregated over a few hundred senders at a time, and the partial sums
are split into finer shards. Every group stays about the size of one block, regardless of key skew.
"""

import functools
import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

FAN_OUT = 512
# Maximum tasks per stage. Beyond this, each task processes more groups sequentially.
MAX_TASKS = 200_000
_GROUPS_PER_TASK = 4
MESSAGE_SCHEMA = "sender bigint, shard bigint, body binary"


def _pack(rows: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit columns, which works well for counts and sorted hashes."""
    byte_planes = np.ascontiguousarray(rows).view(np.uint8).T.copy()
    return bytes([rows.shape[1]]) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack(body: pa.BinaryScalar) -> np.ndarray:
    packed = body.as_buffer()
    byte_planes = np.frombuffer(pa.input_stream(packed[1:], "zstd").read(), np.uint8)
    return byte_planes.reshape(8 * packed[0], -1).T.copy().view(np.int64)


def build_shard_requests(
    sender: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Build one request per non-empty shard from sorted unsigned hashes and their count rows."""
    shard_ids, starts = np.unique(
        (hashes >> 32) * np.uint64(num_shards) >> 32, return_index=True
    )
    rows = np.column_stack([hashes.view(np.int64), counts])
    bodies = [
        _pack(rows[start:end])
        for start, end in itertools.pairwise([*starts, len(rows)])
    ]
    senders = pa.repeat(sender, len(shard_ids))
    return pa.table(
        {"sender": senders, "shard": shard_ids.view(np.int64), "body": bodies}
    )


def unpack_totals(replies: pa.Table) -> np.ndarray:
    """Unpack the totals from the replies to one sender, in the order of its hashes."""
    return np.concatenate([_unpack(body) for body in replies.sort_by("shard")["body"]])


class _ShardAccumulator:
    """Sums multiple senders' counts for one shard, by hash and fold."""

    def __init__(self, requests: pa.Table, folds: int) -> None:
        payloads = [_unpack(body) for body in requests["body"]]
        sizes, (hashes, *counts) = list(map(len, payloads)), np.concatenate(payloads).T
        hash_indices, self.hashes = pd.factorize(hashes.view(np.uint64))
        self._requests, self._folds = requests, folds
        self._own_folds = requests["sender"].to_numpy() % folds
        bin_indices = hash_indices * folds + np.repeat(self._own_folds, sizes)
        sums = [
            np.bincount(bin_indices, weights, len(self.hashes) * folds).astype(int)
            for weights in counts
        ]
        self.counts = np.column_stack(sums).reshape(len(self.hashes), -1)
        self._asked = np.split(hash_indices, np.cumsum(sizes[:-1], dtype=int))

    def passed_on(self, num_shards: int) -> pa.Table:
        """Build next-level requests from the partial sums, with the relay as their sender."""
        order = np.argsort(self.hashes)
        relay = self._requests["relay"][0]
        return build_shard_requests(
            relay, self.hashes[order], self.counts[order], num_shards
        )

    def replies(self, relay_replies: pa.Table | None = None) -> pa.Table:
        """Build a reply to each request from the local sums, or from the replies to `passed_on`."""
        if relay_replies is not None:
            self.counts[np.argsort(self.hashes)] = unpack_totals(relay_replies)
        by_fold = self.counts.reshape(len(self.hashes), self._folds, -1)
        totals = np.einsum("hfc->hc", by_fold)
        exclude_own_fold = self._folds > 1
        bodies = [
            _pack(totals[hash_indices] - exclude_own_fold * by_fold[hash_indices, fold])
            for hash_indices, fold in zip(self._asked, self._own_folds, strict=True)
        ]
        return self._requests.select(["sender", "shard"]).append_column(
            "body", pa.array(bodies)
        )


def aggregate_requests(
    requests: DataFrame,
    num_senders: int,
    num_shards: int,
    fan_out: int = FAN_OUT,
    folds: int = 1,
) -> DataFrame:
    """Sum counts across senders, numbered from 0, and return one reply per request.

    With multiple ``folds``, senders are assigned to folds round-robin, and each receives
    out-of-fold totals.
    """
    num_relays = math.ceil(num_senders / fan_out)
    make_accumulator = functools.partial(_ShardAccumulator, folds=folds)
    num_tasks = min(math.ceil(num_relays * num_shards / _GROUPS_PER_TASK), MAX_TASKS)

    def group_messages(
        messages: DataFrame, relay_expr: str, shard_expr: str
    ) -> GroupedData:
        """Group by relay and shard, partitioning round-robin because hashing would cause skew."""
        with_group_id = messages.withColumn(
            "group", expr(f"int({relay_expr} * {num_shards} + {shard_expr})")
        )
        return with_group_id.repartitionById(num_tasks, "group").groupBy("group")

    with_relay_id = requests.withColumn("relay", expr(f"sender DIV {fan_out}"))
    grouped_requests = group_messages(with_relay_id, "relay", "shard")
    if num_relays == 1:
        return grouped_requests.applyInArrow(
            lambda group: make_accumulator(group).replies(), MESSAGE_SCHEMA
        )
    split_factor = min(num_relays, fan_out)
    relay_requests = grouped_requests.applyInArrow(
        lambda group: make_accumulator(group).passed_on(num_shards * split_factor),
        MESSAGE_SCHEMA,
    )
    relay_replies = aggregate_requests(
        relay_requests, num_relays, num_shards * split_factor, fan_out
    )
    grouped_replies = group_messages(
        relay_replies, "sender", f"shard DIV {split_factor}"
    )
    return grouped_requests.cogroup(grouped_replies).applyInArrow(
        lambda group, replies: make_accumulator(group).replies(replies), MESSAGE_SCHEMA
    )
