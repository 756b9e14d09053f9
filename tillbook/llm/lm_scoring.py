"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

The target and background n-gram models share the full corpus vocabulary and use the same order,
smoothing and training size. Their counts are exact and unpruned, so they are too large to
broadcast. Instead, texts are hash-partitioned, and the partition count scales with the corpus to
keep partition size stable. A block holds one fold's texts within a partition. Each block counts
its distinct n-grams, fetches their out-of-fold totals from `count_totals`, and scores its texts.
"""

import functools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    expr,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from tillbook.functions import null_as_false
from tillbook.llm.batches import hash_words, map_text_batches, iter_text_batches
from tillbook.llm.columns import to_valid_utf8
from tillbook.llm.count_totals import (
    FAN_OUT,
    MAX_TASKS,
    MESSAGE_SCHEMA,
    aggregate_requests,
    build_shard_requests,
    unpack_totals,
)
from tillbook.llm.documents import join_document_results
from tillbook.llm.folds import assign_folds, with_bands
from tillbook.llm.pieces import PreTokenizer
from tillbook.operators.relational import skew_safe_join
from tillbook.storage import materialize

NGRAM_ORDER = 2
# Weight of the next lower-order estimate, expressed as a pseudo-count of context observations.
BACKOFF_WEIGHT = 100.0
BLOCK_BYTES = 3 << 20
NUM_FOLDS = 8
_START_TOKEN = 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOSS_SCHEMA = (
    "document bigint, n_tokens bigint, target_bits double, background_bits double"
)


def _hash_tokens(
    tokenizer: PreTokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased words, numbers and symbols, and each text's token count."""
    tokens, offsets = tokenizer.split(pc.utf8_lower(texts))
    return hash_words(pc.ascii_ltrim(tokens.view(pa.large_string()), " ")), np.diff(
        offsets
    )


class _NGrams(NamedTuple):
    """A block's distinct n-gram hashes of one length, and the hash index for each end position."""

    at_place: np.ndarray
    hashes: np.ndarray


class _NGramBlock:
    """The n-grams of a block's documents, for every length from 0 to the model order.

    Each document is prefixed with a start token, so an n-gram's context is the (n-1)-gram ending
    at the previous position. The single n-gram of length 0 counts all positions.
    """

    def __init__(self, docs: pa.Table, order: int) -> None:
        tokenizer = PreTokenizer()
        token_batches = [
            _hash_tokens(tokenizer, batch["text"])
            for batch in iter_text_batches(docs.to_batches())
        ]
        tokens, self.sizes = map(np.concatenate, zip(*token_batches, strict=True))
        tokens = np.insert(tokens, np.cumsum(self.sizes) - self.sizes, _START_TOKEN)
        self.rows = np.repeat(np.arange(len(docs)), self.sizes + 1)
        self.is_start = np.diff(self.rows, prepend=-1) > 0
        self.in_target = docs["is_target"].to_numpy()[self.rows]
        hashes = np.zeros_like(tokens)
        self.grams = [_NGrams(*pd.factorize(hashes))]
        for length in range(1, order + 1):
            context = np.roll(hashes, 1) * ~self.is_start
            hashes = (context + np.uint64(length)) * _HASH_MULTIPLIER + tokens
            self.grams.append(_NGrams(*pd.factorize(hashes)))
        self.hashes = np.concatenate([ngrams.hashes for ngrams in self.grams])
        self.by_hash = np.argsort(self.hashes)

    def counts(self, positions: np.ndarray | slice) -> np.ndarray:
        """Count occurrences of each n-gram ending at ``positions``, ordered by hash."""
        counts = [
            np.bincount(indices[positions], minlength=len(hashes))
            for indices, hashes in self.grams
        ]
        return np.concatenate(counts)[self.by_hash]

    def at_places(self, totals: np.ndarray) -> Iterator[np.ndarray]:
        """For each length, yield the total count of the n-gram ending at each position."""
        ranks = np.empty_like(self.by_hash)
        ranks[self.by_hash] = np.arange(len(ranks))
        for indices, hashes in self.grams:
            yield totals.take(ranks.take(indices))
            ranks = ranks[len(hashes) :]


def _split_by_sender(table: pa.Table) -> Iterator[pa.Table]:
    return (
        table.filter(pc.field("sender") == sender)
        for sender in np.unique(table["sender"])
    )


def _count_ngrams(order: int, num_shards: int, partition: pa.Table) -> pa.Table:
    def build_block_requests(docs: pa.Table) -> pa.Table:
        block = _NGramBlock(docs, order)
        counts = np.column_stack(
            [block.counts(block.in_target), block.counts(slice(None))]
        )
        return build_shard_requests(
            docs["sender"][0], block.hashes[block.by_hash], counts, num_shards
        )

    return pa.concat_tables(map(build_block_requests, _split_by_sender(partition)))


def _compute_losses(
    vocabulary_size: int,
    backoff_weight: float,
    by_length: Iterator[np.ndarray],
    share: float,
) -> np.ndarray:
    """Return the expected loss in bits per position for a model trained on a random sample.

    ``share`` is the fraction of counted positions sampled. Scaling the counts alone would give a
    large corpus far better coverage of rare n-grams than a small one, so the loss for each length
    is weighted by the probability that the n-gram is missing from the sample.
    """
    context_counts = next(by_length)
    log_miss_prob = math.log1p(-share) if share < 1 else -100.0
    token_prob, weight, prev_seen_prob, cases = (
        1 / vocabulary_size,
        vocabulary_size,
        1,
        [],
    )
    for counts in by_length:
        denominator, seen_prob = np.roll(context_counts, 1) * share + weight, -np.expm1(
            counts * log_miss_prob
        )
        cases.append((prev_seen_prob - seen_prob, token_prob))
        cases = [
            (case_prob, backoff_prob * weight / denominator)
            for case_prob, backoff_prob in cases
        ]
        token_prob = (
            counts * share / np.maximum(seen_prob, 1e-30) + weight * token_prob
        ) / denominator
        context_counts, weight, prev_seen_prob = counts, backoff_weight, seen_prob
    return -sum(
        case_prob * np.log2(prob)
        for case_prob, prob in [*cases, (prev_seen_prob, token_prob)]
    )


def _score_partition(
    order: int, loss_fn: Callable, partition: pa.Table, replies: pa.Table
) -> pa.Table:
    def score_block(docs: pa.Table, block_replies: pa.Table) -> pa.Table:
        block = _NGramBlock(docs, order)
        totals = unpack_totals(block_replies).T.astype(np.float32, order="C")
        target_size, background_size = totals.max(axis=1).tolist()
        sample_fractions = (1, target_size / max(background_size, 1))
        losses = (
            np.bincount(
                block.rows, loss_fn(block.at_places(counts), fraction) * ~block.is_start
            )
            for counts, fraction in zip(totals, sample_fractions, strict=True)
        )
        column_names = ["document", "n_tokens", "target_bits", "background_bits"]
        return pa.table([docs["document"], block.sizes, *losses], column_names)

    return pa.concat_tables(
        map(score_block, _split_by_sender(partition), _split_by_sender(replies))
    )


def _extract_distinct_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct tokens, preceded by a start token row holding its byte size."""
    tokenizer = PreTokenizer()
    for batch in batches:
        tokens = np.insert(
            pd.unique(_hash_tokens(tokenizer, batch["text"])[0]), 0, _START_TOKEN
        )
        byte_counts = np.zeros(len(tokens), np.int64)
        byte_counts[0] = batch.nbytes
        yield pa.record_batch({"token": tokens.view(np.int64), "bytes": byte_counts})


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each task so heavily duplicated texts do not skew the shuffle."""
    seen_keys = set()
    for batch in batches:
        keys = batch["document"].to_pylist()
        new_indices = {
            key: index for index, key in enumerate(keys) if key not in seen_keys
        }
        seen_keys.update(new_indices)
        yield batch.take(pa.array(new_indices.values(), pa.int64()))


def _partition_texts(
    texts: DataFrame, target_ids: DataFrame, num_partitions: int, folds: int
) -> DataFrame:
    """Return distinct ``(part, document, text, is_target, sender)`` rows, shuffling texts once."""
    distinct_ids = target_ids.select(
        col("doc_id").cast(texts.schema["doc_id"].dataType)
    ).distinct()
    doc_bands = materialize(with_bands(texts).drop("text"))
    target_docs = (
        skew_safe_join(doc_bands, distinct_ids, ["doc_id"], "left_semi")
        .select("document")
        .distinct()
    )
    doc_metadata = assign_folds(doc_bands, folds).unionByName(
        target_docs.withColumn("is_target", lit(True)), allowMissingColumns=True
    )
    texts = texts.select("document", "text")
    return (
        map_text_batches(texts, _deduplicate_within_partition, texts.schema)
        .unionByName(doc_metadata, allowMissingColumns=True)
        .withColumn("part", pmod("document", lit(num_partitions)).cast("int"))
        .repartitionById(min(num_partitions, MAX_TASKS), "part")
        .groupBy("part", "document")
        .agg(
            F.max("text").alias("text"),
            null_as_false(bool_or("is_target")).alias("is_target"),
            (col("part").cast("bigint") * folds + F.max("fold")).alias("sender"),
        )
    )


def score_documents(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = NGRAM_ORDER,
    backoff_weight: float = BACKOFF_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add ``n_tokens``, ``target_entropy``, ``background_entropy`` and ``entropy_difference``.

    The target model is trained on texts whose ID is in ``target_ids``. The background model counts
    all texts and reports the expected loss for a sample the same size as the target set. Entropies
    are in bits per token; a lower difference means the text is more similar to the target set.

    Identical texts are counted once and get the same score. A text and its near-duplicates are
    assigned to one of ``folds`` folds and scored out-of-fold, so neither target membership nor
    duplication improves a score. The target set should therefore have at least a few dozen texts.

    Unigrams use add-one smoothing, and higher orders are interpolated with lower ones. Null and
    empty texts have no tokens and null entropies. Null IDs never match the target set. If the
    other folds contain no target texts, the difference is 0.

    All input rows are preserved, including duplicates. Existing columns are kept unless
    overwritten by an output column. Empty input returns an empty DataFrame.
    """
    if order < 1 or backoff_weight <= 0 or min(fan_out, folds) < 2:
        raise ValueError(
            "order and backoff_weight must be positive, fan_out and folds at least 2"
        )
    join_key = xxhash64(to_valid_utf8()).alias("document")
    texts = docs.select("doc_id", join_key, to_valid_utf8().alias("text"))
    vocabulary_size, total_bytes = (
        map_text_batches(
            texts.select("text"), _extract_distinct_tokens, "token bigint, bytes bigint"
        )
        .agg(approx_count_distinct("token", 0.02), F.sum("bytes"))
        .first()
    )
    num_partitions = max(math.ceil((total_bytes or 0) / (block_bytes * folds)), 1)
    partitioned = _partition_texts(texts, target_ids, num_partitions, folds)
    num_shards = min(num_partitions * folds, fan_out)
    requests = partitioned.groupBy("part").applyInArrow(
        lambda p: _count_ngrams(order, num_shards, p), MESSAGE_SCHEMA
    )
    replies = (
        aggregate_requests(requests, num_partitions * folds, num_shards, fan_out, folds)
        .withColumn("part", expr(f"int(sender DIV {folds})"))
        .repartitionById(min(num_partitions, MAX_TASKS), "part")
    )
    loss_fn = functools.partial(_compute_losses, vocabulary_size, backoff_weight)
    losses = (
        partitioned.groupBy("part")
        .cogroup(replies.groupBy("part"))
        .applyInArrow(
            lambda left, right: _score_partition(order, loss_fn, left, right),
            _LOSS_SCHEMA,
        )
    )
    target_entropy = try_divide("target_bits", "n_tokens")
    background_entropy = try_divide("background_bits", "n_tokens")
    scores = losses.select(
        "document",
        "n_tokens",
        target_entropy.alias("target_entropy"),
        background_entropy.alias("background_entropy"),
        (target_entropy - background_entropy).alias("entropy_difference"),
    )
    return join_document_results(docs, scores, join_key)
