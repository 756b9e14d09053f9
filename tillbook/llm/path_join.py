"""Expand the upper levels of chosen-path trees in Spark until tasks can search nodes locally.

Only ``(node, id, group)`` rows are passed between levels, and a node is pruned once all its members
are known to be in one group. An oversized node is never collected into a single task. Instead, its
members are compared with a pivot in their own partitions, which merges large sets of
near-duplicates into one group, and then descend further. Once the members outside the largest group
fit in a few blocks, those blocks are compared with each other and with the largest group's blocks.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.batches import map_text_batches
from tillbook.llm.chosen_path import NodeSearch, ChosenPathTrees
from tillbook.llm.minhash import ShingleSets, build_shingle_sets, unpack_signatures
from tillbook.operators.frames import named
from tillbook.operators.relational import first_per_key, skew_safe_join
from tillbook.storage import materialize

BLOCK_BYTES = 1 << 19
# Limits how many tiles a member is replicated to, excluding pairings with the largest group.
_MOST_OUTER_BLOCKS = 16
# Estimated size of a member excluding its text. This also bounds the member count per block.
MEMBER_OVERHEAD_BYTES = 2 << 10
_LEVELS_PER_SHUFFLE = 4
# Members still sharing a node at this depth are unlikely to split, so compare all their blocks.
_MAX_DEPTH = 32
_EDGE_SCHEMA = "a bigint, b bigint"
_MOVE_SCHEMA = "id bigint, old_group bigint, group bigint, nodes array<bigint>"


@dataclass(frozen=True)
class SimilarityMatcher:
    """Executor-side matching logic. Compares signatures only if ``shingle_words`` is unset."""

    trees: ChosenPathTrees
    shingle_words: int | None = None

    def finish(self, depth: int, tile: pa.Table) -> pa.Table:
        """Search the node's subtree for a tile and return spanning edges.

        There are fewer edges than members, but they connect the same groups as all the matches.
        """
        groups = tile["group"].to_numpy()
        shingle_sets = None
        if self.shingle_words:
            shingle_sets = ShingleSets(
                build_shingle_sets(tile["text"].combine_chunks(), self.shingle_words)
            )
        searcher = NodeSearch(
            self.trees,
            groups,
            unpack_signatures(tile["signature"].combine_chunks()),
            shingle_sets,
        )
        searcher.search(tile["node"][0].as_py() % 2**64, depth)
        is_merged = searcher.groups != groups
        return pa.table({"a": groups[is_merged], "b": searcher.groups[is_merged]})

    def branch(
        self, depth: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each member's next ``nodes`` and its ``group``, updated if it matches a pivot."""
        for batch in batches:
            signatures = unpack_signatures(batch["signature"])
            groups = batch["group"].to_numpy().copy()
            if "pivot_group" in batch.column_names:
                matched_indices = self._linked_to_pivot(batch, signatures)
                groups[matched_indices] = batch["pivot_group"].to_numpy()[
                    matched_indices
                ]
            start_nodes = batch["node"].to_numpy().view(np.uint64)
            nodes, row_indices = self.trees.descend(
                start_nodes, signatures, depth, _LEVELS_PER_SHUFFLE
            )
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            next_nodes = pa.ListArray.from_arrays(offsets, nodes.view(np.int64))
            columns = [batch["id"], batch["group"], groups, next_nodes]
            yield pa.record_batch(columns, ["id", "old_group", "group", "nodes"])

    def _linked_to_pivot(
        self, batch: pa.RecordBatch, signatures: np.ndarray
    ) -> list[int]:
        may_match = self.trees.may_link(
            signatures, unpack_signatures(batch["pivot_signature"])
        )
        in_other_group = batch["group"].to_numpy() != batch["pivot_group"].to_numpy()
        candidate_indices = np.flatnonzero(may_match & in_other_group)
        if not self.shingle_words or not len(candidate_indices):
            return candidate_indices.tolist()
        pivots = batch["pivot"].to_numpy()[candidate_indices]
        matched_indices = []
        for pivot in np.unique(pivots):
            member_indices = candidate_indices[pivots == pivot]
            texts = [
                batch["pivot_text"].take(member_indices[:1]),
                batch["text"].take(member_indices),
            ]
            shingle_sets = ShingleSets(
                build_shingle_sets(pa.concat_arrays(texts), self.shingle_words)
            )
            similarities = shingle_sets.similarities(
                0, np.arange(1, len(member_indices) + 1)
            )
            matched_indices += member_indices[
                similarities >= self.trees.threshold
            ].tolist()
        return matched_indices


def _estimate_member_bytes() -> Column:
    return (coalesce(octet_length("text"), lit(0)) + MEMBER_OVERHEAD_BYTES).alias(
        "weight"
    )


def _find_unresolved_nodes(
    frontier: DataFrame, weights: DataFrame, leaf_size: int, block_bytes: int
) -> DataFrame:
    """Return the rows of nodes that contain multiple groups, with each node's block counts.

    ``outer_blocks`` is the block count for members outside the ``largest`` group. Small nodes with
    identical members, which different trees often produce, are deduplicated.
    """
    node_status = frontier.groupBy("node").agg(
        (F.min("group") < F.max("group")).alias("is_open")
    )
    unresolved = skew_safe_join(
        frontier, node_status.filter("is_open"), ["node"], "left_semi"
    )
    unresolved = materialize(unresolved.join(weights, "id"))
    group_stats = unresolved.groupBy("node", "group").agg(
        *named(size=count("*"), weight=F.sum("weight"), checksum=bit_xor("id")),
        min_by("id", xxhash64("node", "id")).alias("pivot"),
    )
    pivot_hash = xxhash64("node", "pivot")
    node_size = F.sum("size")
    max_group_bytes = F.max("weight")
    # For small nodes with very long texts, increase the block size instead of the block count.
    max_blocks = least(node_size, when(node_size <= leaf_size, _MOST_OUTER_BLOCKS))
    node_stats = group_stats.groupBy("node").agg(
        *named(
            content=when(node_size <= leaf_size, bit_xor("checksum")).otherwise(
                col("node")
            ),
            largest=max_by("group", struct("weight", "group")),
            inner_blocks=least(ceil(max_group_bytes / block_bytes), node_size),
            outer_blocks=least(
                ceil((F.sum("weight") - max_group_bytes) / block_bytes), max_blocks
            ),
            size=node_size,
            pivot=min_by("pivot", pivot_hash),
            pivot_group=min_by("group", pivot_hash),
        )
    )
    distinct_nodes = first_per_key(node_stats, ["content"], ["node"]).drop("content")
    return materialize(
        skew_safe_join(unresolved.drop("weight"), distinct_nodes, ["node"])
    )


def _assign_tiles(node_members: DataFrame) -> DataFrame:
    """Hash members into blocks and pair each outer block with every other block in a ``tile``."""
    num_outer = col("outer_blocks")
    num_inner = col("inner_blocks")
    member_hash = xxhash64("id", "node")
    is_inner = col("group") == col("largest")
    block_id = when(is_inner, num_outer + pmod(member_hash, num_inner)).otherwise(
        pmod(member_hash, num_outer)
    )
    last_block_id = when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1
    other_block_ids = array_remove(
        sequence(lit(0).cast("bigint"), last_block_id), block_id
    )
    replicated = node_members.select(
        "node",
        "id",
        "group",
        block_id.alias("block"),
        explode(other_block_ids).alias("other"),
    )
    tile_id = xxhash64(least("block", "other"), greatest("block", "other"))
    return replicated.select("node", tile_id.alias("tile"), "id", "group")


def _find_edges_in_tiles(
    node_members: DataFrame, members: DataFrame, matcher: SimilarityMatcher, depth: int
) -> DataFrame:
    tiles = skew_safe_join(_assign_tiles(node_members), members, ["id"]).groupBy(
        "node", "tile"
    )
    return tiles.applyInArrow(lambda tile: matcher.finish(depth, tile), _EDGE_SCHEMA)


def _expand_frontier(
    frontier: DataFrame, matcher: SimilarityMatcher, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the next frontier and the edges found by pivot comparisons."""
    updates = materialize(
        map_text_batches(
            frontier, functools.partial(matcher.branch, depth), _MOVE_SCHEMA
        )
    )
    pivot_edges = updates.filter("old_group != group").select(
        *named(a=updates.old_group, b=updates.group)
    )
    return updates.select(explode("nodes").alias("node"), "id", "group"), pivot_edges


def find_spanning_edges(
    members: DataFrame, matcher: SimilarityMatcher, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(a, b)`` ID pairs with the same connected components as all matches in the trees.

    ``members`` must be a materialized table of distinct ``(id, signature, text)`` rows. If it also
    has a ``node`` column, only members of the same node are compared. Each task holds two blocks
    of about ``block_bytes`` each.
    """
    initial_members = members.withColumn("group", col("id"))
    depth = 0
    edge_dfs = []
    if "node" in members.columns:
        frontier = initial_members.select("node", "id", "group")
    else:
        frontier, _ = _expand_frontier(
            initial_members.withColumn("node", lit(0).cast("bigint")), matcher, depth
        )
        depth += _LEVELS_PER_SHUFFLE
    members = members.select("id", "signature", "text")
    leaf_size = matcher.trees.leaf_size
    while True:
        unresolved = _find_unresolved_nodes(
            frontier,
            members.select("id", _estimate_member_bytes()),
            leaf_size,
            block_bytes,
        )
        is_oversized = (col("outer_blocks") > _MOST_OUTER_BLOCKS) & lit(
            depth < _MAX_DEPTH
        )
        edge_dfs.append(
            _find_edges_in_tiles(
                unresolved.filter(~is_oversized), members, matcher, depth
            )
        )
        oversized = unresolved.filter(is_oversized).select(
            "node", "id", "group", "pivot", "pivot_group"
        )
        if oversized.isEmpty():
            return functools.reduce(DataFrame.unionByName, edge_dfs)
        pivots = members.toDF("pivot", "pivot_signature", "pivot_text")
        pivot_pairs = skew_safe_join(
            skew_safe_join(oversized, members, ["id"]), pivots, ["pivot"]
        )
        frontier, pivot_edges = _expand_frontier(pivot_pairs, matcher, depth)
        edge_dfs.append(pivot_edges)
        depth += _LEVELS_PER_SHUFFLE
