"""Near-duplicate document detection using SimHash and a Gray-order hierarchical index.

Fingerprints are deduplicated before the search, then sharded so that any two within the Hamming
radius share at least one shard. Each shard is sorted by Gray rank and split into segments of
bounded size, which form the top-level nodes of its index. Spark prunes segment pairs whose common
bits already differ by more than the radius, and tasks search the subtrees of the remaining pairs.
A skewed shard is therefore spread across many tasks without capping the number of candidates.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    row_number,
    shiftleft,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tillbook.llm.columns import (
    HASH_BITS,
    ascii_lower,
    block_masks,
    shingle_starts,
    simhash_agg,
    extract_words,
)
from tillbook.llm.documents import join_document_results, document_key
from tillbook.llm.gray_index import find_spanning_edges
from tillbook.operators.bloom import filter_bloom_matches, filter_bloom_misses
from tillbook.operators.frames import named
from tillbook.operators.graphs import connected_components
from tillbook.operators.relational import skew_safe_join
from tillbook.operators.running import with_row_number
from tillbook.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENT_SIZE = 1 << 14
_TYPICAL_SHARD_SIZE = 256


def compute_simhash_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each document's SimHash and return ``(document, repeats, fingerprint)`` rows.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Texts
    are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    produces one shingle, and a text with no words has fingerprint 0.
    """
    positions = docs.select(
        document_key(), extract_words(ascii_lower("text")).alias("words")
    ).select("*", explode(shingle_starts("words", shingle_words)).alias("at"))
    shingle = concat_ws(
        " ", *(get("words", col("at") + i) for i in range(shingle_words))
    )
    weighted_hashes = positions.select(
        "document.*",
        "at",
        xxhash64(shingle).alias("hash"),
        (size("words") > 0).cast("int").alias("weight"),
    )
    return (
        weighted_hashes.groupBy("doc_id", "text_hash")
        .agg(
            *named(
                repeats=count_if(col("at") == 0),
                fingerprint=simhash_agg("hash", "weight"),
            )
        )
        .select(
            struct("doc_id", "text_hash").alias("document"), "repeats", "fingerprint"
        )
    )


def gray_rank(fingerprint: Column) -> Column:
    """Return a sort key that puts fingerprints in reflected Gray code order."""
    shifts = array(*(lit(1 << power) for power in range(6)))
    rank = aggregate(
        shifts,
        fingerprint,
        lambda acc, shift: acc.bitwiseXOR(
            call_function("shiftrightunsigned", acc, shift)
        ),
    )
    return rank.bitwiseXOR(shiftleft(lit(1).cast("bigint"), 63))


def choose_block_count(
    num_fingerprints: int, radius: int, segment_size: int = SEGMENT_SIZE
) -> int:
    """Return the minimum block count at which each shard key's fingerprints fit in one segment.

    Assumes unrelated fingerprints. More blocks give longer keys, but replicate each fingerprint to
    more shards. At the default radius, four blocks handle up to 250 million fingerprints, five up
    to 200 billion, and six beyond that.
    """
    key_bits = math.log2(max(4 * num_fingerprints / segment_size, 1))
    return max(radius + 1, math.ceil(radius * HASH_BITS / (HASH_BITS - key_bits)))


def _build_segments(
    distinct_fingerprints: DataFrame, radius: int, segment_size: int
) -> DataFrame:
    """Shard fingerprints into Gray-ordered segments and record each segment's common bits."""
    fingerprint = col("fingerprint")
    num_fingerprints = distinct_fingerprints.count()
    num_blocks = choose_block_count(num_fingerprints, radius, segment_size)
    num_shards = max(
        1,
        math.ceil(
            num_fingerprints * math.comb(num_blocks, radius) / _TYPICAL_SHARD_SIZE
        ),
    )
    shard_ids = transform(
        block_masks(num_blocks, radius),
        lambda mask: pmod(
            xxhash64(mask, fingerprint.bitwiseAND(mask)), lit(num_shards)
        ),
    )
    sharded = distinct_fingerprints.select(
        fingerprint,
        gray_rank(fingerprint).alias("rank"),
        explode(array_distinct(shard_ids)).alias("shard"),
    )
    members = sort_array(collect_list(struct("rank", fingerprint)))["fingerprint"]
    return (
        with_row_number(sharded, "place", order=["rank"], groups=["shard"], start=0)
        .groupBy("shard", floor(col("place") / segment_size).alias("segment"))
        .agg(
            members.alias("members"),
            bit_and(fingerprint).alias("pattern"),
            bitwise_not(bit_and(fingerprint).bitwiseXOR(bit_or(fingerprint))).alias(
                "mask"
            ),
        )
    )


def _pair_segments(segments: DataFrame, radius: int) -> DataFrame:
    """Return the candidate segment pairs as ``(members, queries)`` rows.

    Each segment appears once with null ``queries``, and once for each later segment in its shard
    that could contain a match within ``radius``.
    """
    summaries = segments.drop("members")
    other_summaries = summaries.filter(col("segment") > 0).toDF(
        "shard", "other", "other_pattern", "other_mask"
    )
    min_distance = expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
    candidate_pairs = summaries.join(other_summaries, "shard").filter(
        (col("segment") < col("other")) & (min_distance <= radius)
    )
    segment_members = segments.select("shard", "segment", "members")
    cross_segment_pairs = (
        candidate_pairs.select("shard", "segment", "other")
        .join(segment_members.toDF("shard", "other", "queries"), ["shard", "other"])
        .join(segment_members, ["shard", "segment"])
        .select("members", "queries")
    )
    return cross_segment_pairs.unionByName(
        segments.select("members"), allowMissingColumns=True
    )


def _search_segments(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_uint64(scalar: pa.ListScalar) -> np.ndarray | None:
        return scalar.values.to_numpy().view(np.uint64) if scalar.is_valid else None

    for batch in batches:
        for members, queries in zip(batch["members"], batch["queries"], strict=True):
            endpoints = find_spanning_edges(
                to_uint64(members), to_uint64(queries), radius
            )
            yield pa.record_batch(
                [vertices.view(np.int64) for vertices in endpoints], ["a", "b"]
            )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_size: int = SEGMENT_SIZE,
) -> DataFrame:
    """Add ``group``, the minimum ``fingerprint`` in each row's connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``.
    """
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    segments = materialize(
        _build_segments(distinct_fingerprints, max_distance, segment_size)
    )
    edges = _pair_segments(segments, max_distance).mapInArrow(
        functools.partial(_search_segments, max_distance), "a bigint, b bigint"
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    grouped = skew_safe_join(
        fingerprints.drop("group"), components, ["fingerprint"], "left"
    )
    return grouped.withColumn("group", coalesce("group", "fingerprint"))


def _build_group_members(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(compute_simhash_fingerprints(docs, shingle_words))
    return materialize(group_fingerprints(fingerprints, max_distance))


def _select_representatives(members: DataFrame) -> DataFrame:
    sort_key = struct(col("document.doc_id").isNull(), "document")
    return members.groupBy("group").agg(F.min(sort_key)["document"].alias("document"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add each row's ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in its group.

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    ``max_distance``. Null and empty texts have fingerprint 0 and are matched like any other text.
    Rows with a null or duplicate ID are grouped by their own text; ``component_id`` is null only
    if every ID in the group is null.

    All input rows are preserved, including duplicates. Existing columns are kept unless
    overwritten by an output column. Empty input returns an empty DataFrame.
    """
    members = _build_group_members(docs, shingle_words, max_distance)
    component_ids = _select_representatives(members).select(
        "group", col("document.doc_id").alias("component_id")
    )
    return join_document_results(
        docs, skew_safe_join(members, component_ids, ["group"]).drop("group", "repeats")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `group_near_duplicates`.

    The row with the minimum ``doc_id`` is kept, with nulls ordered last. Ties are broken by text
    hash and then by the remaining columns, so the result is deterministic. A Bloom filter lets
    rows that need no deduplication bypass the shuffle.
    """
    members = _build_group_members(docs, shingle_words, max_distance)
    representatives = materialize(_select_representatives(members))
    duplicates = members.join(representatives, "document", "left_anti")
    duplicate_keys = materialize(
        duplicates.unionByName(members.filter("repeats > 1")).select("document")
    )
    keyed_rows = docs.select(document_key(), struct("*").alias("row"))
    dedup_window = Window.partitionBy("document").orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduplicated_rows = (
        filter_bloom_matches(keyed_rows, "document", duplicate_keys)
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .join(representatives, "document", "left_semi")
    )
    passthrough_rows = filter_bloom_misses(keyed_rows, "document", duplicate_keys)
    return passthrough_rows.select("row.*").union(deduplicated_rows.select("row.*"))
