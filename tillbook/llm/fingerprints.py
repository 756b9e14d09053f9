"""SimHash fingerprints and Hamming-distance search (Manku et al., 2007) using the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillbook.functions import ColumnOrName
from tillbook.llm.columns import (
    HASH_BITS,
    hamming_distance,
    block_masks,
    let,
    shingle_starts,
    simhash_agg,
    extract_words,
)
from tillbook.llm.documents import join_document_results, document_key
from tillbook.operators.relational import skew_safe_join
from tillbook.storage import materialize

TERM_WORDS = 3
HAMMING_RADIUS = 3
NUM_BLOCKS = 6
TILE_SIZE = 1024
# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF"
_WORD_PATTERN = rf"[a-z0-9\u00AA-\u0DFF\u0E80-\u1FFF\u2070-\u2FFF\uA000-\x{{10FFFF}}]+|[{_UNSPACED_SCRIPT_RANGES}]"
# Use integer weights so that sums do not depend on aggregation order.
_WEIGHT_UNIT = 16


def _weighted_terms(df: DataFrame, keys: Sequence[str], shingle_size: int) -> DataFrame:
    """Return each text's distinct terms as ``hash`` and ``weight``, counted without a shuffle."""

    def hash_shingles(words: Column) -> Column:
        return transform(
            shingle_starts(words, shingle_size),
            lambda start: xxhash64(
                *(get(words, start + i) for i in range(shingle_size))
            ),
        )

    hashes, run_idx = col("hashes"), col("at")
    run_ends = F.filter(
        shingle_starts(hashes, 1),
        lambda i: ~get(hashes, i).eqNullSafe(get(hashes, i + 1)),
    )
    frequency = col("end") - coalesce(get("ends", run_idx - 1), lit(-1))
    sorted_hashes = sort_array(
        let(extract_words(lower("text"), _WORD_PATTERN), hash_shingles)
    )
    return (
        df.select(*keys, sorted_hashes.alias("hashes"))
        .withColumn("ends", run_ends)
        .select("*", posexplode_outer("ends").alias("at", "end"))
        .select(
            *keys,
            get(hashes, "end").alias("hash"),
            (sqrt(frequency) * _WEIGHT_UNIT).cast("bigint").alias("weight"),
        )
    )


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], shingle_size: int = TERM_WORDS
) -> DataFrame:
    """Return the SimHash ``fingerprint`` of each ``text`` with the ``keys`` that identify it.

    A term is a shingle of lowercased words without punctuation. A text shorter than one shingle,
    even a null or empty one, is a single term. Terms are weighted by the square root of their
    frequency so that a heavily repeated line cannot dominate. Weights are aggregated map-side, so
    only one row per text is shuffled.
    """
    terms = _weighted_terms(df, keys, shingle_size)
    return terms.groupBy(*keys).agg(simhash_agg("hash", "weight").alias("fingerprint"))


def fingerprint_documents(docs: DataFrame, shingle_size: int = TERM_WORDS) -> DataFrame:
    """Add a 64-bit ``fingerprint`` that depends only on each row's text.

    Null text is treated as empty, and a bit whose weights tie is set to 0.

    All rows are preserved, including duplicates, along with any columns that are not overwritten.
    Empty input gives empty output.
    """
    keyed = docs.select(document_key(), "text")
    return join_document_results(
        docs, compute_fingerprints(keyed, ["document"], shingle_size)
    )


def simhash_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for duplicates, near 0.5 if unrelated."""
    return 1 - hamming_distance(left, right) / HASH_BITS


def find_near_duplicate_pairs(
    df: DataFrame,
    radius: int = HAMMING_RADIUS,
    num_blocks: int = NUM_BLOCKS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(a, b, distance)`` once per pair of distinct fingerprints within ``radius``.

    Each combination of ``num_blocks - radius`` bit blocks forms the bucket key of one table, and
    close fingerprints share a bucket in at least one. A pair is emitted from the first such table.
    Fingerprints are deduplicated and nulls dropped before the search. Buckets larger than
    ``tile_size`` are split into tiles of about that size to spread the comparisons across tasks.
    """
    masks = block_masks(num_blocks, radius)
    entries = (
        materialize(df.select("fingerprint").dropna().distinct())
        .select("fingerprint", posexplode(masks).alias("table", "mask"))
        .select("fingerprint", "table", expr("fingerprint & mask").alias("lead"))
    )
    buckets = materialize(entries.groupBy("table", "lead").count().filter("count > 1"))
    num_tiles = ceil(col("count") / tile_size)
    tiled = materialize(
        entries.join(buckets, ["table", "lead"]).withColumns(
            {
                "tile": pmod(xxhash64("fingerprint"), num_tiles),
                "last_tile": num_tiles - 1,
            }
        )
    )
    left = tiled.selectExpr(
        "table",
        "lead",
        "fingerprint AS a",
        "tile AS x",
        "explode(sequence(tile, last_tile)) AS y",
    )
    right = tiled.selectExpr(
        "table",
        "lead",
        "fingerprint AS b",
        "explode(sequence(0L, tile)) AS x",
        "tile AS y",
    )
    differing_bits = col("a").bitwiseXOR(col("b"))
    table_matches = transform(masks, lambda mask: differing_bits.bitwiseAND(mask) == 0)
    is_first_table = array_position(table_matches, True) == col("table") + 1
    return (
        left.join(right, ["table", "lead", "x", "y"])
        .filter("x < y OR a < b")
        .filter(when(hamming_distance("a", "b") <= radius, is_first_table))
        .select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            hamming_distance("a", "b").alias("distance"),
        )
    )


def count_neighbours(df: DataFrame, radius: int = HAMMING_RADIUS) -> DataFrame:
    """Return ``(fingerprint, n_near)``, counting other rows at Hamming distance 0 to ``radius``."""
    counts = materialize(df.groupBy("fingerprint").count().dropna())
    edges = find_near_duplicate_pairs(counts, radius).selectExpr(
        "stack(2, a, b, b, a) AS (own, fingerprint)"
    )
    neighbours = skew_safe_join(edges, counts, ["fingerprint"]).selectExpr(
        "own AS fingerprint", "count"
    )
    return (
        counts.unionByName(neighbours)
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("n_near"))
    )
