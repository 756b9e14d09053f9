"""Bloom filters that drop rows with no possible join match at scan time, before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

from tillbook.functions import ColumnOrName
from tillbook.session import is_broadcastable

# The filter has at most 2**21 64-bit words, and only the non-zero ones are broadcast.
WORD_ADDRESS_BITS = 21
_BITS_PER_KEY = 3


def _word_index(address_bits: int) -> Column:
    return expr(f"shiftrightunsigned(_hash, {64 - address_bits})")


def _bit_mask() -> Column:
    shifts = range(0, 6 * _BITS_PER_KEY, 6)
    return expr(
        " | ".join(f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in shifts)
    )


def _probe(
    df: DataFrame, key: ColumnOrName, keys_df: DataFrame, address_bits: int, how: str
) -> DataFrame:
    bloom_words = (
        keys_df.select(xxhash64(*keys_df.columns).alias("_hash"))
        .groupBy(_word_index(address_bits).alias("_word"))
        .agg(bit_or(_bit_mask()).alias("_set"))
    )
    is_set = (_word_index(address_bits) == col("_word")) & (
        _bit_mask().bitwiseAND(expr("~_set")) == 0
    )
    hashed = df.withColumn("_hash", xxhash64(key))
    return hashed.join(broadcast(bloom_words), is_set, how).drop("_hash")


def filter_bloom_matches(
    df: DataFrame,
    key: ColumnOrName,
    keys_df: DataFrame,
    address_bits: int = WORD_ADDRESS_BITS,
) -> DataFrame:
    """Return all rows whose key is in the single-column ``keys_df``, plus some false positives.

    Follow with a join for an exact result. The keys populate a blocked Bloom filter, with all of a
    key's bits in one word. Unlike the keys themselves, the filter has a bounded size and is always
    safe to broadcast. The false positive rate is about 1 in 4,000 with a million keys and 1 in 18
    with twenty million. More keys only raise that rate. Both key columns must have the same type.
    """
    return _probe(df, key, keys_df, address_bits, "left_semi")


def filter_bloom_misses(
    df: DataFrame, key: ColumnOrName, keys_df: DataFrame
) -> DataFrame:
    """Return exactly the rows that `filter_bloom_matches` drops."""
    return _probe(df, key, keys_df, WORD_ADDRESS_BITS, "left_anti")


def prefilter_by_keys(
    df: DataFrame, key: ColumnOrName, keys_df: DataFrame
) -> DataFrame:
    """Return a superset of the rows whose key is in the single-column ``keys_df``.

    Follow with a join for an exact result. A large table goes through `filter_bloom_matches`. A
    small one is returned unfiltered, because broadcasting it costs less than the two jobs that
    build the filter.
    """
    return df if is_broadcastable(df) else filter_bloom_matches(df, key, keys_df)
