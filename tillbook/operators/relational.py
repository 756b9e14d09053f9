"""Deduplication and join helpers for data with skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, xxhash64


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    grouped = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), sort_key).alias("_picked"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return grouped.select(*keys, "_picked.*", *aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, sorted by ``order``, with any named per-key aggregates.

    Uses an aggregate rather than a window: with map-side partial aggregation, a hot key
    shuffles only one row per task.
    """
    return _deduplicate_by_key(min_by, df, keys, order, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key, sorted by ``order``. See `first_per_key` for details."""
    return _deduplicate_by_key(max_by, df, keys, order, aggregates)


def last_per_key_numeric(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the last row per key, like `last_per_key`, for numeric and datetime columns only.

    ``order`` must be unique within each key. Aggregating these columns individually allows
    hash aggregation, which avoids two sorts.
    """
    last_values = (
        max_by(name, order).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*last_values)


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Neither holds next to an aggregate on the same
    key, which is the usual case here. Adding a hash of the keys to the join key gives the join its
    own partitioning, and a cheap leading sort key for IDs with a long common prefix.

    Inner joins may be skewed on both sides. Left, semi and anti joins may be skewed on the left
    only, so reduce their right side to one row per key. A side that Spark measures as small is
    broadcast.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(
            f"join keys of different types hash differently: {mismatched_keys}"
        )
    key_hash = xxhash64(*keys)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )
