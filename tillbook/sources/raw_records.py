"""Flatten JSON records whose schema is not known in advance."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    json_tuple,
    map_from_entries,
    struct,
    to_json,
    when,
)

from tillbook.session import temporary_setting
from tillbook.storage import materialize

_LEVELS_PER_PASS = 4
_IS_OBJECT_SQL = "try_cast(value AS map<string, variant>) IS NOT NULL"


def _flatten_one_level(fields: DataFrame) -> DataFrame:
    """Explode each object into its fields, dropping empty objects and keeping leaves unchanged."""
    entries = fields.sparkSession.tvf.variant_explode_outer(col("object").outer())
    classified = fields.selectExpr(
        "seq",
        "column_path",
        "is_object",
        "if(is_object, value, NULL) AS object",
        "if(is_object, NULL, value) AS leaf",
    )
    return (
        classified.lateralJoin(entries)
        .filter("NOT is_object OR key IS NOT NULL")
        .selectExpr(
            "seq",
            "concat_ws('.', column_path, key) AS column_path",
            "nvl(leaf, value) AS value",
        )
        .withColumn("is_object", expr(_IS_OBJECT_SQL))
    )


def _iter_leaf_batches(records: DataFrame) -> Iterator[DataFrame]:
    """Yield the leaves from each materialized pass until no nested objects remain."""
    fields = records.selectExpr(
        "seq", "string(NULL) column_path", "try_parse_json(record) value"
    )
    fields = fields.withColumn("is_object", expr(_IS_OBJECT_SQL)).filter("is_object")
    while True:
        for _ in range(_LEVELS_PER_PASS):
            fields = _flatten_one_level(fields)
        fields = materialize(fields)
        yield fields.filter("NOT is_object")
        if (fields := fields.filter("is_object")).isEmpty():
            return


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten ``(seq, record)`` rows into one ``(seq, column_path, value)`` row per dotted path.

    No single expression handles arbitrary nesting, so objects are flattened level by level. Arrays
    are treated as leaves and returned as JSON. For duplicate keys in an object, the last value is
    kept. If dots in keys give two leaves of a record the same path, the maximum value is kept.
    """
    # The parser has no per-call option for duplicate keys and would reject the whole record.
    with temporary_setting(
        records.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        leaves = reduce(DataFrame.union, _iter_leaf_batches(records))
    return leaves.groupBy("seq", "column_path").agg(expr("max(string(value)) AS value"))


def count_paths(leaves: DataFrame) -> DataFrame:
    """Count the records that contain each path and those where its value is non-null."""
    return leaves.groupBy("column_path").agg(
        count("*").alias("records_with"), count("value").alias("records_filled")
    )


def pivot_leaves(
    records: DataFrame, leaves: DataFrame, paths: Sequence[str]
) -> DataFrame:
    """Pivot leaves to one row per record, ordered by ``seq``, with a ``leaf_<n>`` column per path."""
    map_entry = when(col("column_path").isNotNull(), struct("column_path", "value"))
    leaves_by_record = (
        leaves.unionByName(records.select("seq"), allowMissingColumns=True)
        .groupBy("seq")
        .agg(to_json(map_from_entries(collect_list(map_entry))).alias("leaves"))
    )
    # json_tuple extracts all columns in one pass, whereas a map would be scanned once per column.
    aliases = (f"leaf_{index}" for index in range(len(paths)))
    return leaves_by_record.orderBy("seq").select(
        json_tuple("leaves", *paths).alias(*aliases)
    )
