"""Running aggregates and row numbers over groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number, spark_partition_id

from tillbook.functions import ColumnOrName
from tillbook.functions.money import or_zero
from tillbook.operators.sizing import repartition_by_keys
from tillbook.storage import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    order: Sequence[ColumnOrName],
    groups: Sequence[str] = (),
    combine: Callable[[str], Column] = F.sum,
    tasks: int | None = None,
) -> DataFrame:
    """Add the aggregate of ``value`` over the preceding rows in each group; null for the first row.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    into evenly sized slices, so a large group spans many of them. Each slice is seeded with an
    offset row holding the aggregate of the group's preceding slices, and the only window over a
    whole group processes one row per slice. ``combine`` must be associative, like sum or min, and
    ``order`` should have few ties, because tied rows stay in one slice. If given, ``tasks`` sets
    the number of slices and the number of partitions for every sort.
    """
    repartition_args = [tasks, *groups, *order] if tasks else [*groups, *order]
    # Range boundaries are sampled, so materialize to make both reads see the same partitions.
    partitioned = materialize(
        df.withColumn("_value", value)
        .repartitionByRange(*repartition_args)
        .withColumn("_slice", spark_partition_id())
    )
    slice_window = Window.partitionBy(*groups).orderBy("_slice")
    by_slice = repartition_by_keys(partitioned, tasks, "_slice", *groups).groupBy(
        *groups, "_slice"
    )
    slice_aggregates = by_slice.agg(combine("_value").alias("_value"))
    offsets = (
        repartition_by_keys(slice_aggregates, tasks, *groups)
        .withColumn("_continues", row_number().over(slice_window) > 1)
        .withColumn(
            "_value",
            combine("_value").over(slice_window.rowsBetween(*_PRECEDING_FRAME)),
        )
        .filter("_continues")
        .select(*groups, "_slice", "_value", lit(False).alias("_real"))
    )
    row_window = Window.partitionBy("_slice", *groups).orderBy("_real", *order)
    with_offsets = partitioned.withColumn("_real", lit(True)).unionByName(
        offsets, allowMissingColumns=True
    )
    return (
        repartition_by_keys(with_offsets, tasks, "_slice", *groups)
        .withColumn(
            name, combine("_value").over(row_window.rowsBetween(*_PRECEDING_FRAME))
        )
        .filter("_real")
        .drop("_value", "_slice", "_real")
    )


def with_row_number(
    df: DataFrame,
    name: str,
    *,
    order: Sequence[ColumnOrName],
    groups: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, distributing large groups across tasks."""
    with_counts = with_preceding_aggregate(df, name, lit(1), order=order, groups=groups)
    return with_counts.withColumn(name, or_zero(name) + start)
