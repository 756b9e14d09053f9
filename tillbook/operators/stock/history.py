"""Track stock level changes across feed files.

Every function first aggregates the feed to at most one row per barcode and file. This bounds each
barcode's window partition or group by the number of files, regardless of duplicate rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lead,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    row_number,
    unix_micros,
    when,
)

from tillbook.functions.text import is_not_blank, strip
from tillbook.operators.running import with_preceding_aggregate
from tillbook.operators.stock.feed import (
    get_levels_per_file,
    get_latest_files,
    filter_by_files,
    valid_rows,
)

_DAY_MICROS = timedelta(days=1) // timedelta(microseconds=1)

# 2^14 registers give a standard error of 0.8 percent in sketches of 16 KiB.
_SKETCH_BITS = 14


def diff_latest_snapshots(feed: DataFrame) -> DataFrame:
    """Return barcodes whose level differs between the two latest files, reading only those two."""
    files = get_latest_files(feed, 2)
    is_latest = col("file_name").isin([file.name for file in files[:1]])
    old = col("old_quantity")
    new = col("new_quantity")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        valid_rows(filter_by_files(feed, files))
        .groupBy("barcode")
        .agg(
            max_by("quantity", when(~is_latest, col("seq"))).alias("old_quantity"),
            max_by("quantity", when(is_latest, col("seq"))).alias("new_quantity"),
        )
        .filter((col("barcode") != "") & ~old.eqNullSafe(new))
        .withColumn("change", change_type)
    )


def build_level_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per barcode, merging consecutive equal levels into one period."""
    window = Window.partitionBy("barcode").orderBy("file_time", "file_name")
    levels = get_levels_per_file(feed).withColumns(
        {
            "file_no": row_number().over(window),
            "files": count("*").over(Window.partitionBy("barcode")),
            "same": col("quantity").eqNullSafe(lag("quantity").over(window)),
        }
    )
    next_start = coalesce(lead("file_no").over(window), col("files") + 1)
    return levels.filter(~col("same")).select(
        "barcode",
        row_number().over(window).alias("period_no"),
        "quantity",
        col("file_time").alias("valid_from"),
        lead("file_time").over(window).alias("valid_to"),
        (next_start - col("file_no")).alias("file_count"),
    )


def forecast_levels(feed: DataFrame, days_ahead: float) -> DataFrame:
    """Forecast levels by linear regression for barcodes with at least three distinct timestamps."""
    # Measure time relative to the latest file to keep the fit well conditioned.
    latest_micros = feed.agg(unix_micros(F.max("dropped_at"))).scalar()
    day_offset = (unix_micros("file_time") - latest_micros) / _DAY_MICROS
    level = col("quantity").cast("double")
    trends = (
        get_levels_per_file(feed)
        .select("barcode", level.alias("level"), day_offset.alias("day"))
        .repartition("barcode")
        .groupBy("barcode")
        .agg(
            count("*").alias("observations"),
            count_distinct("day").alias("times"),
            regr_slope("level", "day").alias("slope"),
            regr_intercept("level", "day").alias("now"),
        )
    )
    forecast = greatest(col("now") + col("slope") * days_ahead, lit(0.0))
    return trends.filter(col("times") >= 3).select(
        "barcode",
        "observations",
        F.round("slope", 6).alias("units_per_day"),
        F.round(forecast, 6).alias("forecast_level"),
    )


def estimate_distinct_barcodes(feed: DataFrame) -> DataFrame:
    """Estimate per-file and cumulative distinct barcode counts from one HLL sketch per file."""
    barcode = when(is_not_blank("barcode"), strip("barcode"))
    sketches = feed.groupBy("file_name").agg(
        F.max("dropped_at").alias("file_time"),
        count(barcode).alias("barcode_rows"),
        hll_sketch_agg(barcode, _SKETCH_BITS).alias("sketch"),
    )
    merged = with_preceding_aggregate(
        sketches,
        "earlier",
        col("sketch"),
        order=["file_time", "file_name"],
        combine=hll_union_agg,
    )
    # An empty union has lower precision than the per-file sketches, so it must not be merged in.
    has_preceding = hll_sketch_estimate("earlier") > 0
    cumulative = when(has_preceding, hll_union("earlier", "sketch")).otherwise(
        col("sketch")
    )
    return merged.select(
        "file_name",
        "barcode_rows",
        hll_sketch_estimate("sketch").alias("distinct_barcodes"),
        hll_sketch_estimate(cumulative).alias("distinct_so_far"),
    )
