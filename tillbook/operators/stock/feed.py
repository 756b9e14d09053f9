"""Validate stock feed rows and aggregate them into stock levels."""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, when

from tillbook.functions.text import is_full_match, strip
from tillbook.operators.relational import last_per_key, skew_safe_join
from tillbook.storage import materialize

# Apply files by file timestamp rather than arrival order, then rows in file order.
FEED_ORDER = ("dropped_at", "seq")

# At most 18 digits, so that every valid quantity fits a 64-bit integer. Padding is allowed.
_INTEGER_PATTERN = r"(?U)\s*+[+-]?[0-9]{1,18}\s*+"


class StockFile(NamedTuple):
    """A stock file's name and drop timestamp."""

    name: str
    time: datetime


def is_valid() -> Column:
    """Check that a raw row has a non-null (possibly empty) barcode and an integer quantity."""
    return col("barcode").isNotNull() & is_full_match("quantity", _INTEGER_PATTERN)


def verdict() -> Column:
    """Return a raw row's validation status: ``valid`` or the rejection reason."""
    barcode_is_null = col("barcode").isNull()
    quantity_is_null = col("quantity").isNull()
    return (
        when(barcode_is_null & quantity_is_null, "empty_line")
        .when(barcode_is_null | quantity_is_null, "short_row")
        .when(is_valid(), "valid")
        .otherwise("bad_quantity")
    )


def valid_rows(
    feed: DataFrame, *extra_cols: str, trim_barcode: bool = True
) -> DataFrame:
    """Return valid rows with quantities cast to integers and ``extra_cols`` appended."""
    return feed.filter(is_valid()).select(
        "seq",
        "file_name",
        "dropped_at",
        strip("barcode").alias("barcode") if trim_barcode else "barcode",
        strip("quantity").try_cast("bigint").alias("quantity"),
        *extra_cols,
    )


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return invalid raw rows with their rejection ``reason``."""
    return feed.withColumn("reason", verdict()).filter(col("reason") != "valid")


def refused_files(rejected_rows: DataFrame) -> DataFrame:
    """Return files that fail strict validation, which rejects any error except empty lines."""
    error_rows = rejected_rows.filter(col("reason") != "empty_line")
    return error_rows.groupBy("file_name").agg(
        count("*").alias("faulty_rows"), F.min("seq").alias("first_faulty_seq")
    )


def with_validation_status(feed: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Add the row-level (lenient) and file-level (strict) validation status to each row."""
    validated = feed.withColumn("verdict", verdict())
    quantity = when(col("verdict") == "valid", strip("quantity").try_cast("bigint"))
    return skew_safe_join(validated, rejected_files, ["file_name"], "left").select(
        "seq",
        "file_name",
        strip("barcode").alias("barcode"),
        quantity.alias("quantity"),
        "verdict",
        col("faulty_rows").isNull().alias("file_accepted"),
    )


def get_latest_levels(valid_rows: DataFrame) -> DataFrame:
    """Return the latest row per barcode across all files, with its row count as ``rows_seen``."""
    return last_per_key(valid_rows, ["barcode"], FEED_ORDER, rows_seen=count("*"))


def get_file_times(feed: DataFrame) -> DataFrame:
    """Return each file's latest drop timestamp as ``file_time``."""
    return feed.groupBy("file_name").agg(F.max("dropped_at").alias("file_time"))


def get_latest_files(feed: DataFrame, limit: int) -> list[StockFile]:
    """Return the latest ``limit`` files by file timestamp, newest first."""
    latest = (
        get_file_times(feed).orderBy(desc("file_time"), desc("file_name")).take(limit)
    )
    return [StockFile(name, time.astimezone(UTC)) for name, time in latest]


def filter_by_files(feed: DataFrame, files: Sequence[StockFile]) -> DataFrame:
    """Filter the feed to the given files. Predicate pushdown lets the scan skip the others."""
    return feed.filter(col("file_name").isin([file.name for file in files]))


def get_levels_per_file(feed: DataFrame) -> DataFrame:
    """Return the last ``quantity`` per non-empty barcode and file, with the ``file_time``."""
    levels = (
        valid_rows(feed)
        .groupBy("barcode", "file_name")
        .agg(max_by("quantity", "seq").alias("quantity"))
        .filter(col("barcode") != "")
    )
    return skew_safe_join(levels, materialize(get_file_times(feed)), ["file_name"])
