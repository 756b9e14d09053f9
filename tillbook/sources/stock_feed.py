"""Read the ERP stock feed: headerless CSV files of barcode and quantity."""

from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    get,
    lit,
    replace,
    when,
)

from tillbook.functions.text import csv_fields
from tillbook.schemas import STOCK_FEED_SCHEMA
from tillbook.sources.text import file_name, number_records, with_file_metadata
from tillbook.storage import empty_table, list_folder


def parse_stock_lines(lines: DataFrame) -> DataFrame:
    """Parse text lines into the ``stock_feed`` schema, preserving the raw field values."""
    parsed = number_records(lines).withColumn(
        "fields", when(col("line") != "", csv_fields("line"))
    )
    num_fields = array_size("fields")
    return parsed.select(
        "seq",
        "file_name",
        col("modified_at").alias("dropped_at"),
        get("fields", 0).alias("barcode"),
        get("fields", 1).alias("quantity"),
        when(num_fields > 2, array_join(F.slice("fields", 3, num_fields), ",")).alias(
            "extra"
        ),
    )


def format_stock_line() -> Column:
    """Serialize a stored row back to its source CSV record, without padding missing fields."""

    def escape(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'\A\z|[",\r\n\uFEFF]'), quoted).otherwise(value)

    barcode, quantity, extra = (
        escape(col(name)) for name in ("barcode", "quantity", "extra")
    )
    is_complete = barcode.isNotNull() & quantity.isNotNull()
    return concat_ws(",", barcode, quantity, when(is_complete, extra))


def read_stock_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all stock files in a folder or glob into the ``stock_feed`` schema."""
    return parse_stock_lines(with_file_metadata(spark.read.text(path)))


def read_new_stock_files(spark: SparkSession, path: str, seen: DataFrame) -> DataFrame:
    """Read a folder or glob, skipping files that match ``seen`` on ``file_name`` and ``dropped_at``.

    A reused name with a new modification time counts as a new file. Previously seen files are
    listed but never opened.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            "_metadata.file_path",
            file_name().alias("file_name"),
            col("modificationTime").alias("dropped_at"),
        )
    )
    new_paths = [
        row.file_path for row in listing.join(seen, seen.columns, "left_anti").collect()
    ]
    if not new_paths:
        return empty_table(spark, STOCK_FEED_SCHEMA)
    raw_lines = spark.read.text(path).filter(col("_metadata.file_path").isin(new_paths))
    return parse_stock_lines(with_file_metadata(raw_lines))


def read_latest_stock_file(spark: SparkSession, folder: str) -> DataFrame:
    """Read the most recently modified file in a folder, or return no rows if there is none."""
    latest = max(
        list_folder(spark, folder), key=attrgetter("modified", "name"), default=None
    )
    return (
        read_stock_feed(spark, latest.path)
        if latest
        else empty_table(spark, STOCK_FEED_SCHEMA)
    )
