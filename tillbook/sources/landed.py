"""Readers and parsers for raw API responses and files in the landing zone."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    from_json,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    when,
)

from tillbook.functions import null_as_false, size_or_zero
from tillbook.functions.identifiers import ID_PREFIX
from tillbook.functions.json import parse_object
from tillbook.functions.money import or_zero
from tillbook.operators.frames import conform_to_schema
from tillbook.operators.running import with_row_number
from tillbook.schemas import LANDED_FILES_SCHEMA
from tillbook.sources.text import file_name

# The two wrapper types that the GraphQL API uses for monetary amounts.
AMOUNT_TYPE = "struct<amount string>"
SHOP_MONEY_TYPE = f"struct<shopMoney {AMOUNT_TYPE}>"

# Capping a load's seq range at this size leaves room for millions of further loads.
_MAX_SEQ_RANGE = 1 << 40


@dataclass(frozen=True)
class PageShape:
    """Describes a kind of API page: the dotted path to its records and the DDL type of a record.

    Record types declare every scalar as a string, so a malformed value becomes null when it is
    cast instead of breaking the parse for the rest of the page.
    """

    kind: str
    path: str
    record: str
    is_list: bool = True

    def schema(self) -> str:
        """Return the DDL schema of a full page."""
        *parents, leaf = self.path.split(".")
        field = (
            f"`{leaf}` array<{self.record}>"
            if self.is_list
            else f"`{leaf}` {self.record}"
        )
        nested = reduce(
            lambda inner, name: f"`{name}` struct<{inner}>", reversed(parents), field
        )
        return f"errors string, {nested}"

    def untyped(self) -> "PageShape":
        """Return a copy of this shape that leaves each record as a raw JSON string."""
        return replace(self, record="string")


def connection_type(node_fields: str) -> str:
    """Return the DDL type of a GraphQL connection whose nodes have the given fields."""
    return f"struct<edges array<struct<node struct<{node_fields}>>>>"


def decode_pages(landed_files: DataFrame, shape: PageShape) -> DataFrame:
    """Parse the pages of one kind, adding a ``verdict`` status and any ``records`` returned.

    The raw ``body`` is retained only for invalid pages. Throttled pages are not invalid, since
    the fetcher retries them, and any partial records they returned are kept.
    """
    pages = landed_files.filter(col("kind") == shape.kind)
    pages = pages.withColumn("page", parse_object("body", shape.schema()))
    payload = col(f"page.{shape.path}")
    status = col("http_status")
    errors = when(col("page.errors").startswith("["), col("page.errors"))
    first_error = get(from_json(errors, "array<struct<message string>>"), 0)
    verdict = (
        when(
            (status == 429) | first_error["message"].contains("THROTTLED"), "throttled"
        )
        .when(~null_as_false(status == 200), "http_error")
        .when(col("page").isNull(), "undecodable")
        .when(payload.isNull(), "no_data")
        .otherwise("ok")
    )
    records = payload if shape.is_list else array_compact(array(payload))
    decoded = pages.withColumn("verdict", verdict).select(
        "file_id",
        "kind",
        "file_name",
        "landed_at",
        "http_status",
        "subject_id",
        "verdict",
        when(status == 200, records).alias("records"),
        when(_is_invalid_page(), col("body")).alias("body"),
    )
    return decoded.withColumn("record_count", size_or_zero("records"))


def _is_invalid_page() -> Column:
    return ~col("verdict").isin("ok", "throttled")


def get_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages with an HTTP error, a parse failure or no data, with their raw bodies."""
    return pages.filter(_is_invalid_page()).drop("records", "record_count")


def count_records(pages: DataFrame) -> DataFrame:
    """Replace each decoded page's ``records`` array with its count of usable records."""
    usable_count = when(col("verdict") == "ok", col("record_count")).otherwise(0)
    return pages.withColumn("records", usable_count)


def get_usable_pages(pages: DataFrame) -> DataFrame:
    """Return the decoded pages that are valid and were not throttled, even partially."""
    return pages.filter(col("verdict") == "ok")


def explode_page_records(
    pages: DataFrame, reserve_seq: Callable[[int], int] | None = None
) -> DataFrame:
    """Explode materialized, decoded pages to one row per ``record``, with ``record_pos`` and ``seq``.

    ``seq`` increases by file, then position, starting at 1 or at ``reserve_seq(range_size)``. Each
    file ID is allocated a range the size of the largest page, which avoids shuffling records. File
    IDs that are too sparse for this are first replaced by their ranks.
    """
    min_id, max_id, stride = pages.agg(
        *map(or_zero, (F.min("file_id"), F.max("file_id"), F.max("record_count")))
    ).first()
    if (max_id - min_id + 1) * stride <= _MAX_SEQ_RANGE:
        slot_count = max_id - min_id + 1
        indexed = pages.withColumn("place", col("file_id") - min_id)
    else:
        ranks = with_row_number(
            pages.select("file_id"), "place", order=["file_id"], start=0
        )
        slot_count = pages.count()
        indexed = pages.join(ranks, "file_id")
    first_seq = reserve_seq(slot_count * stride) if reserve_seq else 1
    exploded = indexed.select(
        "file_id",
        "landed_at",
        "subject_id",
        "place",
        posexplode("records").alias("record_pos", "record"),
    )
    seq = col("place") * stride + col("record_pos") + first_seq
    return exploded.withColumn("seq", seq).drop("place")


def read_landed_folders(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each kind's files into the ``landed_files`` schema, numbered by landing time, then path.

    Responses do not identify the requested resource, so it is parsed from the file name, e.g.
    ``Order-17.json`` or ``InventoryItem-8.retry.json``. A name segment such as ``.http-503.``
    sets the HTTP status, which defaults to 200.
    """
    scans = (
        spark.read.load(path, "binaryFile").select(
            "*", file_name().alias("file_name"), lit(kind).alias("kind")
        )
        for kind, path in paths.items()
    )
    files = reduce(DataFrame.union, scans).withColumnRenamed(
        "modificationTime", "landed_at"
    )
    sort_columns = ["landed_at", "path"]
    file_ids = with_row_number(
        files.select(sort_columns), "file_id", order=sort_columns
    ).drop("landed_at")
    subject = regexp_substr("file_name", lit(r"^(Order|InventoryItem)-[^.]+"))
    status = regexp_extract("file_name", r"\.http-([0-9]{3})\.", 1).try_cast("int")
    fields = {
        "http_status": coalesce(status, lit(200)),
        "subject_id": regexp_replace(subject, r"^(\w+)-", f"{ID_PREFIX}$1/"),
        "body": col("content").cast("string"),
    }
    return conform_to_schema(
        files.join(file_ids, "path").withColumns(fields), LANDED_FILES_SCHEMA
    )
