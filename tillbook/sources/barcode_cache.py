"""Parsers for legacy barcode caches: JSON objects mapping barcodes to inventory item numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    from_json,
    map_entries,
    map_values,
    max_by,
    posexplode_outer,
    schema_of_variant,
    when,
    zip_with,
)

from tillbook.functions.identifiers import resource_id
from tillbook.functions.json import is_json_object
from tillbook.functions.text import is_not_blank, is_full_match

BARCODE_CACHE_KIND = "barcode_cache"


def decode_caches(landed_files: DataFrame) -> DataFrame:
    """Explode cache files into one row per valid ``entry`` and its ``pos``, at least one per file.

    Files that could not be ``decoded`` retain their raw ``body``.
    """
    string_entries = map_entries(from_json("body", "map<string, string>"))
    # Parse twice: strings cannot distinguish 7 from "7", and variants cannot distinguish 7 from 7.0.
    variant_values = map_values(from_json("body", "map<string, variant>"))
    integer_entries = zip_with(
        string_entries,
        variant_values,
        lambda entry, value: when(
            is_not_blank(entry["key"])
            & is_full_match(entry["value"], "-?[0-9]+")
            & (schema_of_variant(value) != "STRING"),
            entry,
        ),
    )
    caches = landed_files.filter(col("kind") == BARCODE_CACHE_KIND)
    is_decoded = col("decoded")
    return caches.withColumn("decoded", is_json_object("body")).select(
        "file_id",
        "file_name",
        "landed_at",
        is_decoded,
        when(~is_decoded, col("body")).alias("body"),
        posexplode_outer(when(is_decoded, array_compact(integer_entries))).alias(
            "pos", "entry"
        ),
    )


def build_index_from_caches(caches: DataFrame) -> DataFrame:
    """Map each barcode to its item in the latest file containing it, flagging cross-file conflicts."""
    entries = caches.filter(col("entry").isNotNull())
    latest_per_file = entries.groupBy(col("entry.key").alias("barcode"), "file_id").agg(
        max_by("entry.value", "pos").alias("number")
    )
    return latest_per_file.groupBy("barcode").agg(
        resource_id("InventoryItem", max_by("number", "file_id")).alias(
            "inventory_item_id"
        ),
        F.max("file_id").alias("file_id"),
        (F.min("number") != F.max("number")).alias("conflicting"),
    )
