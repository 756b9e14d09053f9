"""Match feed rows to the storefront's inventory items.

Feed barcodes are trimmed and catalog barcodes are not, so a padded catalog barcode is never
matched. `operators.catalog.find_barcode_conflicts` lists those.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillbook.functions import null_as_false
from tillbook.functions.money import or_zero
from tillbook.operators.grid import grid_join
from tillbook.operators.relational import last_per_key, skew_safe_join
from tillbook.operators.stock.feed import FEED_ORDER, is_valid


def get_barcode_item_pairs(variants: DataFrame) -> DataFrame:
    """Return distinct (barcode, inventory item) pairs, excluding empty barcodes."""
    return (
        variants.filter(col("barcode") != "")
        .select("barcode", "inventory_item_id")
        .distinct()
    )


def build_item_updates(
    feed: DataFrame, items: DataFrame, *, repeats: bool = False
) -> DataFrame:
    """Join feed rows to items on barcode, producing one update per match.

    With ``repeats``, a barcode may have any number of rows; its updates are distributed across
    all tasks.
    """
    join_fn = grid_join if repeats else skew_safe_join
    return join_fn(feed, items, ["barcode"])


def get_final_quantities(levels: DataFrame, items: DataFrame) -> DataFrame:
    """Return the latest update per item, with the number of matching feed rows as ``updates``.

    Quantities are absolute, so only the output of `get_latest_levels` needs joining to the catalog.
    """
    matched = build_item_updates(levels, items).withColumnRenamed(
        "rows_seen", "updates"
    )
    return last_per_key(
        matched, ["inventory_item_id"], FEED_ORDER, updates=F.sum("updates")
    )


def unknown_rows(feed: DataFrame, items: DataFrame) -> DataFrame:
    """Return feed rows whose barcode matches no inventory item."""
    return skew_safe_join(
        feed, items.select("barcode").distinct(), ["barcode"], "left_anti"
    )


def summarize_files(feed: DataFrame, unmatched_rows: DataFrame) -> DataFrame:
    """Count matched, unmatched and rejected rows per file."""
    file_stats = feed.groupBy("file_name").agg(
        F.max("dropped_at").alias("dropped_at"),
        count("*").alias("total_rows"),
        count_if(null_as_false(is_valid())).alias("valid_rows"),
    )
    unmatched_stats = unmatched_rows.groupBy("file_name").agg(
        count("*").alias("missed"), count_distinct("barcode").alias("unknown_barcodes")
    )
    unmatched_count = or_zero("missed")
    return file_stats.join(unmatched_stats, "file_name", "left").select(
        "file_name",
        "dropped_at",
        "total_rows",
        (col("valid_rows") - unmatched_count).alias("matched_rows"),
        unmatched_count.alias("unknown_rows"),
        (col("total_rows") - col("valid_rows")).alias("rejected_rows"),
        or_zero("unknown_barcodes").alias("unknown_barcodes"),
        (unmatched_count > 0).alias("notify"),
    )


def apply_quantities(variants: DataFrame, updates: DataFrame, step: str) -> DataFrame:
    """Apply one update per item to the catalog, setting ``set_by`` to ``step`` on updated rows."""
    previous_set_by = col("set_by") if "set_by" in variants.columns else lit("none")
    new_quantities = updates.select("inventory_item_id", col("quantity").alias("_new"))
    updated_cols = {
        "inventory_quantity": coalesce("_new", "inventory_quantity"),
        "set_by": when(col("_new").isNull(), previous_set_by).otherwise(step),
    }
    joined = skew_safe_join(variants, new_quantities, ["inventory_item_id"], "left")
    return joined.withColumns(updated_cols).drop("_new")


def compute_quantity_drift(variants: DataFrame, updates: DataFrame) -> DataFrame:
    """Return variants whose quantity would change and the difference, given one update per item."""
    storefront_qty = col("inventory_quantity")
    erp_qty = col("quantity")
    current_stock = variants.select("variant_id", "inventory_item_id", storefront_qty)
    return (
        skew_safe_join(current_stock, updates, ["inventory_item_id"])
        .filter(~storefront_qty.eqNullSafe(erp_qty))
        .select(
            "variant_id",
            "inventory_item_id",
            "barcode",
            "file_name",
            storefront_qty.alias("storefront_quantity"),
            erp_qty.alias("erp_quantity"),
            (or_zero(storefront_qty) - erp_qty).alias("excess"),
        )
    )
