"""Find orphaned stock that the storefront still sells but the ERP no longer lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, format_string, lit, min_by, when

from tillbook.functions.money import or_zero
from tillbook.functions.text import is_not_blank, null_as_empty, strip
from tillbook.operators.catalog import (
    get_latest_variants,
    is_sellable,
    filter_barcoded_variants,
)
from tillbook.operators.frames import named
from tillbook.operators.relational import skew_safe_join
from tillbook.operators.running import with_row_number

ZERO, IGNORE = "zero", "ignore"

DIGEST_SCHEMA = """
    section string, line_no bigint, message string, zeroed_count bigint, high_priority boolean
"""

# Zero-quantity updates are applied after every row of the audited file.
_MAX_SORT_KEY = 2**63 - 1


def get_snapshot_barcodes(snapshot: DataFrame) -> DataFrame:
    """Return all non-blank barcodes. Rows with an invalid quantity still count as ERP-listed."""
    return snapshot.filter(is_not_blank("barcode")).select(
        strip("barcode").alias("barcode")
    )


def find_orphans(
    variants: DataFrame, erp_barcodes: DataFrame, whitelist: DataFrame
) -> DataFrame:
    """Find sellable variants missing from the ERP and flag them for zeroing unless whitelisted.

    The storefront resolves a barcode to its first variant, so that variant's inventory item is
    the one to zero, even if the stock belongs to another variant with the same barcode.
    """
    sellable = (
        filter_barcoded_variants(variants)
        .filter(is_sellable())
        .drop("product_id", "inventory_item_id")
    )
    orphans = get_latest_variants(
        skew_safe_join(sellable, erp_barcodes.distinct(), ["barcode"], "left_anti")
    )
    items_to_zero = (
        filter_barcoded_variants(variants)
        .groupBy("barcode")
        .agg(min_by("inventory_item_id", "seq").alias("zeroed_item_id"))
        .join(whitelist, "barcode", "left_anti")
    )
    return skew_safe_join(orphans, items_to_zero, ["barcode"], "left").select(
        "variant_id",
        "sku",
        "barcode",
        col("inventory_quantity").alias("original_quantity"),
        when(col("zeroed_item_id").isNull(), IGNORE).otherwise(ZERO).alias("action"),
        "zeroed_item_id",
        "seq",
    )


def build_zero_quantity_updates(orphans: DataFrame) -> DataFrame:
    """Build one zero-quantity update for each inventory item flagged for zeroing."""
    return (
        orphans.filter(col("action") == ZERO)
        .groupBy(col("zeroed_item_id").alias("inventory_item_id"))
        .agg(min_by("barcode", "seq").alias("barcode"))
        .withColumns({"quantity": lit(0).cast("bigint"), "seq": lit(_MAX_SORT_KEY)})
    )


def build_audit_digest(orphans: DataFrame, snapshot_name: str) -> DataFrame:
    """Build the staff notification with one row per line, so that it scales to any length."""
    is_zeroed = col("action") == ZERO
    label = when(is_zeroed, "Original Quantity").otherwise("Inventory Quantity")
    message = format_string(
        "SKU: %s, Barcode: %s, %s: %d",
        null_as_empty("sku"),
        "barcode",
        label,
        "original_quantity",
    )
    lines = orphans.select("seq", *named(section=col("action"), message=message))
    summary = orphans.sparkSession.range(0, 1, numPartitions=1).select(
        *named(section=lit("summary"), line_no=col("id"), message=lit(snapshot_name))
    )
    numbered_lines = with_row_number(
        lines, "line_no", groups=["section"], order=["seq"]
    ).drop("seq")
    return (
        summary.unionByName(numbered_lines)
        .withColumn("zeroed_count", orphans.agg(count_if(is_zeroed)).scalar())
        .withColumn("high_priority", col("zeroed_count") > 0)
    )


def evaluate_whitelist(
    variants: DataFrame, erp_barcodes: DataFrame, whitelist: DataFrame
) -> DataFrame:
    """Report whether each whitelisted barcode prevents stock from being zeroed and, if not, why."""
    sellable_quantity = when(is_sellable(), col("inventory_quantity")).otherwise(0)
    stock = (
        filter_barcoded_variants(variants)
        .groupBy("barcode")
        .agg(F.sum(sellable_quantity).alias("units"))
    )
    effect = (
        when(col("units").isNull(), "not_in_catalog")
        .when(col("listed"), "listed_by_erp")
        .when(col("units") == 0, "nothing_on_sale")
        .otherwise("protecting")
    )
    return (
        whitelist.join(stock, "barcode", "left")
        .join(
            erp_barcodes.distinct().withColumn("listed", lit(True)), "barcode", "left"
        )
        .select(
            "barcode", effect.alias("effect"), or_zero("units").alias("units_on_sale")
        )
    )
