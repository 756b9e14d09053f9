"""Compute stock value and sales margins from the ERP's unit costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, when

from tillbook.functions.money import to_money, or_zero
from tillbook.operators.catalog import get_latest_variants
from tillbook.operators.relational import skew_safe_join
from tillbook.operators.running import with_preceding_aggregate
from tillbook.schemas import EXACT_TOTAL_TYPE
from tillbook.storage import materialize


def _sum_cost(units_col: str) -> Column:
    return or_zero(F.sum(col("cost") * col(units_col))).cast(EXACT_TOTAL_TYPE)


def compute_stock_value(variants: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute units on hand and stock value per product, treating negative stock as zero."""
    inventory = variants.withColumn("on_hand", greatest("inventory_quantity", lit(0)))
    unit_costs = costs.select("inventory_item_id", "cost")
    uncosted_units = when(col("cost").isNull(), col("on_hand")).otherwise(0)
    return (
        skew_safe_join(inventory, unit_costs, ["inventory_item_id"], "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("variant_count"),
            F.sum("on_hand").alias("units"),
            F.sum(uncosted_units).alias("uncosted_units"),
            _sum_cost("on_hand").alias("stock_value"),
        )
    )


def _rank_margins(styles: DataFrame) -> DataFrame:
    counts = styles.filter(col("margin").isNotNull()).groupBy("margin").count()
    ranked = with_preceding_aggregate(
        counts, "ahead", col("count"), order=[desc("margin")]
    )
    return ranked.select("margin", (or_zero("ahead") + 1).alias("margin_rank"))


def compute_style_margins(
    sales_lines: DataFrame, variants: DataFrame, costs: DataFrame, cost_currency: str
) -> DataFrame:
    """Aggregate revenue and cost by currency and style-colour for sales lines with a known cost.

    Currencies are not converted, so only sales in ``cost_currency`` get a margin and a rank.
    """
    variant_sales = sales_lines.groupBy("variant_id", "currency").agg(
        F.sum("current_quantity").alias("sold"), F.sum("net").alias("net")
    )
    items = get_latest_variants(
        variants.select("variant_id", "inventory_item_id", "seq")
    )
    variant_costs = skew_safe_join(items, costs, ["inventory_item_id"])
    margin = (col("revenue") - col("cost_of_goods")).cast(EXACT_TOTAL_TYPE)
    styles = materialize(
        skew_safe_join(variant_sales, variant_costs, ["variant_id"])
        .groupBy("currency", "style_color")
        .agg(
            F.sum("sold").alias("units"),
            to_money(F.sum("net")).alias("revenue"),
            _sum_cost("sold").alias("cost_of_goods"),
        )
        .withColumn("margin", when(col("currency") == cost_currency, margin))
    )
    ranked = skew_safe_join(styles, _rank_margins(styles), ["margin"], "left")
    return ranked.select(*styles.columns, "margin_rank")
