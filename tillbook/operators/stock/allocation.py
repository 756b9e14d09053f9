"""Allocate available stock to pending orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from tillbook.functions.identifiers import UNAVAILABLE
from tillbook.functions.money import or_zero
from tillbook.operators.relational import skew_safe_join
from tillbook.operators.running import with_preceding_aggregate


def allocate_stock(pick_lines: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Allocate the latest stock levels to pick lines, oldest order first, and report shortages."""
    demand = pick_lines.filter(col("quantity") > 0)
    running_demand = with_preceding_aggregate(
        demand.select("order_id", "line_pos", "sku", "quantity", "created_at"),
        "wanted_before",
        col("quantity").cast("decimal(28,0)"),
        groups=["sku"],
        order=["created_at", "order_id", "line_pos"],
    )
    stock = stock_levels.filter(
        ~col("barcode").isin("", UNAVAILABLE) & (col("quantity") > 0)
    ).select(col("barcode").alias("sku"), col("quantity").alias("on_hand"))
    remaining_stock = greatest(or_zero("on_hand") - or_zero("wanted_before"), lit(0))
    allocated = least("quantity", remaining_stock.cast("bigint"))
    return skew_safe_join(running_demand, stock, ["sku"], "left").select(
        "order_id",
        "line_pos",
        "sku",
        "quantity",
        or_zero("on_hand").alias("on_hand"),
        allocated.alias("allocated"),
        (col("quantity") - allocated).alias("shortage"),
    )
