"""Stock valuation and margin reports based on the ERP's costs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.catalog import get_latest_variants
from tillbook.operators.costs import (
    find_uncosted,
    item_costs,
    deduplicate_by_sheet_key,
    get_valid_costs,
)
from tillbook.operators.orders.sales import get_sales_lines
from tillbook.operators.stock.feed import get_latest_levels, valid_rows
from tillbook.operators.stock.sync import (
    apply_quantities,
    get_barcode_item_pairs,
    get_final_quantities,
)
from tillbook.operators.valuation import compute_style_margins, compute_stock_value
from tillbook.plans.defaults import HOME_CURRENCY
from tillbook.sources.tables import Tables


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each product's stock using the latest ERP quantities and costs."""
    tables = Tables(spark, data_dir)
    variants = tables["catalog_variants"]
    levels = get_latest_levels(valid_rows(tables["stock_feed"]))
    updates = get_final_quantities(levels, get_barcode_item_pairs(variants))
    inventory = apply_quantities(
        get_latest_variants(variants.drop("sku", "barcode")), updates, "feed"
    )
    return compute_stock_value(inventory, item_costs(tables["cost_sheet"], variants))


def gross_margin_by_style(
    spark: SparkSession, data_dir: str, *, cost_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Report sales, cost and margin for each style and colour, ranked by margin."""
    tables = Tables(spark, data_dir)
    variants = tables["catalog_variants"]
    sales_lines = get_sales_lines(tables["shop_orders"])
    return compute_style_margins(
        sales_lines, variants, item_costs(tables["cost_sheet"], variants), cost_currency
    )


def uncosted_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List variants that match no valid cost row, and whether the cause is the SKU or the ERP."""
    tables = Tables(spark, data_dir)
    return find_uncosted(
        tables["catalog_variants"],
        deduplicate_by_sheet_key(get_valid_costs(tables["cost_sheet"])),
    )
