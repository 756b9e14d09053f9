"""Reports on the stock feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.catalog import get_latest_variants
from tillbook.operators.lists import parse_entries
from tillbook.operators.orders import due
from tillbook.operators.orders.lines import picking_lines
from tillbook.operators.orders.selection import get_latest_orders
from tillbook.operators.stock import audit, history, sync, unknown
from tillbook.operators.stock.allocation import allocate_stock
from tillbook.operators.stock.feed import (
    get_latest_levels,
    get_latest_files,
    filter_by_files,
    valid_rows,
)
from tillbook.plans.defaults import RUN_AT
from tillbook.sinks.run import Run
from tillbook.sources.tables import Tables


def stock_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two latest ERP stock snapshots, so that only changes need to be sent."""
    return history.diff_latest_snapshots(Tables(spark, data_dir)["stock_feed"])


def stock_level_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Build a history table of quantities per barcode with validity periods (SCD Type 2)."""
    periods = history.build_level_history(Tables(spark, data_dir)["stock_feed"])
    run = Run.at(spark, out, "stock_level_history", run_at)
    run.claim(data_dir)
    return run.table("periods", periods)


def stock_depletion_forecast(
    spark: SparkSession, data_dir: str, *, days_ahead: float = 7
) -> DataFrame:
    """Fit each barcode's stock trend across files and forecast its level in ``days_ahead`` days."""
    return history.forecast_levels(Tables(spark, data_dir)["stock_feed"], days_ahead)


def approx_feed_barcode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct barcodes per stock file, to detect truncated files before the audit."""
    return history.estimate_distinct_barcodes(Tables(spark, data_dir)["stock_feed"])


def frequent_unknown_barcodes(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find frequent placeholder barcodes among the feed's unmatched rows. Counts are exact."""
    tables = Tables(spark, data_dir)
    counts = unknown.count_unknown_barcodes(
        tables["stock_feed"], tables["catalog_variants"]
    )
    return unknown.filter_frequent_barcodes(counts, min_share)


def unknown_barcode_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unknown feed barcodes, e.g. a dropped zero or a mistyped digit."""
    tables = Tables(spark, data_dir)
    counts = unknown.count_unknown_barcodes(
        tables["stock_feed"], tables["catalog_variants"]
    )
    return unknown.suggest_barcodes(counts, tables["catalog_variants"])


def picking_shortages(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    lookback_days: int = due.PICKING_LOOKBACK_DAYS,
) -> DataFrame:
    """Allocate the latest ERP stock to picking list lines and report shortages."""
    tables = Tables(spark, data_dir)
    orders = get_latest_orders(
        tables["shop_orders"], due.for_picking(run_at, lookback_days)
    )
    lines = picking_lines(orders, tables["catalog_variants"])
    return allocate_stock(lines, get_latest_levels(valid_rows(tables["stock_feed"])))


def stock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List variants whose storefront quantity differs from the latest ERP quantity.

    A positive ``excess`` is stock that can be sold although the ERP does not have it.
    """
    tables = Tables(spark, data_dir)
    variants = tables["catalog_variants"]
    levels = get_latest_levels(valid_rows(tables["stock_feed"]))
    updates = sync.get_final_quantities(levels, sync.get_barcode_item_pairs(variants))
    return sync.compute_quantity_drift(get_latest_variants(variants), updates)


def whitelist_usage(
    spark: SparkSession, data_dir: str, *, whitelist_file: str | None = None
) -> DataFrame:
    """Report which whitelist entries still exempt stock from the audit and which can be removed."""
    tables = Tables(spark, data_dir)
    feed = tables["stock_feed"]
    snapshot_barcodes = audit.get_snapshot_barcodes(
        filter_by_files(feed, get_latest_files(feed, 1))
    )
    whitelist = parse_entries(
        tables.control_list("whitelist", whitelist_file), "barcode"
    )
    return audit.evaluate_whitelist(
        tables["catalog_variants"], snapshot_barcodes, whitelist
    )
