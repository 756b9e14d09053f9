"""Zero out stock that the ERP no longer lists.

The audit uses the latest file from the sync's ``archive`` or from the CSV files in
``feed_folder``, falling back to the stored feed table. A missing or empty file is rejected
because it would zero out all stock.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.operators.catalog import get_latest_variants
from tillbook.operators.lists import parse_entries
from tillbook.operators.stock import audit
from tillbook.operators.stock.feed import StockFile, get_latest_files, filter_by_files
from tillbook.operators.stock.sync import apply_quantities
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.stock.sync import stock_sync
from tillbook.sinks.files import CsvLayout
from tillbook.sinks.outbox import build_quantity_requests
from tillbook.sinks.run import Run
from tillbook.sinks.stock_files import get_archive_folder, read_latest_archived_file
from tillbook.sources.stock_feed import read_latest_stock_file
from tillbook.sources.tables import Tables
from tillbook.storage import empty_table, materialize

log = logging.getLogger(__name__)

_ZEROED_LAYOUT = CsvLayout(
    {
        "sku": "SKU",
        "barcode": "Barcode",
        "original_quantity": "Original Inventory Quantity",
    },
    ["seq"],
)


class _AuditResult(NamedTuple):
    """The audited snapshot file (None if rejected) and the orphaned variants found."""

    snapshot: StockFile | None
    orphans: DataFrame


def _load_feed(tables: Tables, archive: str | None, folder: str | None) -> DataFrame:
    if archive:
        return read_latest_archived_file(tables.spark, archive)
    return (
        read_latest_stock_file(tables.spark, folder) if folder else tables["stock_feed"]
    )


def _compare(
    tables: Tables, variants: DataFrame, feed: DataFrame, whitelist_file: str | None
) -> _AuditResult:
    latest_files = get_latest_files(feed, 1)
    snapshot_barcodes = audit.get_snapshot_barcodes(filter_by_files(feed, latest_files))
    whitelist = parse_entries(
        tables.control_list("whitelist", whitelist_file), "barcode"
    )
    orphans = audit.find_orphans(variants, snapshot_barcodes, whitelist)
    if snapshot_barcodes.isEmpty():
        log.error("audit refused: the newest stock file is missing or has no barcodes")
        return _AuditResult(None, orphans.limit(0))
    return _AuditResult(latest_files[0], materialize(orphans))


def _write_digest(run: Run, result: _AuditResult) -> DataFrame:
    return run.table(
        "digest", audit.build_audit_digest(result.orphans, result.snapshot.name)
    )


def _zero_out_orphans(run: Run, result: _AuditResult, location: str | None) -> None:
    snapshot, orphans = result
    lineage_cols = {"file_name": lit(snapshot.name), "dropped_at": lit(snapshot.time)}
    updates = audit.build_zero_quantity_updates(orphans).withColumns(lineage_cols)
    run.outbox.set_quantities(build_quantity_requests(updates, location))
    zeroed = orphans.filter(col("action") == audit.ZERO)
    run.together(
        lambda: run.csv(f"zeroed-{run.label}.csv", zeroed, _ZEROED_LAYOUT),
        lambda: _write_digest(run, result),
    )


def stock_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    archive: str | None = None,
    feed_folder: str | None = None,
    whitelist_file: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Zero out sellable stock that is missing from the latest ERP file, unless whitelisted."""
    tables = Tables(spark, data_dir)
    feed = _load_feed(tables, archive, feed_folder)
    result = _compare(tables, tables["catalog_variants"], feed, whitelist_file)
    if result.snapshot:
        run = Run.at(spark, out, "stock_audit", run_at)
        run.claim(data_dir, archive, feed_folder, whitelist_file, location)
        _zero_out_orphans(run, result, location or tables.primary_location())
    return result.orphans.drop("seq")


def stock_audit_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    archive: str | None = None,
    feed_folder: str | None = None,
    whitelist_file: str | None = None,
) -> DataFrame:
    """Dry-run the audit: write the staff digest without queuing any updates."""
    tables = Tables(spark, data_dir)
    feed = _load_feed(tables, archive, feed_folder)
    result = _compare(tables, tables["catalog_variants"], feed, whitelist_file)
    if not result.snapshot:
        return empty_table(spark, audit.DIGEST_SCHEMA)
    run = Run.at(spark, out, "stock_audit_digest", run_at)
    run.claim(data_dir, archive, feed_folder, whitelist_file)
    return _write_digest(run, result)


def stock_sync_then_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    feed_folder: str | None = None,
    whitelist_file: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the nightly sync, then the audit, and return each variant's final quantity.

    Also saves the catalog with those quantities. A run interrupted after the sync resumes at
    the audit.
    """
    tables = Tables(spark, data_dir)
    run = Run.at(spark, out, "stock_sync_then_audit", run_at)
    run.claim(data_dir, feed_folder, whitelist_file, location)
    updates = stock_sync(
        spark,
        data_dir,
        out=run.out,
        run_at=run_at,
        feed_folder=feed_folder,
        location=location,
    )
    catalog = tables["catalog_variants"].withColumn(
        "quantity_before", col("inventory_quantity")
    )
    synced = materialize(apply_quantities(catalog, updates, "feed"))
    result = _compare(
        tables,
        synced,
        _load_feed(tables, get_archive_folder(run), None),
        whitelist_file,
    )
    if result.snapshot:
        _zero_out_orphans(run, result, location or tables.primary_location())
    audited = apply_quantities(
        synced, audit.build_zero_quantity_updates(result.orphans), "audit"
    )
    return run.table("catalog_variants.parquet", get_latest_variants(audited)).select(
        "variant_id",
        "inventory_item_id",
        "quantity_before",
        col("inventory_quantity").alias("quantity_after"),
        "set_by",
    )
