"""Jobs that sync the ERP's stock files to the storefront.

Each job reads the files in ``feed_folder`` if provided, otherwise the stored feed table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.operators.relational import skew_safe_join
from tillbook.operators.running import with_row_number
from tillbook.operators.stock import feed as feed_rules
from tillbook.operators.stock import sync
from tillbook.plans.defaults import RUN_AT
from tillbook.sinks import stock_files
from tillbook.sinks.barcode_index import refresh_index
from tillbook.sinks.outbox import build_quantity_requests
from tillbook.sinks.run import Run
from tillbook.sources.stock_feed import read_new_stock_files, read_stock_feed
from tillbook.sources.tables import Tables
from tillbook.storage import materialize


def _load_feed(tables: Tables, folder: str | None) -> DataFrame:
    return read_stock_feed(tables.spark, folder) if folder else tables["stock_feed"]


def _load_unarchived_feed(run: Run, tables: Tables, folder: str | None) -> DataFrame:
    archived_df = stock_files.list_archived_drops(
        run.spark, stock_files.get_archive_folder(run)
    )
    if folder:
        return read_new_stock_files(run.spark, folder, archived_df)
    return skew_safe_join(
        tables["stock_feed"], archived_df, archived_df.columns, "left_anti"
    )


def _get_unmatched_rows(tables: Tables, feed_df: DataFrame) -> DataFrame:
    items_df = sync.get_barcode_item_pairs(tables["catalog_variants"])
    return sync.unknown_rows(feed_rules.valid_rows(feed_df), items_df)


def _queue_updates(
    run: Run, valid_df: DataFrame, items_df: DataFrame, location: str | None
) -> DataFrame:
    updates_df = run.table(
        "updates",
        sync.get_final_quantities(feed_rules.get_latest_levels(valid_df), items_df),
    )
    run.outbox.set_quantities(build_quantity_requests(updates_df, location))
    return updates_df


def _report_unknown_barcodes(
    run: Run, feed_df: DataFrame, unmatched_df: DataFrame, *, every_file: bool = False
) -> DataFrame:
    unmatched_df = run.table("unknown_rows", unmatched_df)
    summary_df, _ = run.together(
        lambda: run.table("files", sync.summarize_files(feed_df, unmatched_df)),
        lambda: stock_files.write_unknown_barcodes(run, unmatched_df),
    )
    stock_files.write_digest(
        run, summary_df if every_file else summary_df.filter("notify")
    )
    return summary_df


def stock_feed_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    feed_folder: str | None = None,
) -> DataFrame:
    """Validate the stock feed with lenient row-level rules and strict file-level rules.

    Saves valid rows with parsed types, and quarantines rejected rows raw with their reason.
    """
    feed_df = _load_feed(Tables(spark, data_dir), feed_folder)
    run = Run.at(spark, out, "stock_feed_validation", run_at)
    run.claim(data_dir, feed_folder)
    saved_tables = run.tables(
        {
            "valid_rows": feed_rules.valid_rows(feed_df),
            "quarantine": feed_rules.get_rejected_rows(feed_df),
        }
    )
    rejected_files_df = run.table(
        "refused_files", feed_rules.refused_files(saved_tables["quarantine"])
    )
    return feed_rules.with_validation_status(feed_df, rejected_files_df)


def stock_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    feed_folder: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Set the on-hand quantity of every item whose barcode appears in the new stock files.

    Only the latest quantity per item is queued. Invalid rows are quarantined, unknown barcodes
    are reported, and the files are archived for auditing.
    """
    tables = Tables(spark, data_dir)
    run = Run.at(spark, out, "stock_sync", run_at)
    run.claim(data_dir, feed_folder, location)
    items_df = sync.get_barcode_item_pairs(tables["catalog_variants"])
    unarchived_df = _load_unarchived_feed(run, tables, feed_folder)
    with stock_files.archiving(run, unarchived_df) as feed_df:
        valid_df = feed_rules.valid_rows(feed_df)
        updates_df, *_ = run.together(
            lambda: _queue_updates(
                run, valid_df, items_df, location or tables.primary_location()
            ),
            lambda: _report_unknown_barcodes(
                run, feed_df, sync.unknown_rows(valid_df, items_df)
            ),
            lambda: run.table("quarantine", feed_rules.get_rejected_rows(feed_df)),
        )
    return updates_df.select(
        "inventory_item_id", "barcode", "quantity", "file_name", "updates"
    )


def stock_sync_indexed(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    feed_folder: str | None = None,
    index_path: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Refresh the barcode index, then use it to apply strictly validated stock files.

    A file with any invalid row is rejected and stays unarchived until it is corrected.
    Barcodes are not trimmed, and each updates only the single item it maps to in the index.
    Without a location, no files are applied.
    """
    tables = Tables(spark, data_dir)
    run = Run.at(spark, out, "stock_sync_indexed", run_at)
    run.claim(data_dir, feed_folder, index_path, location)
    index_df = refresh_index(run, tables, index_path).select(
        "barcode", "inventory_item_id"
    )
    location = location or tables.primary_location()
    unarchived_df = _load_unarchived_feed(run, tables, feed_folder)
    rejected_files_df = materialize(
        feed_rules.refused_files(feed_rules.get_rejected_rows(unarchived_df))
    )
    accepted_df = skew_safe_join(
        unarchived_df, rejected_files_df, ["file_name"], "left_anti"
    )
    with stock_files.archiving(
        run, accepted_df if location else accepted_df.limit(0)
    ) as feed_df:
        valid_df = feed_rules.valid_rows(feed_df, trim_barcode=False)
        updates_df, *_ = run.together(
            lambda: _queue_updates(run, valid_df, index_df, location),
            lambda: _report_unknown_barcodes(
                run, feed_df, sync.unknown_rows(valid_df, index_df), every_file=True
            ),
            lambda: run.table("refused_files", rejected_files_df),
        )
    return updates_df.withColumn("location_id", lit(location).cast("string")).select(
        "inventory_item_id", "location_id", "barcode", "quantity", "file_name"
    )


def stock_update_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    feed_folder: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Queue a set-quantity request for every valid feed row and item, not just the latest.

    Replaying the requests in order reproduces the ERP's full stock history in the storefront.
    Without a location, nothing is queued.
    """
    tables = Tables(spark, data_dir)
    location = location or tables.primary_location()
    feed_df = _load_feed(tables, feed_folder)
    valid_df = feed_rules.valid_rows(feed_df if location else feed_df.limit(0))
    items_df = sync.get_barcode_item_pairs(tables["catalog_variants"])
    run = Run.at(spark, out, "stock_update_outbox", run_at)
    run.claim(data_dir, feed_folder, location)
    updates_df = materialize(sync.build_item_updates(valid_df, items_df, repeats=True))
    requests_df = build_quantity_requests(updates_df, location, "seq")
    run.outbox.set_quantities(requests_df, saved=True)
    return requests_df.select(
        col("seq").alias("feed_seq"),
        "inventory_item_id",
        "location_id",
        "quantity",
        "reason",
        "reference_uri",
        "request_key",
    )


def stock_unknown_barcodes(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    feed_folder: str | None = None,
) -> DataFrame:
    """Report, per file, the valid stock rows whose barcode is not in the storefront catalog."""
    tables = Tables(spark, data_dir)
    unmatched_df = materialize(
        _get_unmatched_rows(tables, _load_feed(tables, feed_folder))
    )
    run = Run.at(spark, out, "stock_unknown_barcodes", run_at)
    run.claim(data_dir, feed_folder)
    stock_files.write_unknown_barcodes(run, unmatched_df)
    numbered_df = with_row_number(
        unmatched_df, "report_pos", groups=["file_name"], order=["seq"], start=0
    )
    return numbered_df.select(
        col("seq").alias("feed_seq"), "file_name", "report_pos", "barcode", "quantity"
    )


def stock_sync_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    feed_folder: str | None = None,
) -> DataFrame:
    """Count matched, unmatched and rejected rows per file, and flag whether to notify staff."""
    tables = Tables(spark, data_dir)
    feed_df = _load_feed(tables, feed_folder)
    run = Run.at(spark, out, "stock_sync_digest", run_at)
    run.claim(data_dir, feed_folder)
    return _report_unknown_barcodes(run, feed_df, _get_unmatched_rows(tables, feed_df))
