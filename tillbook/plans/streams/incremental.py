"""Incremental jobs that run until all available input is processed.

With ``inbox``, a job processes the files that have arrived there since its last run with the
same ``out``. Otherwise, it replays the stored table in ``batches`` micro-batches. The two modes
cannot share an output folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook import schemas
from tillbook.operators.lists import parse_entries
from tillbook.operators.orders import due
from tillbook.plans.defaults import WEB_SHOP_ACCOUNT
from tillbook.sinks.delivery import Delivery
from tillbook.sources.drop_path import SETTLE_SECONDS
from tillbook.sources.tables import Tables
from tillbook.storage import scratch_path
from tillbook.streaming.aggregates import (
    BarcodeIndex,
    ChargeReconciliation,
    UpdateFailures,
)
from tillbook.streaming.costs import ItemCosts
from tillbook.streaming.drops import DropRegister
from tillbook.streaming.invoices import InvoiceExportJob
from tillbook.streaming.job import StreamJob, create_inbox_reader
from tillbook.streaming.replay import ReplayInput, replay, replay_drops
from tillbook.streaming.stock import StockLevelsFromFiles, StockLevels

_DEFAULT_NUM_BATCHES = 3


def _run_stream_job(
    job: StreamJob,
    tables: Tables,
    inbox: str | None,
    batches: int,
    **arrival_cols: Column,
) -> DataFrame:
    """Run a job from the inbox, which has one subfolder per table, or replay the stored tables.

    ``arrival_cols`` maps each input table name to the column that defines its arrival order.
    """
    if not inbox:
        replay_inputs = (
            ReplayInput(tables[name], arrival_col)
            for name, arrival_col in arrival_cols.items()
        )
        return replay(job, *replay_inputs, batches=batches)
    return job.catch_up(
        *(
            create_inbox_reader(job.spark)
            .schema(schemas.TABLE_SCHEMAS[name])
            .parquet(f"{inbox}/{name}")
            for name in arrival_cols
        )
    )


def stream_invoice_once(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = _DEFAULT_NUM_BATCHES,
    lookback_days: int = due.INVOICE_LOOKBACK_DAYS,
    deliver_to: str | None = None,
    padding: bool = True,
    in_parts: bool = False,
) -> DataFrame:
    """Export each order exactly once, as soon as one of its snapshots is invoiceable."""
    delivery = Delivery(deliver_to, padding, in_parts)
    job = InvoiceExportJob(spark, out or scratch_path(spark), lookback_days, delivery)
    return _run_stream_job(
        job, Tables(spark, data_dir), inbox, batches, shop_orders=col("seq")
    )


def stream_stock_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = _DEFAULT_NUM_BATCHES,
    location: str | None = None,
) -> DataFrame:
    """Process each stock file once and maintain the current quantity per barcode.

    This job's inbox holds the ERP's raw CSV files. A reused file name with a new timestamp is
    treated as a new file.
    """
    tables = Tables(spark, data_dir)
    out = out or scratch_path(spark)
    location = location or tables.primary_location()
    if inbox:
        job = StockLevelsFromFiles(spark, out, tables["catalog_variants"], location)
        return job.catch_up(job.take_in(inbox))
    job = StockLevels(spark, out, tables["catalog_variants"], location)
    return replay(
        job, ReplayInput(tables["stock_feed"], col("dropped_at")), batches=batches
    )


def stream_stock_inbox(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    drop_path: str | None = None,
    marker_path: str | None = None,
    settle_seconds: float = SETTLE_SECONDS,
    watch_seconds: float = 0,
    drops_per_batch: int = 1,
    location: str | None = None,
) -> DataFrame:
    """Apply, archive and log each file drop at the ERP's fixed stock path exactly once.

    ``drop_path`` is the file that the ERP overwrites. It is checked once, or polled for
    ``watch_seconds``. A drop is ingested when the marker file at ``marker_path`` signals it is
    ready or, without a marker, once it has been unchanged for ``settle_seconds``. Without
    ``drop_path``, the stored feed is replayed file by file through a scratch path.

    A stock level is stale, and is neither stored nor sent, if a drop with a later timestamp
    arrived before it.
    """
    tables = Tables(spark, data_dir)
    out = out or scratch_path(spark)
    location = location or tables.primary_location()
    job = DropRegister(spark, out, tables["catalog_variants"], location)
    if drop_path:
        return job.watch(
            job.source(drop_path, marker_path, settle_seconds), watch_seconds
        )
    return replay_drops(job, tables["stock_feed"], drops_per_batch)


def stream_cost_import(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = _DEFAULT_NUM_BATCHES,
    progress_file: str | None = None,
) -> DataFrame:
    """Load incoming cost rows, skipping already processed keys, and maintain each item's cost."""
    tables = Tables(spark, data_dir)
    processed_keys_df = parse_entries(
        tables.control_list("cost_progress", progress_file), "entry"
    )
    job = ItemCosts(
        spark, out or scratch_path(spark), tables["catalog_variants"], processed_keys_df
    )
    return _run_stream_job(job, tables, inbox, batches, cost_sheet=col("seq"))


def stream_barcode_index(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = _DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert incoming catalog variants into the barcode index. Entries are never deleted."""
    tables = Tables(spark, data_dir)
    job = BarcodeIndex(spark, out or scratch_path(spark))
    job.begin_with(tables.optional("barcode_index"))
    return _run_stream_job(job, tables, inbox, batches, catalog_variants=col("seq"))


def stream_charge_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = _DEFAULT_NUM_BATCHES,
    account: int = WEB_SHOP_ACCOUNT,
) -> DataFrame:
    """Continuously reconcile charges with ERP invoices, regardless of which arrives first."""
    job = ChargeReconciliation(spark, out or scratch_path(spark), account)
    arrival_cols = {"balance_txns": col("seq"), "ledger_entries": col("seq")}
    return _run_stream_job(job, Tables(spark, data_dir), inbox, batches, **arrival_cols)


def stream_update_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    inbox: str | None = None,
    batches: int = _DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Monitor stock and cost update responses and count failures per hour."""
    job = UpdateFailures(spark, out or scratch_path(spark))
    return _run_stream_job(
        job, Tables(spark, data_dir), inbox, batches, landed_files=col("file_id")
    )
