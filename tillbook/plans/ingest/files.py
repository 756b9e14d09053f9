"""Ingest landed cost files, barcode caches and update responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators import responses
from tillbook.plans.defaults import RUN_AT
from tillbook.sinks.run import Run
from tillbook.sources import cost_files
from tillbook.sources.barcode_cache import (
    BARCODE_CACHE_KIND,
    build_index_from_caches,
    decode_caches,
)
from tillbook.sources.tables import Tables
from tillbook.storage import materialize


def cost_files_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
) -> DataFrame:
    """Load CSV and workbook cost files into one table as strings, rejecting invalid files."""
    tables = Tables(spark, data_dir)
    decoded = materialize(
        cost_files.decode_cost_files(tables.landed(cost_files.COST_FILE_KIND, folder))
    )
    run = Run.at(spark, out, "cost_files_ingest", run_at)
    run.claim(data_dir, folder)
    run.table("quarantine", cost_files.refused_files(decoded))
    accepted_count = decoded.filter(col("status") == "ok").count()
    first_seq = run.reserve(accepted_count, after=tables.last_seq("cost_sheet"))
    run.table("cost_sheet.parquet", cost_files.get_accepted_rows(decoded, first_seq))
    return decoded.select(
        "file_id", "row_no", "status", "style", "clrcde", "dim", "cost"
    )


def barcode_cache_import(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
) -> DataFrame:
    """Convert legacy JSON barcode caches into the barcode index table."""
    caches = materialize(
        decode_caches(Tables(spark, data_dir).landed(BARCODE_CACHE_KIND, folder))
    )
    run = Run.at(spark, out, "barcode_cache_import", run_at)
    run.claim(data_dir, folder)
    run.table(
        "quarantine", caches.filter("NOT decoded").drop("decoded", "pos", "entry")
    )
    return run.table("barcode_index.parquet", build_index_from_caches(caches))


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.classify_responses(Tables(spark, data_dir)["landed_files"])


def update_response_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Classify the responses to stock and cost updates, and list the changes that they report.

    Failed responses are saved as ``failures``, with all their messages.
    """
    classified = materialize(_load_responses(spark, data_dir))
    run = Run.at(spark, out, "update_response_outcomes", run_at)
    run.claim(data_dir)
    run.table("failures", classified.filter(responses.needs_retry()).drop("changes"))
    return responses.explode_changes(classified)


def update_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items whose latest stock or cost update failed, so only those are retried."""
    attempts = materialize(
        _load_responses(spark, data_dir).drop("messages", "api_errors", "changes")
    )
    return responses.get_unresolved_failures(attempts)
