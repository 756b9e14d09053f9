"""Status tracking for queued stock requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators import responses
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.stock.sync import stock_update_outbox
from tillbook.sinks.outbox import Outbox
from tillbook.sinks.run import Run
from tillbook.sources.tables import Tables
from tillbook.storage import exists


def _open_outbox(spark: SparkSession, data_dir: str, path: str | None) -> Outbox:
    if not path:
        scratch_run = Run.at(spark, None, "stock_update_outbox", RUN_AT)
        stock_update_outbox(spark, data_dir, out=scratch_run.out)
        return scratch_run.outbox
    if not exists(spark, path):
        raise FileNotFoundError(f"no outbox at {path}")
    return Outbox(spark, path)


def stock_request_status(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    outbox: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the status of each queued stock request: pending, applied, failed or superseded.

    If ``outbox`` is omitted, requests are generated from the stored feed. ``folder`` holds saved
    responses. The ``status`` table includes each request's key, and responses with no matching
    request are written to ``unmatched_responses``.
    """
    run = Run.at(spark, out, "stock_request_status", run_at)
    run.claim(data_dir, outbox, folder)
    requests = _open_outbox(spark, data_dir, outbox).quantities()
    response_files = Tables(spark, data_dir).landed(responses.STOCK_UPDATE, folder)
    joined_responses = run.table(
        "answers", responses.match_responses_to_requests(response_files, requests)
    )
    output_tables = run.tables(
        {
            "status": responses.get_request_status(requests, joined_responses),
            "unmatched_responses": joined_responses.filter(
                col("request_key").isNull()
            ).drop("request_key"),
        }
    )
    return output_tables["status"].select(
        col("source_seq").alias("feed_seq"),
        col("subject_id").alias("inventory_item_id"),
        "quantity",
        col("effective_at").alias("requested_at"),
        "status",
        "responses",
        "response_file_id",
        "outcome",
    )
