"""Backfill daily invoice runs over a date range."""

import posixpath
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillbook import storage
from tillbook.functions.money import to_money
from tillbook.operators.lists import get_listed_dates
from tillbook.operators.orders import due, gates
from tillbook.operators.orders.history import get_first_exports
from tillbook.operators.orders.lines import invoice_lines, without_placeholders
from tillbook.plans.defaults import FIRST_RUN_DATE, RUN_AT
from tillbook.sinks.files import write_csv
from tillbook.sinks.order_export import INVOICES
from tillbook.sources.tables import Tables

_EXPORTED_SCHEMA = """
    order_id string, run_date date, copy_seq bigint, invoice_rows bigint, subtotal decimal(18,2)
"""


def _read_exported_orders(
    spark: SparkSession, spans: Sequence[storage.FileEntry]
) -> DataFrame:
    if not spans:
        return storage.empty_table(spark, _EXPORTED_SCHEMA)
    return spark.read.schema(_EXPORTED_SCHEMA).parquet(
        *(f"{span.path}/exported" for span in spans)
    )


def _write_span(orders: DataFrame, folder: str) -> None:
    lines = storage.materialize(invoice_lines(orders, carry=["run_date"]))
    write_csv(
        without_placeholders(lines),
        f"{folder}/invoices.csv",
        INVOICES.layout,
        per="run_date",
    )
    exported = lines.groupBy("order_id", "run_date", col("seq").alias("copy_seq")).agg(
        count("line_pos").alias("invoice_rows"),
        to_money(F.sum("subtotal")).alias("subtotal"),
    )
    exported.write.parquet(f"{folder}/exported")


def invoice_catch_up_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    first_date: date = FIRST_RUN_DATE,
    last_date: date = RUN_AT.date(),
    utc_hour: int = RUN_AT.hour,
    lookback_days: int = due.INVOICE_LOOKBACK_DAYS,
    holidays_file: str | None = None,
) -> DataFrame:
    """Backfill daily invoice runs, skipping holidays and exporting each order once.

    Each run uses the order versions fetched as of its run time. Each call writes the invoice
    lines and exported orders for its runs to one folder named after ``last_date``, and the next
    call resumes after that date. Returns all orders exported so far.
    """
    tables = Tables(spark, data_dir)
    folder = posixpath.join(out or storage.scratch_path(spark), "invoice_catch_up_runs")
    completed_spans = storage.list_folder(spark, folder)
    if completed_spans:
        first_date = max(
            first_date, date.fromisoformat(completed_spans[-1].name) + timedelta(days=1)
        )
    holidays = get_listed_dates(
        tables.control_list("holidays", holidays_file), first_date, last_date
    )
    days = map(
        date.fromordinal, range(first_date.toordinal(), last_date.toordinal() + 1)
    )
    run_times = [
        datetime.combine(day, time(utc_hour), UTC)
        for day in days
        if day not in holidays
    ]
    if run_times:
        is_eligible = gates.is_eligible(gates.invoice_rules())
        orders = get_first_exports(
            tables["shop_orders"], run_times, lookback_days, is_eligible
        )
        orders = orders.join(
            _read_exported_orders(spark, completed_spans), "order_id", "left_anti"
        )
        storage.write_once(spark, f"{folder}/{last_date}", partial(_write_span, orders))
    return _read_exported_orders(spark, storage.list_folder(spark, folder))
