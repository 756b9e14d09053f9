"""Incremental invoice runs that share one order table and one tag queue."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tillbook import storage
from tillbook.functions.money import or_zero
from tillbook.operators.frames import conform_to_schema, named
from tillbook.operators.lists import is_date_listed
from tillbook.operators.orders import due, gates
from tillbook.operators.orders.lines import invoice_lines
from tillbook.plans.defaults import RUN_TIMES
from tillbook.schemas import MONEY_TYPE
from tillbook.sinks.delivery import Delivery
from tillbook.sinks.order_export import INVOICES
from tillbook.sinks.order_table import OrderTable
from tillbook.sinks.page_intake import ingest_pages, taking_new_files
from tillbook.sinks.run import Run
from tillbook.sources.landed import explode_page_records, get_usable_pages
from tillbook.sources.order_pages import GRAPHQL_ORDERS, parse_graphql_orders
from tillbook.sources.tables import Tables

log = logging.getLogger(__name__)

_ACTIONS = ("inserted", "updated", "stale")
_COUNT_COLUMNS = (*_ACTIONS, "stored_orders", "held", "delivered", "invoice_rows")
_REGISTER_SCHEMA = f"run_time timestamp, {', '.join(f'{n} bigint' for n in _COUNT_COLUMNS)}, subtotal {MONEY_TYPE}"


@dataclass(frozen=True)
class _InvoiceRunner:
    tables: Tables
    folder: str | None
    delivery: Delivery
    strict: bool

    def finish(self, run: Run) -> None:
        """Execute or resume a run, writing its register entry last to mark it complete."""
        entry_path = run.shared("invoice_register", run.label)
        if storage.exists(run.spark, entry_path):
            return
        run.claim(self.tables.folder, self.folder, self.delivery)
        order_table = OrderTable.of(run, self.tables["shop_orders"])
        files = self.tables.landed(GRAPHQL_ORDERS.kind, self.folder)
        landed_files = files.filter(col("landed_at") <= run.time)
        with taking_new_files(
            run, landed_files, "file_name" if self.folder else "file_id"
        ) as new_files:
            pages = get_usable_pages(
                ingest_pages(run, new_files, GRAPHQL_ORDERS, self.strict)
            )
            merge_actions = order_table.merge(
                parse_graphql_orders(explode_page_records(pages))
            )
        recent_orders = order_table.read(
            since=run.time - timedelta(days=due.INVOICE_LOOKBACK_DAYS)
        )
        due_orders = recent_orders.filter(
            due.for_invoicing(run.time) & (col("created_at") <= run.time)
        )
        lines = INVOICES.deliver(
            run, invoice_lines(due_orders), self.delivery, gates.INVOICE_TAG
        )
        storage.save_table(
            _build_register_entry(
                run.time, merge_actions, order_table.read(), due_orders, lines
            ),
            entry_path,
        )


def _build_register_entry(
    run_time: datetime,
    merge_actions: DataFrame,
    orders: DataFrame,
    due_orders: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Aggregate a run's metrics into a single register row.

    ``lines`` contains at least a placeholder row for each delivered order. The remaining due
    orders are counted as held.
    """
    delivered_count = count_distinct("order_id")
    metrics = merge_actions.agg(
        *(count_if(col("action") == name).alias(name) for name in _ACTIONS)
    )
    for partial_metrics in (
        orders.agg(count("*").alias("stored_orders")),
        due_orders.agg(count("*").alias("held")),
        lines.agg(
            *named(held=-delivered_count, delivered=delivered_count),
            *named(invoice_rows=count("line_pos"), subtotal=F.sum("subtotal")),
        ),
    ):
        metrics = metrics.unionByName(partial_metrics, allowMissingColumns=True)
    totals = metrics.agg(
        *(or_zero(F.sum(name)).alias(name) for name in metrics.columns)
    )
    return conform_to_schema(
        totals.withColumn("run_time", lit(run_time)), _REGISTER_SCHEMA
    )


def invoice_run_register(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    deliver_to: str | None = None,
    padding: bool = True,
    in_parts: bool = False,
    run_at: datetime | None = None,
    folder: str | None = None,
    holidays_file: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run an incremental, idempotent invoice export and return the register of all runs.

    Each run merges all unprocessed pages that landed by its run time, then delivers the due
    orders. To prevent duplicate delivery, orders whose tag is already queued are held, regardless
    of their state in newer pages. An interrupted previous run is completed first. Holidays are
    skipped. If ``run_at`` is omitted, runs are executed for each of the default run times.
    """
    tables = Tables(spark, data_dir)
    out = out or storage.scratch_path(spark)
    runner = _InvoiceRunner(
        tables, folder, Delivery(deliver_to, padding, in_parts, True), strict
    )
    for run_time in [run_at] if run_at else RUN_TIMES:
        if is_date_listed(
            tables.control_list("holidays", holidays_file), run_time.date()
        ):
            log.info("%s is a holiday, so there is no invoice run", run_time.date())
            continue
        current_run = Run.at(spark, out, "invoice_run_register", run_time)
        for run in filter(None, (current_run.previous(), current_run)):
            runner.finish(run)
    return storage.load_table(spark, f"{out}/invoice_register", _REGISTER_SCHEMA)
