"""Ingest landed payment pages and refund documents into the payout report's source tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.payments.payouts import deduplicate_payouts
from tillbook.operators.payments.records import (
    build_payout_records,
    build_refund_records,
    build_txn_records,
)
from tillbook.operators.payments.refunds import deduplicate_refunds
from tillbook.plans.defaults import RUN_AT
from tillbook.sinks.page_intake import ingest_pages
from tillbook.sinks.payment_tables import replace_records
from tillbook.sinks.run import Run
from tillbook.sources import refund_documents
from tillbook.sources.landed import PageShape, explode_page_records, get_usable_pages
from tillbook.sources.payment_pages import (
    BALANCE_PAGES,
    PAYOUT_PAGES,
    parse_latest_payouts,
    parse_latest_txns,
)
from tillbook.sources.tables import Tables, open_current_table

_PAGE_SHAPES = (PAYOUT_PAGES, BALANCE_PAGES, refund_documents.REFUND_DOCUMENTS)


def payments_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
    payouts_path: str | None = None,
    txns_path: str | None = None,
    refunds_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert payouts, transactions and refunds into the persisted tables for the payout report.

    ``folder`` holds saved files under ``payouts``, ``balance_txns`` or ``refund_document``. The
    first run is seeded from the stored tables, or those at the three ``*_path`` overrides, and
    later runs update the persisted state. A new record fully replaces the existing one, and an
    order's latest document replaces all its refunds.
    """
    tables = Tables(spark, data_dir)
    run = Run.at(spark, out, "payments_refresh", run_at)
    run.claim(data_dir, folder, payouts_path, txns_path, refunds_path)
    files = tables.landed_kinds([shape.kind for shape in _PAGE_SHAPES], folder)

    def load_pages(shape: PageShape) -> DataFrame:
        return get_usable_pages(ingest_pages(run, files, shape, strict))

    def build_upsert_task(table_name: str, *dfs: DataFrame) -> partial:
        return partial(
            replace_records,
            open_current_table(spark, run.kept_tables, table_name),
            run.name,
            *dfs,
        )

    payout_pages, txn_pages, documents = run.together(
        *(partial(load_pages, shape) for shape in _PAGE_SHAPES)
    )
    run.table(
        "quarantine/without_order_id",
        refund_documents.get_documents_missing_order_id(documents),
    )
    payouts, txns, refunds = run.together(
        build_upsert_task(
            "payouts",
            deduplicate_payouts(tables.read("payouts", payouts_path)),
            parse_latest_payouts(explode_page_records(payout_pages)),
        ),
        build_upsert_task(
            "balance_txns",
            tables.read("balance_txns", txns_path).distinct(),
            parse_latest_txns(explode_page_records(txn_pages)),
        ),
        build_upsert_task(
            "order_refunds",
            deduplicate_refunds(tables.read("order_refunds", refunds_path)),
            refund_documents.parse_latest_refunds(documents),
            refund_documents.get_document_order_ids(documents),
        ),
    )
    records = build_payout_records(*payouts, txns.rows).union(build_txn_records(*txns))
    return records.union(build_refund_records(*refunds))
