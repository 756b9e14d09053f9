"""Jobs that build the payout report for a period, in full or as individual tables.

If ``kept_tables`` is set, jobs read the tables persisted in that folder by the ingestion jobs.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from tillbook.functions.identifiers import NOT_APPLICABLE
from tillbook.operators.bloom import prefilter_by_keys
from tillbook.operators.payments import ledger, payouts, refunds
from tillbook.operators.running import with_row_number
from tillbook.plans.defaults import PERIOD_END, PERIOD_START, RUN_AT, WEB_SHOP_ACCOUNT
from tillbook.sinks import payout_sheets
from tillbook.sinks.files import CsvLayout
from tillbook.sinks.run import Run
from tillbook.sources.tables import Tables
from tillbook.storage import materialize


@dataclass(frozen=True)
class _ReportingPeriod:
    tables: Tables
    start: date
    end: date

    def payouts(self) -> DataFrame:
        return payouts.filter_issued_between(
            self.tables["payouts"], self.start, self.end
        )

    def txns(self) -> DataFrame:
        return payouts.get_payout_txns(self.tables["balance_txns"], self.payouts())

    def claims(self, txns: DataFrame) -> DataFrame:
        return materialize(
            refunds.build_refund_claims(txns, self.tables["shop_orders"])
        )

    def comparison(self, txns: DataFrame, claims: DataFrame, account: int) -> DataFrame:
        releases = refunds.find_auth_releases(claims, self.tables["order_refunds"])
        order_numbers = txns.select(
            coalesce("order_number", lit(NOT_APPLICABLE)).alias("number")
        )
        entries = prefilter_by_keys(
            self.tables["ledger_entries"], "order_number", order_numbers
        )
        return ledger.compare_invoices(
            txns, releases, ledger.get_first_invoices(entries, account)
        )


def payout_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    account: int = WEB_SHOP_ACCOUNT,
    csv_copies: bool = False,
    kept_tables: str | None = None,
) -> DataFrame:
    """Write a period's payout report as five tables, and return its overview.

    The output folder is named by period and run time, so earlier reports are not overwritten.
    Summary, transactions and refund details include ``payout_id`` and ``issued_date`` as lookup
    keys. ``csv_copies`` also exports each table as CSV with column labels for spreadsheets.
    """
    period = _ReportingPeriod(Tables(spark, data_dir, kept_tables), start, end)
    run = Run.at(spark, out, f"payout_report/{start}_to_{end}", run_at)
    run.claim(data_dir, account, kept_tables)
    txns = materialize(period.txns())
    claims = period.claims(txns)
    sort_cols = ("issued_date", "payout_seq", "seq")
    transactions = payouts.list_transactions(txns, *sort_cols)
    details = refunds.build_detail_rows(
        claims, period.tables["order_refunds"], "payout_id", *sort_cols
    )
    report = run.tables(
        {
            "payout_summary": payouts.summarize(period.payouts(), "issued_date", "seq"),
            "payout_transactions": transactions.sortWithinPartitions(*sort_cols),
            "refund_details": details.sortWithinPartitions(*sort_cols, "row_pos"),
            "invoice_comparison": period.comparison(txns, claims, account),
        }
    )
    overview = payouts.build_overview(period.payouts(), "seq")
    for table, count_col in (
        ("payout_transactions", "txn_rows"),
        ("refund_details", "refund_rows"),
    ):
        counts = report[table].groupBy("payout_id").agg(count("*").alias(count_col))
        overview = overview.join(counts, "payout_id", "left").fillna(0, count_col)
    report["overview"] = run.table("overview", overview)
    if csv_copies:
        for name, df in report.items():
            run.csv(f"{name}.csv", df, payout_sheets.LAYOUTS[name])
    return report["overview"].drop("seq")


def payout_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    kept_tables: str | None = None,
) -> DataFrame:
    """Summarize gross, fees and total for the charges, refunds and adjustments of each payout."""
    return payouts.summarize(
        _ReportingPeriod(Tables(spark, data_dir, kept_tables), start, end).payouts()
    )


def payout_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    kept_tables: str | None = None,
) -> DataFrame:
    """List the balance transactions in the period's payouts, excluding transfers."""
    period = _ReportingPeriod(Tables(spark, data_dir, kept_tables), start, end)
    return payouts.list_transactions(period.txns())


def refund_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    kept_tables: str | None = None,
) -> DataFrame:
    """Attribute each refund transaction to a return, order refund or authorization release.

    Unmatched transactions are flagged.
    """
    period = _ReportingPeriod(Tables(spark, data_dir, kept_tables), start, end)
    claims = period.claims(period.txns())
    matches = refunds.find_matching_refunds(period.tables["order_refunds"], claims)
    return refunds.attribute_claims(claims, matches).select(
        "txn_id", "target", "order_id", "status", "refund_count", "refund_id"
    )


def refund_details(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    kept_tables: str | None = None,
) -> DataFrame:
    """Break down refund transactions into refunded lines, manual refunds and released amounts."""
    period = _ReportingPeriod(Tables(spark, data_dir, kept_tables), start, end)
    claims = period.claims(period.txns())
    return refunds.build_detail_rows(claims, period.tables["order_refunds"])


def refund_details_by_order(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    kept_tables: str | None = None,
) -> DataFrame:
    """Write refund details with row numbers, sorted by order number and the report's sort keys."""
    period = _ReportingPeriod(Tables(spark, data_dir, kept_tables), start, end)
    claims = period.claims(period.txns())
    details = refunds.build_detail_rows(
        claims, period.tables["order_refunds"], "payout_seq", "seq"
    )
    layout = payout_sheets.LAYOUTS["refund_details"]
    numbered = with_row_number(
        details, "sort_no", order=["order_number", *layout.order]
    )
    run = Run.at(spark, out, f"refund_details_by_order/{start}_to_{end}", run_at)
    run.claim(data_dir, kept_tables)
    result = run.table(
        "rows", numbered.select("sort_no", *details.columns).drop("payout_seq", "seq")
    )
    run.csv("refund_details.csv", result, CsvLayout(layout.labels, ["sort_no"]))
    return result


def invoice_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    account: int = WEB_SHOP_ACCOUNT,
    kept_tables: str | None = None,
) -> DataFrame:
    """Reconcile each order charged in the period, net of releases, against its ERP invoice."""
    period = _ReportingPeriod(Tables(spark, data_dir, kept_tables), start, end)
    txns = materialize(period.txns())
    return period.comparison(txns, period.claims(txns), account)
