"""Data quality checks and sales reports on current orders."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators.orders import checks, due, sales
from tillbook.operators.orders.gates import explain_eligibility
from tillbook.operators.orders.reships import trace_reships
from tillbook.operators.orders.risk import extract_order_features, train_refund_model
from tillbook.operators.orders.selection import created_within
from tillbook.operators.payments.ledger import get_first_invoices
from tillbook.operators.payments.refunds import deduplicate_refunds
from tillbook.plans.defaults import HOME_CURRENCY, RUN_AT, WEB_SHOP_ACCOUNT
from tillbook.sources.tables import Tables
from tillbook.storage import materialize


def order_export_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the eligibility rules that block each order from each export, regardless of age."""
    return explain_eligibility(Tables(spark, data_dir)["shop_orders"])


def missed_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    lookback_days: int = due.INVOICE_LOOKBACK_DAYS,
    account: int = WEB_SHOP_ACCOUNT,
) -> DataFrame:
    """Find paid orders missed by the invoice export, so that staff can reissue them.

    An order is missed if it ships before a run processes it, or is paid after the lookback
    window. Orders flagged ``may_still_export`` should be monitored rather than reissued.
    """
    tables = Tables(spark, data_dir)
    invoices = get_first_invoices(tables["ledger_entries"], account)
    is_recent = created_within(run_at, lookback_days)
    return checks.find_uninvoiced_sales(tables["shop_orders"], invoices, is_recent)


def order_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header totals differ from those computed by the invoice export."""
    return checks.find_header_mismatches(Tables(spark, data_dir)["shop_orders"])


def child_cap_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    line_cap: int = 100,
    transaction_cap: int = 10,
) -> DataFrame:
    """Find orders whose invoices would be wrong if fetch limits truncated lines or transactions."""
    order_versions = Tables(spark, data_dir)["shop_orders"]
    return checks.compute_truncation_losses(order_versions, line_cap, transaction_cap)


def daily_sales_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid orders by day and currency, as control totals for the ERP ledger."""
    return sales.build_sales_journal(Tables(spark, data_dir)["shop_orders"])


def tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order line tax by month, currency, tax name and rate, flagging VAT."""
    return sales.aggregate_taxes_by_rate(Tables(spark, data_dir)["shop_orders"])


def refund_rate_by_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refund rate per barcode: units refunded relative to units ordered."""
    tables = Tables(spark, data_dir)
    return sales.compute_refund_rates(
        tables["shop_orders"], deduplicate_refunds(tables["order_refunds"])
    )


def reship_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each replacement order through its reship chain to the original order."""
    return trace_reships(Tables(spark, data_dir)["shop_orders"])


def refund_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    scored_days: int = 14,
    home_currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Predict the refund probability of recent orders, so that finance can set reserves.

    Orders from the last ``scored_days`` days, including the run date, are scored by a model
    trained on all earlier orders.
    """
    tables = Tables(spark, data_dir)
    features = materialize(
        extract_order_features(
            tables["shop_orders"], tables["order_refunds"], home_currency
        )
    )
    is_recent = col("created_date") > run_at.date() - timedelta(days=scored_days)
    model = train_refund_model(features.filter(~is_recent))
    return features.filter(is_recent).select(
        "order_id", "refunded", model.risk().alias("risk")
    )
