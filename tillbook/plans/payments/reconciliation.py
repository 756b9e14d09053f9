"""Full-history reconciliation of payouts, fees, refunds and the ledger."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.payments import fees, ledger
from tillbook.operators.payments.payouts import check_balances
from tillbook.operators.payments.refunds import (
    find_duplicate_claims,
    find_unpaid_refunds,
)
from tillbook.plans.defaults import RUN_AT, WEB_SHOP_ACCOUNT
from tillbook.sinks.run import Run
from tillbook.sources.ledger import read_ledger
from tillbook.sources.tables import Tables


def ledger_account_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    account: int = WEB_SHOP_ACCOUNT,
    source: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract the first invoice for each web shop order from the ERP ledger in a single pass.

    ``source`` is a JDBC URL or a Parquet path to read instead of the stored ledger.
    """
    if source:
        entries = read_ledger(spark, source, source_options)
    else:
        entries = Tables(spark, data_dir)["ledger_entries"]
    run = Run.at(spark, out, "ledger_account_extract", run_at)
    run.claim(data_dir, account, source, source_options)
    return run.table(f"account-{account}", ledger.get_first_invoices(entries, account))


def ledger_exceptions(
    spark: SparkSession, data_dir: str, *, account: int = WEB_SHOP_ACCOUNT
) -> DataFrame:
    """Find uninvoiced charges, invoices without a charge, and orders with multiple invoices."""
    tables = Tables(spark, data_dir)
    return ledger.find_exceptions(
        tables["balance_txns"], tables["ledger_entries"], account
    )


def order_to_cash(
    spark: SparkSession, data_dir: str, *, account: int = WEB_SHOP_ACCOUNT
) -> DataFrame:
    """Join each order to its charges, refunds, payouts and ERP invoice."""
    tables = Tables(spark, data_dir)
    invoices = ledger.get_first_invoices(tables["ledger_entries"], account)
    return ledger.build_order_to_cash(
        tables["shop_orders"], tables["balance_txns"], tables["payouts"], invoices
    )


def payout_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each payout's reported amounts against its transactions."""
    tables = Tables(spark, data_dir)
    return check_balances(tables["payouts"], tables["balance_txns"])


def refund_double_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds paid out more times than granted, which attribution alone does not detect."""
    tables = Tables(spark, data_dir)
    return find_duplicate_claims(
        tables["balance_txns"], tables["shop_orders"], tables["order_refunds"]
    )


def unpaid_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose granted refunds exceed the amount paid out of the payments account."""
    tables = Tables(spark, data_dir)
    return find_unpaid_refunds(
        tables["balance_txns"], tables["shop_orders"], tables["order_refunds"]
    )


def fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoice fees against the fees actually charged by the payment provider."""
    tables = Tables(spark, data_dir)
    return fees.find_fee_mismatches(tables["shop_orders"], tables["balance_txns"])


def fee_schedule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the provider's rate and flat fee per currency, for comparison with its fee schedule."""
    tables = Tables(spark, data_dir)
    return fees.fit_fee_schedule(tables["balance_txns"], tables["payouts"])


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of charge and refund amounts, for use as outlier thresholds."""
    tables = Tables(spark, data_dir)
    return fees.estimate_amount_quantiles(tables["balance_txns"], tables["payouts"])
