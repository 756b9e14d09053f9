"""Reconcile customer charges against ERP invoices.

Each side is aggregated to one row per order number before joining, which avoids skew from
orders with many transactions and from the many transactions that have no order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillbook.functions import null_as_false
from tillbook.functions.identifiers import NOT_APPLICABLE, order_number
from tillbook.functions.money import to_money, or_zero, outflow
from tillbook.functions.text import strip
from tillbook.operators.orders.selection import select_latest_values
from tillbook.operators.payments.payouts import (
    CHARGE,
    REFUND,
    deduplicate_txns,
    is_type,
    sum_where,
    join_payouts,
)
from tillbook.schemas import MONEY_TYPE
from tillbook.storage import materialize


def get_account_entries(ledger: DataFrame, account: int) -> DataFrame:
    """Return a customer account's ledger entries that have an order number."""
    return ledger.filter(
        (col("customer_no") == account) & col("order_number").isNotNull()
    )


def get_first_invoices(ledger: DataFrame, account: int) -> DataFrame:
    """Return an account's first invoice and its count of ``entries`` for each order number."""
    entries = get_account_entries(ledger, account)
    return entries.groupBy("order_number").agg(
        or_zero(min_by("invoice_amount", "seq")).alias("invoice_amount"),
        strip(min_by("invoice_number", "seq")).alias("invoice_number"),
        count("*").alias("entries"),
    )


def get_order_charges(txns: DataFrame, *columns: str) -> DataFrame:
    """Return distinct charges that reference an order, with ``order_number``. Supports streaming."""
    charges = txns.filter(is_type(CHARGE) & col("order_name").isNotNull())
    order_charges = charges.withColumn("order_number", order_number("order_name"))
    return deduplicate_txns(order_charges, "order_number", *columns)


def _get_last_amount(txns: DataFrame, output_col: str, amount: Column) -> DataFrame:
    order_key = coalesce("order_number", lit(NOT_APPLICABLE)).alias("order_number")
    report_sort_key = struct("payout_seq", "seq", "txn_id")
    return txns.groupBy(order_key).agg(
        max_by(amount, report_sort_key).alias(output_col)
    )


def compare_invoices(
    period_txns: DataFrame, auth_releases: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compare each charged order's last charge, net of its last auth release, with its invoice.

    Only the last charge is used, not the sum of the order's charges.
    """
    last_charges = _get_last_amount(
        period_txns.filter(is_type(CHARGE)), "original_amount", or_zero("amount")
    )
    last_releases = _get_last_amount(auth_releases, "released", outflow("amount"))
    total = col("original_amount") + or_zero("released")
    return (
        last_charges.join(last_releases, "order_number", "left")
        .join(invoices, "order_number", "left")
        .select(
            "order_number",
            "original_amount",
            to_money("released").alias("auth_release_amount"),
            to_money(total).alias("total_amount"),
            to_money("invoice_amount").alias("invoice_amount"),
            to_money(total - or_zero("invoice_amount")).alias("difference"),
            "invoice_number",
        )
    )


def find_exceptions(txns: DataFrame, ledger: DataFrame, account: int) -> DataFrame:
    """Find order numbers with a missing invoice, a missing charge or multiple invoices."""
    entries = ledger.filter(col("order_number").isNotNull()).select(
        "order_number",
        "invoice_amount",
        null_as_false(col("customer_no") == account).alias("ours"),
    )
    combined = get_order_charges(txns, "amount").unionByName(
        entries, allowMissingColumns=True
    )
    order_totals = combined.groupBy("order_number").agg(
        count("txn_id").alias("charge_count"),
        to_money(F.sum("amount")).alias("charged"),
        count_if("ours").alias("invoice_count"),
        sum_where(col("ours"), "invoice_amount").alias("invoiced"),
        (count_if(~col("ours")) > 0).alias("other_account"),
    )
    is_charged = col("charge_count") > 0
    invoice_count = col("invoice_count")
    problem = (
        when(is_charged & (invoice_count == 0), "not_invoiced")
        .when(~is_charged & (invoice_count > 0), "not_charged")
        .when(is_charged & (invoice_count > 1), "several_invoices")
    )
    return order_totals.filter(problem.isNotNull()).select(
        "order_number", problem.alias("problem"), *order_totals.columns[1:]
    )


def reconcile_charges(txns: DataFrame, ledger: DataFrame, account: int) -> DataFrame:
    """Reconcile each order number's total charges with its first invoice. Supports streaming."""
    entries = get_account_entries(ledger, account).select(
        "order_number", "seq", "invoice_amount"
    )
    charges = get_order_charges(txns, "amount").withColumn("amount", or_zero("amount"))
    by_order = charges.unionByName(entries, allowMissingColumns=True).groupBy(
        "order_number"
    )
    charged = col("charged")
    invoiced = col("invoice_amount")
    status = (
        when(invoiced.isNull(), "awaiting_invoice")
        .when(charged.isNull(), "awaiting_charge")
        .when(charged == invoiced, "matched")
        .otherwise("differs")
    )
    return by_order.agg(
        count("txn_id").alias("charge_count"),
        F.sum("amount").cast(MONEY_TYPE).alias("charged"),
        min_by(or_zero("invoice_amount"), "seq").alias("invoice_amount"),
    ).withColumn("status", status)


def build_order_to_cash(
    order_versions: DataFrame, txns: DataFrame, payouts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Build one row per order with its charges, refunds, fees, paid-out amount and invoice.

    If several orders share an order number, its amounts are attributed to the first one only.
    """
    order_txns = deduplicate_txns(
        txns.filter(col("order_name").isNotNull()),
        "order_name",
        "payout_id",
        "type",
        "amount",
        "fee",
        "net",
    )
    is_paid = null_as_false(col("status") == "PAID")
    amounts = {
        "charged": sum_where(is_type(CHARGE), "amount"),
        "refunded": sum_where(is_type(REFUND), "amount"),
        "fees": F.sum("fee"),
        "paid_out": sum_where(is_paid, "net"),
        "outstanding": sum_where(~is_paid, "net"),
    }
    cash_totals = (
        join_payouts(order_txns, payouts, "left", "status", "issued_date")
        .groupBy(order_number("order_name").alias("order_number"))
        .agg(
            *(amount.alias(name) for name, amount in amounts.items()),
            F.min(when(is_paid & is_type(CHARGE), col("issued_date"))).alias(
                "first_paid_out"
            ),
        )
    )
    orders = materialize(
        select_latest_values(
            order_versions,
            "currency",
            "created_date",
            order_number=order_number("name"),
        )
    )
    attributed_totals = (
        orders.groupBy("order_number")
        .agg(F.min("seq").alias("seq"))
        .join(cash_totals, "order_number", "left")
        .join(invoices, "order_number", "left")
        .drop("order_number")
    )
    return orders.join(attributed_totals, "seq", "left").select(
        "order_id",
        "order_number",
        "currency",
        *(to_money(name).alias(name) for name in amounts),
        datediff("first_paid_out", "created_date").alias("days_to_payout"),
        "invoice_amount",
    )
