"""Payouts and their balance transactions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.dates import format_report_date
from tillbook.functions.identifiers import (
    NOT_APPLICABLE,
    order_number,
    short_payout_id,
    short_txn_id,
)
from tillbook.functions.money import to_money, zero_money, or_zero
from tillbook.operators.bloom import prefilter_by_keys
from tillbook.operators.frames import named
from tillbook.operators.relational import last_per_key, skew_safe_join

CHARGE = "CHARGE"
REFUND = "REFUND"
TRANSFER = "TRANSFER"

SUMMARY_AMOUNTS = (
    "charges",
    "refunds",
    "adjustments",
    "reserved_funds",
    "fees",
    "retried",
)


def is_type(*types: str) -> Column:
    """Check whether a transaction has one of the given types."""
    return col("type").isin(*types)


def sum_where(condition: Column, amount_col: str) -> Column:
    """Sum ``amount_col`` over the rows that match ``condition``, returning 0 if none do."""
    return to_money(F.sum(when(condition, col(amount_col))))


def deduplicate_txns(txns: DataFrame, *columns: str) -> DataFrame:
    """Select ``txn_id`` and ``columns``, and drop duplicates, which are always exact copies."""
    return txns.select("txn_id", *columns).distinct()


def deduplicate_payouts(payouts: DataFrame) -> DataFrame:
    """Return the latest record for each payout, by ``seq``."""
    return last_per_key(payouts, ["payout_id"], ["seq"])


def filter_issued_between(payouts: DataFrame, start: date, end: date) -> DataFrame:
    """Filter payouts to an inclusive date range, using the provider's reported issue date."""
    return payouts.filter(col("issued_date").between(start, end))


def join_payouts(
    txns: DataFrame, payouts: DataFrame, how: str, *columns: str
) -> DataFrame:
    """Add ``payout_seq`` and the given payout columns to each transaction."""
    details = deduplicate_payouts(payouts.select("payout_id", "seq", *columns))
    return skew_safe_join(
        txns, details.withColumnRenamed("seq", "payout_seq"), ["payout_id"], how
    )


def get_payout_txns(txns: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return the transactions that belong to the given payouts, including duplicates.

    The transfer of the payout itself to the bank is excluded.
    """
    non_transfers = txns.filter(~is_type(TRANSFER))
    non_transfers = prefilter_by_keys(
        non_transfers, "payout_id", payouts.select("payout_id")
    )
    joined = join_payouts(non_transfers, payouts, "inner", "currency", "issued_date")
    return joined.withColumn("order_number", order_number("order_name")).drop(
        "order_name"
    )


def list_transactions(period_txns: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate and format `get_payout_txns` rows for the report, appending ``extra_cols``."""
    return period_txns.distinct().select(
        "txn_id",
        "payout_id",
        format_report_date("txn_date").alias("txn_date"),
        "type",
        coalesce("order_number", lit(NOT_APPLICABLE)).alias("order_number"),
        *(or_zero(name).alias(name) for name in ("amount", "fee", "net")),
        "currency",
        short_txn_id("txn_id").alias("txn_short_id"),
        *extra_cols,
    )


def build_overview(payouts: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one row per payout with the provider's summary amounts, appending ``extra_cols``."""
    return deduplicate_payouts(payouts).select(
        "payout_id",
        format_report_date("issued_date").alias("payout_date"),
        short_payout_id("payout_id").alias("short_id"),
        "status",
        *(or_zero(name).alias(name) for name in SUMMARY_AMOUNTS),
        col("net").alias("total"),
        "currency",
        *extra_cols,
    )


def summarize(payouts: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each payout into charge, refund and adjustment rows with gross, fees and total."""

    def build_category(name: str, gross_col: str, fees: Column) -> Column:
        return struct(*named(category=lit(name), gross=to_money(gross_col), fees=fees))

    categories = array(
        build_category("Charges", "charges", to_money("fees")),
        build_category("Refunds", "refunds", zero_money()),
        build_category("Adjustments", "adjustments", zero_money()),
    )
    unpivoted = deduplicate_payouts(payouts).select(
        "payout_id", "currency", *extra_cols, inline(categories)
    )
    return unpivoted.select(
        "payout_id",
        "category",
        "gross",
        "fees",
        to_money(col("gross") - col("fees")).alias("total"),
        "currency",
        *extra_cols,
    )


def check_balances(payouts: DataFrame, txns: DataFrame) -> DataFrame:
    """Compute each payout's reported amounts minus its transaction totals."""
    non_transfers = txns.filter(~is_type(TRANSFER))
    txn_totals = (
        deduplicate_txns(non_transfers, "payout_id", "type", "amount", "fee", "net")
        .groupBy("payout_id")
        .agg(
            count("*").alias("txn_count"),
            sum_where(is_type(CHARGE), "amount").alias("booked_charges"),
            sum_where(is_type(CHARGE), "fee").alias("booked_fees"),
            sum_where(is_type(REFUND), "amount").alias("booked_refunds"),
            F.sum("net").alias("booked_net"),
        )
    )
    reported = {name: or_zero(name) for name in ("charges", "fees", "refunds")}
    reported["net"] = col("net") - or_zero("retried")
    differences = {
        f"{name}_gap": to_money(amount - or_zero(f"booked_{name}"))
        for name, amount in reported.items()
    }
    return (
        deduplicate_payouts(payouts)
        .join(txn_totals, "payout_id", "left")
        .select("payout_id", *named(txn_count=or_zero("txn_count"), **differences))
        .withColumn("balanced", greatest(*map(F.abs, differences)) == 0)
    )
