"""Build summary records for payouts, balance transactions and per-order refunds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillbook.functions.money import to_money, or_zero
from tillbook.operators.frames import conform_to_schema
from tillbook.schemas import MONEY_TYPE

_RECORD_SCHEMA = f"""
    record_type string, record_id string, action string, status string, in_payout string,
    record_date date, amount {MONEY_TYPE}, entries bigint
"""


def _build_records(
    record_type: str, df: DataFrame, actions: DataFrame, **fields: Column
) -> DataFrame:
    """Join ``df`` to ``actions`` and conform the result to the record schema.

    ``actions`` holds the join key followed by ``action``. Keys missing from it default to ``kept``.
    """
    join_key = actions.columns[0]
    base_fields = {
        "record_type": lit(record_type),
        "record_id": col(join_key),
        "action": coalesce("action", lit("kept")),
    }
    return conform_to_schema(
        df.join(actions, join_key, "full").withColumns(base_fields | fields),
        _RECORD_SCHEMA,
    )


def build_payout_records(
    payouts: DataFrame, actions: DataFrame, txns: DataFrame
) -> DataFrame:
    """Build a record per payout with its net amount and its transaction count as ``entries``."""
    txn_counts = txns.groupBy("payout_id").agg(count("*").alias("entries"))
    fields = {"record_date": col("issued_date"), "amount": col("net")}
    with_counts = payouts.join(txn_counts, "payout_id", "left")
    return _build_records(
        "payout", with_counts, actions, entries=or_zero("entries"), **fields
    )


def build_txn_records(txns: DataFrame, actions: DataFrame) -> DataFrame:
    """Build a record per transaction with its amount and payout ID."""
    fields = {"in_payout": col("payout_id"), "record_date": col("txn_date")}
    return _build_records("txn", txns, actions, **fields)


def build_refund_records(refunds: DataFrame, actions: DataFrame) -> DataFrame:
    """Build a record per order with its raw refund row count and deduplicated refund total."""
    order_totals = (
        refunds.groupBy("order_id", "refund_id", "total")
        .agg(count("*").alias("entries"), F.max("created_date").alias("record_date"))
        .groupBy("order_id")
        .agg(
            F.sum("entries").alias("entries"),
            F.max("record_date").alias("record_date"),
            F.sum("total").alias("amount"),
        )
    )
    return _build_records(
        "refunds",
        order_totals,
        actions,
        amount=to_money("amount"),
        entries=or_zero("entries"),
    )
