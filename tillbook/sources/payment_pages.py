"""Parsers for payout and balance transaction API pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillbook.functions.dates import parse_iso_timestamp, parse_local_date
from tillbook.operators.frames import conform_to_schema
from tillbook.operators.relational import last_per_key
from tillbook.schemas import BALANCE_TXNS_SCHEMA, PAYOUTS_SCHEMA
from tillbook.sources.landed import AMOUNT_TYPE, PageShape

# Maps payout summary columns to the provider's field names.
_SUMMARY_FIELD_MAP = {
    "charges": "chargesGross",
    "refunds": "refundsFeeGross",
    "adjustments": "adjustmentsGross",
    "reserved_funds": "reservedFundsGross",
    "fees": "chargesFee",
    "retried": "retriedPayoutsGross",
}
_SUMMARY_FIELDS = ", ".join(
    f"{name} {AMOUNT_TYPE}" for name in _SUMMARY_FIELD_MAP.values()
)

PAYOUT_PAGES = PageShape(
    "payouts",
    "data.paymentsAccount.payouts.edges",
    f"""struct<node struct<
        id string, issuedAt string, status string, net struct<amount string, currencyCode string>,
        summary struct<{_SUMMARY_FIELDS}>>>""",
)

BALANCE_PAGES = PageShape(
    "balance_txns",
    "data.paymentsAccount.balanceTransactions.edges",
    f"""struct<node struct<
        id string, transactionDate string, type string, associatedOrder struct<name string>,
        amount {AMOUNT_TYPE}, fee {AMOUNT_TYPE}, net {AMOUNT_TYPE}, associatedPayout struct<id string>>>""",
)


def _get_latest_records(
    records: DataFrame, schema: str, key: str, **fields: Column
) -> DataFrame:
    records = records.withColumns({key: col("record.node.id"), **fields})
    conformed = conform_to_schema(records.filter(col(key).isNotNull()), schema)
    return last_per_key(conformed, [key], ["seq"]).select(conformed.columns)


def parse_latest_payouts(records: DataFrame) -> DataFrame:
    """Return the latest record for each payout, in the ``payouts`` schema."""
    node = col("record.node")
    return _get_latest_records(
        records,
        PAYOUTS_SCHEMA,
        "payout_id",
        issued_at=parse_iso_timestamp(node["issuedAt"]),
        issued_date=parse_local_date(node["issuedAt"]),
        status=node["status"],
        net=node["net"]["amount"],
        currency=node["net"]["currencyCode"],
        **{
            name: node["summary"][field]["amount"]
            for name, field in _SUMMARY_FIELD_MAP.items()
        },
    )


def parse_latest_txns(records: DataFrame) -> DataFrame:
    """Return the latest record for each balance transaction, in the ``balance_txns`` schema."""
    node = col("record.node")
    return _get_latest_records(
        records,
        BALANCE_TXNS_SCHEMA,
        "txn_id",
        txn_date=parse_local_date(node["transactionDate"]),
        type=node["type"],
        order_name=node["associatedOrder"]["name"],
        payout_id=node["associatedPayout"]["id"],
        **{name: node[name]["amount"] for name in ("amount", "fee", "net")},
    )
