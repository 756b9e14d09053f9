"""Match refund transactions (claims) to the refunds recorded on their orders.

The provider reports only an order and an amount. Matching checks three tiers in priority order
and uses the first with an exact amount match, even if that match has no line items:

1. the first refund under one of the order's returns;
2. order-level refunds, up to and including the first non-manual one;
3. the uncaptured part of an authorisation.

A refund can match any number of transactions, so the result depends only on order and amount.
It is computed once per such pair, instead of comparing every transaction with every refund.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from tillbook.functions import size_or_zero
from tillbook.functions.dates import format_report_date
from tillbook.functions.identifiers import (
    NOT_APPLICABLE,
    barcode_or_default,
    order_number,
    short_payout_id,
    short_txn_id,
)
from tillbook.functions.money import to_money, zero_money, or_zero, outflow, total
from tillbook.operators.bloom import prefilter_by_keys
from tillbook.operators.frames import named, record
from tillbook.operators.orders.amounts import uncaptured_amount
from tillbook.operators.orders.selection import (
    select_latest_values,
    join_orders_by_number,
)
from tillbook.operators.payments.payouts import REFUND, deduplicate_txns, is_type
from tillbook.operators.relational import skew_safe_join
from tillbook.operators.running import with_row_number
from tillbook.schemas import MONEY_TYPE
from tillbook.storage import materialize

_MATCH_KEY = ["order_id", "target"]
# Rounding tolerance between a payment and its refund.
_CENT = Decimal("0.01")


def deduplicate_refunds(refunds: DataFrame) -> DataFrame:
    """Deduplicate refunds by order, origin and position. Duplicates are always exact copies."""
    return refunds.dropDuplicates(["order_id", "origin", "return_pos", "refund_pos"])


def _is_manual() -> Column:
    """Check whether a refund is a staff-issued, order-level amount with no item or shipping lines."""
    has_lines = size_or_zero("lines") + size_or_zero("shipping_lines") > 0
    return (col("origin") == "order") & ~has_lines


def _refund_sort_key() -> Column:
    return struct("return_pos", "refund_pos")


def build_refund_claims(period_txns: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Return refund transactions with the ``target`` amount to match and their order, if known."""
    refund_txns = period_txns.filter(is_type(REFUND)).distinct()
    claims = refund_txns.withColumn("target", F.abs(to_money("amount")))
    return join_orders_by_number(
        claims, order_versions, "left", uncaptured=uncaptured_amount()
    )


def find_matching_refunds(refunds: DataFrame, claims: DataFrame) -> DataFrame:
    """Find the refunds matched by the first two tiers for each claimed order and amount."""
    refunds = prefilter_by_keys(refunds, "order_id", claims.select("order_id"))
    candidates = refunds.withColumnRenamed("total", "target")
    from_return = col("origin") == "return"
    from_order = col("origin") == "order"
    bounds = candidates.groupBy(*_MATCH_KEY).agg(
        F.min(when(from_return, _refund_sort_key())).alias("first_return"),
        F.min(when(from_order & ~_is_manual(), _refund_sort_key())).alias("stop"),
    )
    first_return = col("first_return")
    upper_bound = col("stop")
    is_match = when(
        first_return.isNotNull(), from_return & (_refund_sort_key() == first_return)
    ).otherwise(
        from_order & (upper_bound.isNull() | (_refund_sort_key() <= upper_bound))
    )
    claimed_bounds = bounds.join(
        claims.select(*_MATCH_KEY).distinct(), _MATCH_KEY, "left_semi"
    )
    matches = skew_safe_join(candidates, claimed_bounds, _MATCH_KEY).filter(is_match)
    return deduplicate_refunds(matches.drop("first_return", "stop"))


def attribute_claims(claims: DataFrame, matches: DataFrame) -> DataFrame:
    """Add each claim's ``status``, matched refund count and last matched refund ID."""
    match_summary = matches.groupBy(*_MATCH_KEY, col("origin").alias("tier")).agg(
        count("*").alias("refund_count"),
        max_by("refund_id", _refund_sort_key()).alias("refund_id"),
    )
    status = (
        when(col("order_id").isNull(), "no_order")
        .when(col("tier").isNotNull(), col("tier"))
        .when(col("uncaptured") == col("target"), "auth_release")
        .otherwise("unmatched")
    )
    return (
        skew_safe_join(claims, match_summary, _MATCH_KEY, "left")
        .withColumns({"status": status, "refund_count": or_zero("refund_count")})
        .drop("tier")
    )


def find_auth_releases(claims: DataFrame, refunds: DataFrame) -> DataFrame:
    """Find claims that `attribute_claims` would label ``auth_release``, without ranking refunds."""
    refunds = prefilter_by_keys(refunds, "order_id", claims.select("order_id"))
    granted_refunds = refunds.filter(col("origin").isin("return", "order"))
    granted_refunds = granted_refunds.select(
        "order_id", col("total").alias("target")
    ).distinct()
    candidates = claims.filter(col("uncaptured") == col("target"))
    return skew_safe_join(candidates, granted_refunds, _MATCH_KEY, "left_anti")


def _build_placeholder_line(label: str) -> Column:
    """Build a placeholder line for a refunded amount that has no line items."""
    return record(
        variant=record(barcode=lit(label)),
        sku=lit(NOT_APPLICABLE),
        quantity=lit(0).cast("bigint"),
        subtotal=col("target"),
        tax=zero_money(),
    )


def _get_refunded_lines(matches: DataFrame) -> DataFrame:
    """Explode the matches for each order and amount into lines, each with its refund's totals."""
    # Every match before the last is a manual refund with one line, so its rank is the line offset.
    ranked = with_row_number(
        matches,
        "earlier",
        groups=_MATCH_KEY,
        order=["return_pos", "refund_pos"],
        start=0,
    )
    manual_lines = array(_build_placeholder_line("Manual Refund"))
    lines = when(_is_manual(), manual_lines).otherwise(col("lines"))
    return ranked.select(
        *_MATCH_KEY,
        "earlier",
        "origin",
        "created_date",
        total("shipping_lines.subtotal").alias("shipping"),
        total("shipping_lines.tax").alias("shipping_tax"),
        when(col("origin") == "return", get("return_fees", 0)).alias("return_fee"),
        posexplode(lines).alias("line_pos", "line"),
    )


def _on_first_line(amount_col: str) -> Column:
    return when(or_zero("line_pos") == 0, col(amount_col))


def build_detail_rows(
    claims: DataFrame, refunds: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build one row per refunded line, manual refund and authorisation release of each claim.

    Refund totals appear on the refund's first line only. ``extra_cols`` are claim columns to
    append. ``claims`` is read more than once.
    """
    refund_rows = skew_safe_join(
        claims, _get_refunded_lines(find_matching_refunds(refunds, claims)), _MATCH_KEY
    )
    release_rows = find_auth_releases(claims, refunds).withColumn(
        "line", _build_placeholder_line("Auth Release")
    )
    refund_date = when(col("origin") == "order", col("created_date")).otherwise(
        col("txn_date")
    )
    return refund_rows.unionByName(release_rows, allowMissingColumns=True).select(
        "txn_id",
        or_zero(col("earlier") + col("line_pos")).cast("int").alias("row_pos"),
        "order_number",
        short_payout_id("payout_id").alias("payout_short_id"),
        format_report_date(refund_date).alias("refund_date"),
        outflow(_on_first_line("target")).alias("refund_amount"),
        barcode_or_default(col("line.variant"), NOT_APPLICABLE).alias("upc"),
        "line.sku",
        or_zero("line.quantity").alias("quantity"),
        outflow("line.subtotal").alias("subtotal"),
        outflow("line.tax").alias("tax"),
        outflow(_on_first_line("shipping")).alias("shipping"),
        outflow(_on_first_line("shipping_tax")).alias("shipping_tax"),
        or_zero(_on_first_line("return_fee")).alias("return_fee"),
        short_txn_id("txn_id").alias("txn_short_id"),
        *extra_cols,
    )


def _find_repeated_payments(txns: DataFrame, order_versions: DataFrame) -> DataFrame:
    refund_txns = txns.filter(is_type(REFUND) & col("amount").isNotNull())
    repeated_payments = (
        deduplicate_txns(refund_txns, "order_name", "amount")
        .groupBy(
            *named(order_number=order_number("order_name"), amount=F.abs("amount"))
        )
        .agg(count("*").alias("paid_count"))
        .filter(col("paid_count") > 1)
    )
    return join_orders_by_number(repeated_payments, order_versions, "inner").drop(
        "order_number"
    )


def _count_granted_refunds(refunds: DataFrame) -> DataFrame:
    return refunds.groupBy("order_id", col("total").alias("amount")).agg(
        count_distinct("refund_id").alias("granted_count")
    )


def find_duplicate_claims(
    txns: DataFrame, order_versions: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Find refund amounts that were paid more times than they were granted on the order."""
    excess_count = col("paid_count") - col("granted_count")
    return (
        _find_repeated_payments(txns, order_versions)
        .join(_count_granted_refunds(refunds), ["order_id", "amount"])
        .filter(excess_count > 0)
        .withColumn("overpaid", to_money(col("amount") * excess_count))
    )


def _get_refund_payments(
    txns: DataFrame, orders: DataFrame, granted_refunds: DataFrame
) -> DataFrame:
    """Count and sum refund payments per order number, excluding authorisation releases."""
    join_keys = ["order_number", "amount"]
    refund_txns = deduplicate_txns(
        txns.filter(is_type(REFUND)), "order_name", "amount"
    ).select(*named(order_number=order_number("order_name"), amount=F.abs("amount")))
    uncaptured = orders.select(
        "order_number", col("uncaptured").alias("amount")
    ).dropna()
    auth_releases = uncaptured.subtract(granted_refunds.select(join_keys))
    return (
        skew_safe_join(refund_txns.dropna(), auth_releases, join_keys, "left_anti")
        .groupBy("order_number")
        .agg(count("*").alias("paid_count"), F.sum("amount").alias("paid"))
    )


def find_unpaid_refunds(
    txns: DataFrame, order_versions: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Find orders whose ``granted`` refunds exceed what was ``paid``, with the amount ``owed``.

    A difference of up to a cent per payment, in either direction, is a ``near_miss`` and not worth
    paying. The other statuses are ``unpaid``, ``partly_paid`` and ``unknown_order``, for which
    payments cannot be traced. Payments reference only the order number, so orders that share one
    are aggregated under their lowest order ID.
    """
    uncaptured = uncaptured_amount().cast(MONEY_TYPE)
    orders = materialize(
        select_latest_values(
            order_versions, order_number=order_number("name"), uncaptured=uncaptured
        )
    )
    by_refund = refunds.filter(col("total") > 0).groupBy("order_id", "refund_id")
    granted_refunds = by_refund.agg(F.max("total").alias("amount"))
    granted_refunds = materialize(
        skew_safe_join(granted_refunds, orders, ["order_id"], "left")
    )
    is_unknown = col("order_number").isNull()
    owed = col("owed")
    granted_totals = granted_refunds.groupBy(
        "order_number", when(is_unknown, col("order_id"))
    ).agg(
        F.min("order_id").alias("order_id"),
        count("*").alias("granted_count"),
        to_money(F.sum("amount")).alias("granted"),
    )
    status = (
        when(is_unknown, "unknown_order")
        .when(col("paid_count") == 0, "unpaid")
        .when(F.abs(owed).between(_CENT, col("paid_count") * _CENT), "near_miss")
        .when(owed > 0, "partly_paid")
    )
    return (
        skew_safe_join(
            granted_totals,
            _get_refund_payments(txns, orders, granted_refunds),
            ["order_number"],
            "left",
        )
        .withColumns({"paid_count": or_zero("paid_count"), "paid": to_money("paid")})
        .withColumn("owed", to_money(col("granted") - col("paid")))
        .withColumn("status", status)
        .filter(col("status").isNotNull())
        .select(
            "order_id",
            "granted_count",
            "granted",
            "paid_count",
            "paid",
            "owed",
            "status",
        )
    )
