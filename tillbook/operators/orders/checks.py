"""Data quality checks that flag orders for invoice review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, exists, greatest, lower

from tillbook.functions import null_as_false, size_or_zero
from tillbook.functions.identifiers import order_number
from tillbook.functions.money import to_money, or_zero, total
from tillbook.functions.text import null_as_empty
from tillbook.operators.frames import named
from tillbook.operators.orders import amounts
from tillbook.operators.orders.gates import (
    READY,
    first_failed_rule,
    invoice_rules,
    is_sale,
)
from tillbook.operators.orders.selection import get_latest_orders, select_latest_values
from tillbook.operators.relational import skew_safe_join


def cap_children(orders: DataFrame, **caps: int) -> DataFrame:
    """Truncate each named array column to its cap, simulating a fetch without nested pagination."""
    return orders.withColumns(
        {name: F.slice(name, 1, cap) for name, cap in caps.items()}
    )


def _slice_after_cap(array_col: str, cap: int) -> Column:
    return F.slice(array_col, cap + 1, array_size(array_col))


def compute_truncation_losses(
    versions: DataFrame, line_cap: int, transaction_cap: int
) -> DataFrame:
    """Compute what `cap_children` would drop from the invoice of each order exceeding a cap."""
    dropped_lines = _slice_after_cap("lines", line_cap)
    dropped_transactions = _slice_after_cap("transactions", transaction_cap)
    exceeds_cap = (size_or_zero("lines") > line_cap) | (
        size_or_zero("transactions") > transaction_cap
    )
    affected_orders = get_latest_orders(versions, exceeds_cap)
    return affected_orders.select(
        "order_id",
        size_or_zero(dropped_lines).alias("lines_cut"),
        size_or_zero(dropped_transactions).alias("transactions_cut"),
        total(amounts.active_lines(dropped_lines), amounts.line_net).alias(
            "subtotal_lost"
        ),
        amounts.transaction_fees(dropped_transactions).alias("fees_lost"),
    )


def find_header_mismatches(versions: DataFrame) -> DataFrame:
    """Return orders whose header totals differ from the totals computed from their lines."""
    computed = {
        "subtotal": total("active", amounts.line_net),
        "discounts": total("active", amounts.line_discounts)
        + amounts.shipping_discounts(),
        "tax": total("active", amounts.line_tax) + amounts.shipping_tax(),
        "shipping": amounts.shipping_price(),
    }
    header_cols = ("subtotal", "total_discounts", "total_tax", "total_shipping")
    differences = {
        f"{name}_gap": to_money(or_zero(header_col) - col(f"computed_{name}"))
        for name, header_col in zip(computed, header_cols, strict=True)
    }
    is_edited = exists(
        "lines",
        lambda line: or_zero(line["current_quantity"]) != or_zero(line["quantity"]),
    )
    totals = {f"computed_{name}": to_money(value) for name, value in computed.items()}
    with_active_lines = versions.withColumn("active", amounts.active_lines())
    return (
        select_latest_values(
            with_active_lines, *header_cols, **totals, edited=null_as_false(is_edited)
        )
        .select("order_id", *totals, *named(**differences), "edited")
        .filter(greatest(*map(F.abs, differences)) > 0)
    )


def find_uninvoiced_sales(
    versions: DataFrame, invoices: DataFrame, within_lookback: Column
) -> DataFrame:
    """Return sales skipped by the invoice export that have no invoice tag or ledger invoice.

    ``obstacle`` gives the reason: ``fulfillment``, ``too_old``, or ``status_spelling`` for a
    version from the REST API. ``may_still_export`` flags recent, unshipped orders. A later version
    of these may become eligible, so reissuing them now risks a duplicate invoice.
    """
    rules = invoice_rules()
    fulfillment = lower(null_as_empty("fulfillment_status"))
    diagnostic_rules = {
        "fulfillment": fulfillment.isin("", "unfulfilled"),
        "too_old": within_lookback,
        "status_spelling": rules["unpaid"] & rules["fulfillment"],
    }
    orders = select_latest_values(
        versions,
        "name",
        "created_date",
        order_number=order_number("name"),
        owed=is_sale() & rules["reship"] & rules["tagged"],
        obstacle=first_failed_rule(diagnostic_rules),
        may_still_export=within_lookback & (fulfillment != "fulfilled"),
    )
    blocked_orders = orders.filter(col("owed") & (col("obstacle") != READY))
    return skew_safe_join(
        blocked_orders, invoices, ["order_number"], "left_anti"
    ).select("order_id", "name", "created_date", "obstacle", "may_still_export")
