"""Column expressions that total an order's lines, shipping lines and transactions.

All sums are computed within the order's row. Null arrays count as empty and null numbers as 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, lit, lower, try_element_at, when

from tillbook.functions import ColumnOrName
from tillbook.functions.money import to_money, or_zero, total


def active_lines(lines: ColumnOrName = "lines") -> Column:
    """Return the lines with a positive quantity after edits."""
    return F.filter(lines, lambda line: line["current_quantity"] > 0)


def line_tax(line: Column) -> Column:
    """Sum the taxes on a line."""
    return total(line["taxes"]["price"])


def line_discounts(line: Column) -> Column:
    """Sum the discounts on a line or a shipping line."""
    return total(line["discounts"])


def line_net(line: Column) -> Column:
    """Return unit price times current quantity, minus the full (not prorated) discounts."""
    return to_money(line["unit_price"] * line["current_quantity"]) - line_discounts(
        line
    )


def _vat_entries(line: Column) -> Column:
    return F.filter(line["taxes"], lambda tax: lower(tax["title"]) == "vat")


def line_vat(line: Column) -> Column:
    """Sum a line's taxes titled VAT (case-insensitive)."""
    return total(_vat_entries(line)["price"])


def line_vat_rate(line: Column) -> Column:
    """Return a line's last non-null VAT rate, or 0 if there is none."""
    return or_zero(try_element_at(array_compact(_vat_entries(line)["rate"]), lit(-1)))


def shipping_price() -> Column:
    """Sum the prices of all shipping lines."""
    return total("shipping_lines.price")


def shipping_tax() -> Column:
    """Sum the taxes on all shipping lines."""
    return total("shipping_lines.taxes", total)


def shipping_discounts() -> Column:
    """Sum the discounts on all shipping lines."""
    return total("shipping_lines.discounts", total)


def transaction_fees(transactions: ColumnOrName = "transactions") -> Column:
    """Sum the fees of all successful transactions, regardless of kind."""
    return total(
        transactions, lambda txn: when(txn["status"] == "SUCCESS", total(txn["fees"]))
    )


def uncaptured_amount() -> Column:
    """Subtract the last successful capture from the last successful authorization.

    The result is null if either is missing.
    """

    def get_last_amount(kind: str) -> Column:
        successful_txns = F.filter(
            "transactions",
            lambda txn: (txn["kind"] == kind) & (txn["status"] == "SUCCESS"),
        )
        return try_element_at(successful_txns, lit(-1))["amount"]

    return get_last_amount("AUTHORIZATION") - get_last_amount("CAPTURE")
