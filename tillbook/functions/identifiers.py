"""Column expressions for order numbers and resource IDs, and placeholders for missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, right, when

from tillbook.functions import ColumnOrName
from tillbook.functions.text import after_last

# Placeholders for missing values in the order exports and payout reports.
UNAVAILABLE = "Unavailable"
NOT_APPLICABLE = "N/A"

ID_PREFIX = "gid://shop/"


def order_number(order_name: ColumnOrName) -> Column:
    """Convert an order name to its ERP order number by removing every ``#``."""
    return replace(order_name, lit("#"))


def resource_id(resource_type: str, numeric_id: ColumnOrName) -> Column:
    """Build a storefront global ID from a numeric ID, e.g. ``gid://shop/Order/17``."""
    return concat(lit(f"{ID_PREFIX}{resource_type}/"), numeric_id)


def short_payout_id(payout_id: ColumnOrName) -> Column:
    """Return the last ten characters of a payout ID, which finance uses as its reference."""
    return right(payout_id, lit(10))


def short_txn_id(txn_id: ColumnOrName) -> Column:
    """Strip the path prefix from a balance transaction ID."""
    return after_last(txn_id, "/")


def barcode_or_default(variant: Column, placeholder: str) -> Column:
    """Return the variant's barcode, even if null, or ``placeholder`` if the variant is null."""
    return when(variant.isNull(), placeholder).otherwise(variant["barcode"])
