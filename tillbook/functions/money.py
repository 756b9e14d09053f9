"""Column expressions for monetary amounts, which are always decimals to avoid rounding errors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, expr, lit

from tillbook.functions import ColumnOrName, column
from tillbook.schemas import MONEY_TYPE


def or_zero(number: ColumnOrName) -> Column:
    """Coalesce a null number to 0."""
    return coalesce(number, lit(0))


def to_money(number: ColumnOrName) -> Column:
    """Cast a number to ``MONEY_TYPE``, treating null as 0."""
    return or_zero(number).cast(MONEY_TYPE)


def _zero(kind: str) -> Column:
    return expr(f"CAST(0 AS {kind})")


def zero_money() -> Column:
    """Return 0.00 as ``MONEY_TYPE``."""
    return _zero(MONEY_TYPE)


def parse_money(text: ColumnOrName) -> Column:
    """Parse a string as ``MONEY_TYPE``, returning null if it is missing or not numeric."""
    return column(text).try_cast(MONEY_TYPE)


def outflow(amount: ColumnOrName) -> Column:
    """Return an amount as a cash outflow (its negated absolute value), treating null as 0."""
    return -F.abs(or_zero(amount))


def total(
    items: ColumnOrName,
    amount: Callable[[Column], Column] = column,
    kind: str = MONEY_TYPE,
) -> Column:
    """Sum ``amount`` over an array column within each row, without a shuffle.

    Null amounts are skipped, and a null or empty array sums to 0.
    """
    zero = _zero(kind)
    array_sum = aggregate(
        items, zero, lambda acc, item: (acc + coalesce(amount(item), zero)).cast(kind)
    )
    return coalesce(array_sum, zero)
