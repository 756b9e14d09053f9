"""Column expressions shared by the operators. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, col, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def size_or_zero(items: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0)).cast("bigint")
