"""Helpers for aliasing, casting and flattening columns."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def named(**exprs: Column) -> list[Column]:
    """Alias each expression with its keyword name, for unpacking into ``select`` or ``agg``."""
    return [expr.alias(name) for name, expr in exprs.items()]


def record(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*named(**fields))


def quoted(name: str) -> str:
    """Quote a column name so that it resolves even if it contains dots or backticks."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def conform_to_schema(df: DataFrame, schema: str, *extra_cols: str) -> DataFrame:
    """Reorder and cast columns to match a DDL schema, filling missing columns with null.

    Values that cannot be cast become null, at any nesting depth. Nested fields are
    matched by position. ``extra_cols`` names columns to keep after the schema's columns.
    """
    existing = {name.lower() for name in df.columns}
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    casts = [
        f"try_cast({quoted(name) if name in existing else 'NULL'} AS {dtype}) AS {quoted(name)}"
        for name, dtype in dtypes.items()
    ]
    return df.selectExpr(*casts, *extra_cols)


def _flatten_column(column: Column, path: str, dtype: DataType) -> Iterator[Column]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _flatten_column(
                column[field.name], f"{path}.{field.name}", field.dataType
            )
    elif isinstance(dtype, ArrayType | MapType):
        yield to_json(column, {"ignoreNullFields": "false"}).alias(path)
    else:
        yield column.alias(path)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten structs into columns with dotted names, serializing arrays and maps as JSON."""
    return df.select(
        [
            leaf
            for field in df.schema
            for leaf in _flatten_column(
                col(quoted(field.name)), field.name, field.dataType
            )
        ]
    )
