"""Add export tags to stored orders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    when,
)

from tillbook.functions import size_or_zero
from tillbook.functions.text import null_as_empty


def build_conditional_tags(conditions: Mapping[str, Column]) -> Column:
    """Build an array of the tags whose condition is true, preserving the mapping's order."""
    return array_compact(
        array(*(when(condition, tag) for tag, condition in conditions.items()))
    )


def add_tags(orders: DataFrame, new_tags_col: str) -> DataFrame:
    """Append the tags in the array column ``new_tags_col`` to both ``tags`` and ``tags_raw``.

    This is idempotent: ``tags`` skips existing elements and ``tags_raw`` skips existing
    substrings. Orders with no tags to add are left unchanged.
    """
    existing_tags = coalesce(array_compact("tags"), array())
    merged_tags = concat(existing_tags, array_except(new_tags_col, existing_tags))
    merged_tags_raw = aggregate(
        new_tags_col,
        null_as_empty("tags_raw"),
        lambda acc, tag: when(acc.contains(tag), acc).otherwise(
            concat_ws(", ", acc, tag)
        ),
    )
    no_new_tags = size_or_zero(new_tags_col) == 0
    return orders.withColumns(
        {
            "tags": when(no_new_tags, col("tags")).otherwise(merged_tags),
            "tags_raw": when(no_new_tags, col("tags_raw")).otherwise(merged_tags_raw),
        }
    )
