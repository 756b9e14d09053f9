"""Trace replacement orders back to the original order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, struct, substr

from tillbook.functions.identifiers import order_number
from tillbook.functions.money import or_zero
from tillbook.operators.graphs import find_roots
from tillbook.operators.orders.selection import select_latest_values
from tillbook.operators.relational import skew_safe_join
from tillbook.operators.running import with_preceding_aggregate
from tillbook.storage import materialize

RESHIP_PREFIX = "reship-"


def _find_parents(orders: DataFrame, replacements: DataFrame) -> DataFrame:
    """Find each replacement's parent: the first earlier-created order with the referenced number.

    Orders and replacements are unioned into one timeline per number, and a running minimum picks
    the parent. A range join on creation time would produce a quadratic number of pairs.
    """
    candidates = orders.select(
        col("own_number").alias("number"),
        "created_at",
        "seq",
        struct("seq", "order_id").alias("candidate"),
    )
    parent_numbers = replacements.select("number").distinct()
    timeline = replacements.unionByName(
        skew_safe_join(candidates, parent_numbers, ["number"], "left_semi"),
        allowMissingColumns=True,
    ).withColumn("is_candidate", col("candidate").isNotNull())
    with_parents = with_preceding_aggregate(
        timeline,
        "parent",
        col("candidate"),
        groups=["number"],
        # Replacements sort first on timestamp ties, so only strictly earlier orders can match.
        order=["created_at", "is_candidate", "seq"],
        combine=F.min,
    )
    return with_parents.filter(~col("is_candidate")).select(
        col("order_id").alias("node"), col("parent.order_id").alias("parent")
    )


def trace_reships(versions: DataFrame) -> DataFrame:
    """Return each replacement's parent order, root order and depth in the reship chain."""
    reship_tag = get(F.filter("tags", lambda tag: tag.startswith(RESHIP_PREFIX)), 0)
    parent_number = substr(reship_tag, lit(len(RESHIP_PREFIX) + 1))
    orders = materialize(
        select_latest_values(
            versions,
            "created_at",
            own_number=order_number("name"),
            number=parent_number,
        )
    )
    replacements = orders.filter(col("number").isNotNull()).drop("own_number")
    parents = materialize(_find_parents(orders, replacements))
    roots = find_roots(parents.filter(col("parent").isNotNull()))
    return parents.join(roots, "node", "left").select(
        col("node").alias("order_id"),
        col("parent").alias("parent_order_id"),
        coalesce("root", "node").alias("root_order_id"),
        or_zero("depth").cast("int").alias("depth"),
    )
