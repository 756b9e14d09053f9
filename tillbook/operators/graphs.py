"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from tillbook.functions.money import or_zero
from tillbook.operators.relational import skew_safe_join
from tillbook.storage import materialize

# Each iteration doubles the distance covered, so only a cycle can exceed this limit.
_MAX_ITERATIONS = 48


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve a forest's ``(node, parent)`` edges to ``(node, root, depth)`` by pointer jumping.

    Each iteration advances a node's pointer to its ancestor's ancestor and materializes the result.
    """
    paths = edges.select(
        "node",
        col("parent").alias("root"),
        lit(1).cast("bigint").alias("depth"),
        lit(False).alias("arrived"),
    )
    for _ in range(_MAX_ITERATIONS):
        next_hops = paths.select(
            col("node").alias("root"),
            struct("root", "depth", "arrived").alias("onward"),
        )
        jumped = skew_safe_join(
            paths.filter(~col("arrived")), next_hops, ["root"], "left"
        ).select(
            "node",
            coalesce("onward.root", "root").alias("root"),
            (col("depth") + or_zero("onward.depth")).alias("depth"),
            coalesce("onward.arrived", lit(True)).alias("arrived"),
        )
        paths = materialize(jumped.unionByName(paths.filter("arrived")))
        if paths.filter(~col("arrived")).isEmpty():
            return paths.drop("arrived")
    raise ValueError("the links contain a cycle")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )


def _relabel_with_roots(df: DataFrame, name: str, roots: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        df, roots.select(col("node").alias(name), "root"), [name], "left"
    )
    return joined.withColumn(name, coalesce("root", name)).drop("root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` from ``(a, b)`` edges, labeling components by minimum node.

    The minimum nodes themselves are omitted. Each iteration links every node to its smallest
    neighbor and contracts the resulting trees to their roots, which at least halves the number
    of nodes every two iterations.
    """
    edges = materialize(_canonicalize_edges(edges))
    members = edges.toDF("node", "component").limit(0)
    while not edges.isEmpty():
        roots = find_roots(edges.groupBy("a").agg(F.min("b")).toDF("node", "parent"))
        members = _relabel_with_roots(members, "component", roots).unionByName(
            roots.select("node", col("root").alias("component"))
        )
        contracted = _relabel_with_roots(
            _relabel_with_roots(edges, "a", roots), "b", roots
        )
        edges = materialize(_canonicalize_edges(contracted))
    return members.select("node", "component")
