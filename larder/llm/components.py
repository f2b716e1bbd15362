"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with the ``root`` of its component.

    Each iteration maps every node to whichever of itself and its neighbours has the lowest seeded
    hash. This removes a constant fraction of the nodes regardless of topology, so even a long chain
    converges in a logarithmic number of iterations. Edges of high-degree nodes are aggregated
    map-side before the shuffle. ``materialize`` stores each iteration's DataFrames, and the result
    reads from them.
    """
    mappings = []
    edges = materialize(edges.filter("a != b"))
    while not edges.isEmpty():
        mapping = materialize(_moves(edges, seed=len(mappings)))
        mappings.append(mapping)
        mapped_edges = edges.join(mapping.toDF("a", "x"), "a").join(
            mapping.toDF("b", "y"), "b"
        )
        contracted_edges = mapped_edges.filter("x != y").selectExpr(
            "least(x, y) AS a", "greatest(x, y) AS b"
        )
        edges = materialize(contracted_edges.distinct())

    roots = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        joined_df = mapping.join(roots.toDF("target", "root"), "target", "left")
        roots = joined_df.select("node", coalesce("root", "target"))
    return roots.toDF("node", "root")


def _moves(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )
