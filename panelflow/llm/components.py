"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.common import stored


def oriented(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """Distinct edges from the smaller to the larger end, without loops."""
    pair = edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    return stored(pair.filter("a < b").distinct(), "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the smallest node of their component.

    ``edges`` has two comparable columns ``a`` and ``b``. Returns ``node`` and
    ``root`` for every node that is not itself the smallest of its component.

    In every round each node hooks to its smallest smaller neighbour, parents are
    followed twice, and the edges are rewritten between the nodes found. A node
    seen again in a later round takes its later parent: the edge to the earlier
    one is still among the rewritten edges.
    """
    rest = oriented(edges, F.col("a"), F.col("b"))
    rounds = []
    while not rest.isEmpty():
        parents = rest.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        for _ in range(2):
            parents = stored(parents, "parents")
            above = parents.select(F.col("node").alias("via"), F.col("root").alias("above"))
            parents = parents.join(above, F.col("root") == F.col("via"), "left").select("node", F.coalesce("above", "root").alias("root"))
        parents = stored(parents, "parents")
        rounds.append(parents)
        of_a = parents.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        of_b = parents.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        moved = rest.join(of_a, "a", "left").join(of_b, "b", "left")
        rest = oriented(moved, F.coalesce("root_a", "a"), F.coalesce("root_b", "b"))
    if not rounds:
        return rest.select(F.col("b").alias("node"), F.col("a").alias("root"))
    found = rounds.pop()
    while rounds:
        parents = rounds.pop().join(found.select("node"), "node", "left_anti")
        above = found.select(F.col("node").alias("via"), F.col("root").alias("above"))
        parents = parents.join(above, F.col("root") == F.col("via"), "left").select("node", F.coalesce("above", "root").alias("root"))
        found = stored(found.unionByName(parents), "roots")
    return found
