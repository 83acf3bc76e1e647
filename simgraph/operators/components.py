"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.sources.tables import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie the smaller neighbours of a vertex, and the vertex itself, to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every vertex that an edge joins to another one: ``id, component``.

    ``component`` is the smallest vertex reachable.  Loops, repeats and nulls are
    ignored.  The number of passes grows with the logarithm of a component's
    diameter; each is checkpointed, so neither a long chain nor a hub is ever held by
    one task.
    """
    graph = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct()
    seen = None
    while True:
        graph = cut_lineage(_small_star(_large_star(graph).distinct()).distinct())
        mark = graph.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return graph.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = mark
