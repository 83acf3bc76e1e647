"""Importance of entities, spread along the edges of the graph until it settles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.sources.tables import cut_lineage

DAMPING = 0.85
ERROR = 0.005
"""Largest relative error of a score."""


def entity_ranks(entities: DataFrame, edges: DataFrame, damping: float = DAMPING, error: float = ERROR) -> DataFrame:
    """A score for every entity, summing to 1: ``id, score``.

    Each entity passes ``damping`` of its score on, in equal parts along its outgoing edges
    or, without any, to all entities; the rest of all scores is shared by all.  What all get
    alike only scales the scores, so it is left out and they are divided by their sum in the
    end.  Each pass adds what has travelled one edge further.  If no entity gets more than r
    times what it got in the pass before, that holds for all later passes, so what is still to
    come is at most r / (1 - r) times the last gain; passes end when that is within ``error``.
    """
    out = edges.groupBy("src").agg(F.count("*").alias("out"))
    shares = edges.groupBy("src", "dst").agg(F.count("*").alias("n")).join(out, "src").select("src", "dst", (damping * F.col("n") / F.col("out")).alias("share"))
    # Every pass shuffles the edges, so numbers stand for the ids, which are longer.
    numbers = cut_lineage(entities.select("id", F.monotonically_increasing_id().alias("v")))
    for end in ("src", "dst"):
        shares = shares.join(numbers.select(F.col("id").alias(end), F.col("v").alias(f"_{end}")), end)
    shares = cut_lineage(shares.select(F.col("_src").alias("v"), F.col("_dst").alias("dst"), "share").repartition("v"))
    state = cut_lineage(numbers.select("v", F.lit(1.0).alias("score"), F.lit(1.0).alias("gain"), F.lit(1.0).alias("before")).repartition("v"))
    while True:
        sent = shares.join(state.where("gain > 0").select("v", "gain"), "v").groupBy("dst").agg(F.sum(F.col("share") * F.col("gain")).alias("got"))
        got = F.coalesce("got", F.lit(0.0))
        state = cut_lineage(state.join(sent.withColumnRenamed("dst", "v"), "v", "left").select("v", (F.col("score") + got).alias("score"), got.alias("gain"), F.col("gain").alias("before")))
        last = state.where("gain > 0").agg(F.max(F.col("gain") / F.col("before")).alias("r"), F.max(F.col("gain") / F.col("score")).alias("gain")).first()
        if last["gain"] is None or last["r"] < 1 and last["gain"] * last["r"] / (1 - last["r"]) <= error:
            total = state.agg(F.sum("score")).first()[0]
            return numbers.join(state, "v").select("id", (F.col("score") / F.lit(total)).alias("score"))
