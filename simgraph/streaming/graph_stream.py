"""Keeping the graph tables current while entity, membership and relationship requests
arrive as streams.

The three streams are tagged, carried as typed struct columns and unioned into one, so
one micro-batch sees whatever arrived of each.  Raw requests are kept as appended
batches.  Each batch recomputes, with the batch rules, only the elements it can change
and writes them as an overlay; the current graph is the newest row per element.  That
is what lets an edge that arrived before its entity appear once the entity does, and
makes arrival order and timestamp lateness irrelevant.  Generated edge ids come from
row content, so they never change once written.  Rejects are overlaid in the same way:
:func:`current_rejects` leaves out what a later batch has accepted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.functions.ids import sorted_props
from simgraph.operators.graph import EDGE_COLUMNS, VERTEX_COLUMNS, Graph, graph_elements, load_graph
from simgraph.sources.tables import read_table
from simgraph.streaming.common import read_batches, run_until_caught_up, stream_folder, table_stream, write_batch

KINDS = ("entities", "memberships", "relationships")


def _latest(changes: DataFrame | None, key: list[str], cols: list[str]) -> DataFrame | None:
    """The newest row per key across per-batch overlays."""
    if changes is None:
        return None
    rest = [c for c in cols if c not in key]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("batch")).alias("_l"))
    return latest.select(*key, *[F.col(f"_l.{c}").alias(c) for c in cols if c not in key])


def _rows(kind: str, rows: DataFrame, *more: str) -> DataFrame:
    """Requests as JSON text in a fixed order of columns, so that a row is found again in any batch."""
    if "props" in rows.columns:
        rows = rows.withColumn("props", sorted_props("props"))
    text = F.to_json(F.struct(*sorted(c for c in rows.columns if c != "reason")))
    return rows.select(F.lit(kind).alias("input"), text.alias("row"), *more)


def current_rejects(spark: SparkSession, folder: str) -> DataFrame | None:
    """The requests that are rejected by now: ``input, row, reason``; None before the first batch.

    A request that later batches judged again counts as in the last of them.
    """
    judged, rejects = (read_batches(spark, folder, name) for name in ("judged", "rejects"))
    if judged is None:
        return None
    last = judged.groupBy("input", "row").agg(F.max("batch").alias("batch"))
    return rejects.join(last, ["input", "row", "batch"]).select("input", "row", "reason")


def graph_changes_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Maintain vertices and edges from request streams; returns the current elements.

    Loading is monotone (a kept entity stays kept, an accepted edge stays accepted), so
    each batch recomputes only what it can change: the entities it names, memberships of
    those entities, and relationships that touch them or share an id with a new row.
    Those rows are written as the batch's overlay; the current graph is the newest row
    per element over all overlays.
    """
    folder = stream_folder(spark, "graph_changes_stream", out)
    src = source or root
    tagged = None
    for kind in KINDS:
        s = table_stream(spark, src, kind, max_files_per_trigger).select(F.lit(kind).alias("kind"), F.struct("*").alias(kind))
        tagged = s if tagged is None else tagged.unionByName(s, allowMissingColumns=True)
    kg_types = read_table(spark, root, "kg_types")

    def handle(batch: DataFrame, batch_id: int) -> None:
        for kind in KINDS:
            rows = batch.filter(F.col("kind") == kind).select(f"{kind}.*")
            write_batch(rows, folder, f"raw_{kind}", batch_id)
        raw = {k: spark.read.parquet(f"{folder}/raw_{k}").drop("batch") for k in KINDS}
        new = {k: spark.read.parquet(f"{folder}/raw_{k}/batch={batch_id}") for k in KINDS}
        ent_ids = new["entities"].select("id").distinct()
        mem_ids = ent_ids.unionByName(new["memberships"].select(F.col("entity_id").alias("id"))).distinct()
        rels = raw["relationships"]
        src_new = ent_ids.select(F.col("id").alias("src"))
        dst_new = ent_ids.select(F.col("id").alias("dst"))
        near_ids = (
            rels.join(src_new, "src", "left_semi").select("id")
            .unionByName(rels.join(dst_new, "dst", "left_semi").select("id"))
            .unionByName(new["relationships"].select("id"))
            .filter(F.col("id").isNotNull())
            .distinct()
        )
        # Rows without an id are judged again when an end of theirs is named, each once.
        unnamed = spark.read.parquet(f"{folder}/raw_relationships").where("id is null")
        unnamed = unnamed.join(src_new.withColumn("_s", F.lit(True)), "src", "left").join(dst_new.withColumn("_d", F.lit(True)), "dst", "left")
        unnamed = unnamed.where(F.col("_s").isNotNull() | F.col("_d").isNotNull() | (F.col("batch") == batch_id))
        touched_rels = rels.join(near_ids, "id", "left_semi").unionByName(unnamed.select(*rels.columns))
        # Entities: the loader's rules over every row of the named ids.
        ent_rows = raw["entities"].join(ent_ids, "id", "left_semi").unionByName(new["entities"].where("id is null"))
        touched_members = raw["memberships"].join(mem_ids.withColumnRenamed("id", "entity_id"), "entity_id", "left_semi")
        part = load_graph(ent_rows, kg_types, touched_members, touched_rels.limit(0))
        current = read_batches(spark, folder, "vertices")
        known = part.graph.entities().select("id")
        if current is not None:
            known = known.unionByName(current.filter(F.col("label") == "Entity").select("id")).distinct()
        kept_all = known.withColumn("name", F.lit(None).cast("string"))
        edges_part = load_graph(
            kept_all.select("id", "name", F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("type"),
                            F.lit(None).cast("timestamp").alias("ingested_at")),
            kg_types,
            touched_members,
            touched_rels,
        )
        write_batch(part.graph.vertices.select(*VERTEX_COLUMNS), folder, "vertices", batch_id)
        write_batch(edges_part.graph.edges.select(*EDGE_COLUMNS), folder, "edges", batch_id)
        judged = {"entities": (ent_rows, part.entity_rejects), "memberships": (touched_members, edges_part.membership_rejects), "relationships": (touched_rels, edges_part.relationship_rejects)}
        write_batch(reduce(DataFrame.union, (_rows(k, rows).distinct() for k, (rows, _) in judged.items())), folder, "judged", batch_id)
        write_batch(reduce(DataFrame.union, (_rows(k, rows, "reason") for k, (_, rows) in judged.items())), folder, "rejects", batch_id)

    run_until_caught_up(tagged, handle, f"{folder}/_checkpoint", processing_time)
    vertices = _latest(read_batches(spark, folder, "vertices"), ["id"], VERTEX_COLUMNS)
    if vertices is None:
        return spark.createDataFrame([], "kind string, id string, label string, src string, dst string")
    types = load_graph(spark.createDataFrame([], read_table(spark, root, "entities").schema), kg_types,
                       spark.createDataFrame([], read_table(spark, root, "memberships").schema),
                       spark.createDataFrame([], read_table(spark, root, "relationships").schema)).graph.vertices
    vertices = vertices.filter(F.col("label") == "Entity").unionByName(types.select(*VERTEX_COLUMNS))
    edges = _latest(read_batches(spark, folder, "edges"), ["id"], EDGE_COLUMNS)
    if edges is None:
        edges = spark.createDataFrame([], "id string, src string, dst string, label string, props map<string,string>")
    return graph_elements(Graph(vertices, edges))
