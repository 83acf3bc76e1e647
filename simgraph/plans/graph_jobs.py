"""Graph jobs over a folder of raw request tables.

Each job takes ``(spark, root)``: ``root`` holds ``entities``, ``kg_types``,
``memberships`` and ``relationships`` (plus ``people`` or ``search_requests`` where a
job needs them) as Parquet.  Jobs that maintain tables write them to ``out`` (or to a
new folder under the session's shared checkpoint folder) and return their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.functions.ids import TYPE_PREFIX
from simgraph.operators import graph_ops as ops
from simgraph.operators.graph import (
    EDGE_COLUMNS,
    ENTITY_COLUMNS,
    VERTEX_COLUMNS,
    Graph,
    GraphLoad,
    accept_relationships,
    assign_types,
    declared_types,
    entity_vertices,
    graph_elements,
    keep_entities,
    load_graph,
    type_vertices,
)
from simgraph.operators.ranking import entity_ranks
from simgraph.operators.replay import replay
from simgraph.operators.traversal import cut_lineage
from simgraph.sources.tables import latest_table, output_dir, read_table, write_table


def load_raw_graph(spark: SparkSession, root: str, materialize: bool = True) -> GraphLoad:
    """Validate the raw request tables under ``root`` into a graph.

    With ``materialize`` the edge table is checkpointed once, so queries that read it
    several times do not rebuild it; vertices come from the kept entities, which the
    loader already checkpoints, and the few type rows.
    """
    names = ("entities", "kg_types", "memberships", "relationships")
    loaded = load_graph(*(read_table(spark, root, n) for n in names))
    if materialize:
        loaded.graph = Graph(loaded.graph.vertices, cut_lineage(loaded.graph.edges))
    return loaded


def kept_entities(spark: SparkSession, root: str, materialize: bool = True) -> DataFrame:
    """Kept entity rows (id, name, description, type, ingested_at)."""
    kept = keep_entities(read_table(spark, root, "entities"))[0]
    return cut_lineage(kept) if materialize else kept


def accepted_edges(spark: SparkSession, root: str, materialize: bool = True) -> DataFrame:
    """Accepted relationship edges (id, src, dst, label, props) between kept entities."""
    edges = accept_relationships(read_table(spark, root, "relationships"), kept_entities(spark, root, materialize))[0]
    return cut_lineage(edges) if materialize else edges


def write_graph(graph: Graph, folder: str | None) -> None:
    write_table(graph.vertices.select(*VERTEX_COLUMNS), folder, "vertices")
    write_table(graph.edges.select(*EDGE_COLUMNS), folder, "edges")


def graph_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load raw requests into vertex and edge tables, with rejects; one row per element.

    Writes ``vertices``, ``edges`` and per-input ``*_rejects`` tables.  Generated edge
    ids come from row content, so a rerun writes the same tables.
    """
    loaded = load_raw_graph(spark, root, materialize=False)
    folder = output_dir(spark, "graph_load", out)
    write_graph(loaded.graph, folder)
    write_table(loaded.entity_rejects, folder, "entity_rejects")
    write_table(loaded.membership_rejects, folder, "membership_rejects")
    write_table(loaded.relationship_rejects, folder, "relationship_rejects")
    stored = Graph(latest_table(spark, folder, "vertices"), latest_table(spark, folder, "edges"))
    return graph_elements(stored)


def graph_apply_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run all graph requests in time order, inactive people removing their entities; one row per element left.

    Writes the final ``vertices`` and ``edges`` tables.
    """
    requests = [read_table(spark, root, n) for n in ("entities", "kg_types", "memberships", "relationships")]
    inactive = read_table(spark, root, "people").where("not active").select("id", F.col("updated_at").alias("at"))
    folder = output_dir(spark, "graph_apply_changes", out)
    write_graph(replay(*requests, inactive), folder)
    return graph_elements(Graph(latest_table(spark, folder, "vertices"), latest_table(spark, folder, "edges")))


def entity_create(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add entities with ids as keys; repeats and reserved ids are written as rejects."""
    kept, rejects = keep_entities(read_table(spark, root, "entities"))
    write_table(rejects, output_dir(spark, "entity_create", out), "rejects")
    return kept.select(*ENTITY_COLUMNS)


def entity_update(spark: SparkSession, root: str) -> DataFrame:
    """Apply later rows of each kept id as updates of all three fields, in time order."""
    kept, rejects = keep_entities(read_table(spark, root, "entities"))
    changes = rejects.filter(F.col("reason") == "repeat").join(kept.select("id"), "id", "left_semi")
    return ops.update_entities(kept.select(*ENTITY_COLUMNS), changes.drop("reason"), order="ingested_at")


def entity_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete entities whose people row says inactive, with their edges; report counts."""
    graph = load_raw_graph(spark, root).graph
    inactive = read_table(spark, root, "people").filter(F.col("active") == F.lit(False)).select("id").distinct()
    after = ops.delete_entities(graph, inactive)
    write_graph(after, output_dir(spark, "entity_delete", out))
    doomed = inactive.withColumn("_gone", F.lit(True))
    ents = graph.entities().join(doomed, "id", "left").select(F.lit("v").alias("_k"), F.col("_gone").isNotNull().alias("_gone"))
    src_gone = doomed.select(F.col("id").alias("src"), F.col("_gone").alias("_gs"))
    dst_gone = doomed.select(F.col("id").alias("dst"), F.col("_gone").alias("_gd"))
    edges = (
        graph.edges.join(src_gone, "src", "left").join(dst_gone, "dst", "left")
        .select(F.lit("e").alias("_k"), (F.col("_gs").isNotNull() | F.col("_gd").isNotNull()).alias("_gone"))
    )
    k, g = F.col("_k"), F.col("_gone")
    return ents.unionByName(edges).agg(
        F.count_if((k == "v") & g).alias("entities_deleted"),
        F.count_if((k == "e") & g).alias("edges_deleted"),
        F.count_if((k == "v") & ~g).alias("entities_left"),
        F.count_if((k == "e") & ~g).alias("edges_left"),
    )


def type_create(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Get or create the types that membership requests name; writes grown type vertices."""
    existing = declared_types(read_table(spark, root, "kg_types"))
    requested = read_table(spark, root, "memberships").select(F.col("type_name").alias("name"))
    result = ops.create_types(existing, requested)
    write_table(type_vertices(result.select("name")), output_dir(spark, "type_create", out), "type_vertices")
    return result


def type_delete(spark: SparkSession, root: str, out: str | None = None, names: tuple[str, ...] = ("Meeting", "Skill")) -> DataFrame:
    """Delete the named types and their memberships; members per remaining type."""
    graph = load_raw_graph(spark, root).graph
    doomed = spark.createDataFrame([(n,) for n in names], "name string")
    after = ops.delete_types(graph, doomed)
    write_graph(after, output_dir(spark, "type_delete", out))
    members = ops.type_members(after).groupBy("type_name").agg(F.countDistinct("entity_id").alias("members"))
    return (
        after.types().select("name")
        .join(members.withColumnRenamed("type_name", "name"), "name", "left")
        .select("name", F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"))
    )


def type_assign(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Link entities to declared types idempotently; rejects unknown entities and types."""
    kept = kept_entities(spark, root)
    names = declared_types(read_table(spark, root, "kg_types"))
    edges, rejects = assign_types(read_table(spark, root, "memberships"), kept, names)
    write_table(rejects, output_dir(spark, "type_assign", out), "rejects")
    return edges.select(
        "id",
        F.col("src").alias("entity_id"),
        F.expr(f"substring(dst, {len(TYPE_PREFIX) + 1})").alias("type_name"),
    )


def edge_create(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add directed labelled edges between kept entities; dangling and repeats rejected."""
    edges, rejects, _ = accept_relationships(read_table(spark, root, "relationships"), kept_entities(spark, root))
    write_table(rejects, output_dir(spark, "edge_create", out), "rejects")
    return edges.select(*EDGE_COLUMNS)


def edge_update(spark: SparkSession, root: str) -> DataFrame:
    """Merge the later rows of each accepted edge id into its properties, in time order."""
    edges, _, patches = accept_relationships(read_table(spark, root, "relationships"), kept_entities(spark, root))
    return ops.merge_edge_props(edges, patches).select("id", "props")


def edge_find_by_target(spark: SparkSession, root: str) -> DataFrame:
    """Every relationship of each entity that search requests anchor on, whichever end it is."""
    targets = read_table(spark, root, "search_requests").select(F.col("source_id").alias("target_id")).where("target_id is not null").distinct()
    found = ops.find_edges(accepted_edges(spark, root), targets.withColumn("source_id", F.lit(None).cast("string")))
    return found.select("target_id", "id", "src", "dst", "label")


def edge_redact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove the property ``note`` from every relationship that touches an inactive person."""
    edges = accepted_edges(spark, root)
    inactive = read_table(spark, root, "people").where("active = false").select("id").distinct()
    ends = edges.select("id", F.explode(F.array("src", "dst")).alias("end"))
    touched = ends.join(inactive.withColumnRenamed("id", "end"), "end", "left_semi").select("id").distinct()
    change = touched.select("id", F.create_map(F.lit("note"), F.lit(None).cast("string")).alias("props"), F.lit(0).alias("created_at"))
    folder = output_dir(spark, "edge_redact", out)
    write_table(ops.merge_edge_props(edges, change).select(*EDGE_COLUMNS), folder, "edges")
    no_props = F.create_map().cast("map<string,string>")
    return latest_table(spark, folder, "edges").select("id", F.coalesce("props", no_props).alias("props"))


def type_members_by_property(spark: SparkSession, root: str) -> DataFrame:
    """Members of each type by the entities' own type property, next to those by membership edges."""
    kept = kept_entities(spark, root)
    declared = declared_types(read_table(spark, root, "kg_types"))
    assigned = assign_types(read_table(spark, root, "memberships"), kept, declared)[0]
    by_membership = ops.type_members(Graph(None, assigned)).select("type_name", "entity_id", F.lit(False).alias("p"), F.lit(True).alias("m"))
    by_property = kept.where("type is not null").select(F.col("type").alias("type_name"), F.col("id").alias("entity_id"), F.lit(True).alias("p"), F.lit(False).alias("m"))
    return by_property.union(by_membership).groupBy("type_name", "entity_id").agg(F.max("p").alias("by_property"), F.max("m").alias("by_membership"))


def edge_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete edges whose request rows carry source=crawler; report counts."""
    rels = read_table(spark, root, "relationships")
    edges = accepted_edges(spark, root)
    ids = rels.filter(F.col("id").isNotNull() & (F.col("props")["source"] == "crawler")).select("id").distinct()
    left = ops.delete_edges(edges, ids)
    write_table(left, output_dir(spark, "edge_delete", out), "edges")
    tagged_ids = ids.join(edges.select("id", F.lit(True).alias("_hit")), "id", "left").select(
        F.lit("r").alias("_k"), F.col("_hit").isNotNull().alias("_hit")
    )
    tagged_edges = edges.join(ids.withColumn("_gone", F.lit(True)), "id", "left").select(
        F.lit("e").alias("_k"), F.col("_gone").isNotNull().alias("_hit")
    )
    k, h = F.col("_k"), F.col("_hit")
    return tagged_ids.unionByName(tagged_edges).agg(
        F.count_if(k == "r").alias("requested"),
        F.count_if((k == "r") & h).alias("deleted"),
        F.count_if((k == "e") & ~h).alias("edges_left"),
    )


def entity_rank(spark: SparkSession, root: str) -> DataFrame:
    """How important every entity is in the graph of relationships: id, score."""
    return entity_ranks(kept_entities(spark, root), accepted_edges(spark, root))


def _vertices_only(spark: SparkSession, root: str) -> Graph:
    """The entities of the graph, for lookups that need no edges."""
    return Graph(entity_vertices(kept_entities(spark, root, materialize=False)), None)


def entity_get(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose id is a search request's anchor id."""
    graph = _vertices_only(spark, root)
    ids = read_table(spark, root, "search_requests").select(F.col("source_id").alias("id")).filter(F.col("id").isNotNull())
    return ops.get_entities(graph, ids)


def entity_find(spark: SparkSession, root: str) -> DataFrame:
    """Organisations (type property) whose description contains 'ka', first 50 by id."""
    graph = _vertices_only(spark, root)
    return ops.find_entities(graph, type="Organization", description_contains="ka", limit=50)


def type_get(spark: SparkSession, root: str) -> DataFrame:
    """Declared types named by membership requests."""
    graph = Graph(type_vertices(declared_types(read_table(spark, root, "kg_types"))), None)
    names = read_table(spark, root, "memberships").select(F.col("type_name").alias("name"))
    return ops.get_types(graph, names)


def type_list(spark: SparkSession, root: str) -> DataFrame:
    """All declared type names."""
    return declared_types(read_table(spark, root, "kg_types"))


def type_members(spark: SparkSession, root: str) -> DataFrame:
    """(type_name, entity_id) per membership edge."""
    return ops.type_members(load_raw_graph(spark, root).graph)


def edge_get(spark: SparkSession, root: str) -> DataFrame:
    """Accepted edges whose id appears on a REPORTS_TO request row."""
    rels = read_table(spark, root, "relationships")
    ids = rels.filter(F.col("id").isNotNull() & (F.col("label") == "REPORTS_TO")).select("id")
    return ops.get_edges(accepted_edges(spark, root), ids).select(*EDGE_COLUMNS)


def edge_find(spark: SparkSession, root: str) -> DataFrame:
    """EMPLOYED_AT edges at either end of the busiest entity."""
    edges = accepted_edges(spark, root)
    graph = Graph(kept_entities(spark, root).select("id", F.lit("Entity").alias("label"), "name", "description", "type"), edges)
    source = ops.busiest_entity(graph).select(F.col("id").alias("source_id"))
    return ops.find_edges(edges, source, relation="EMPLOYED_AT").select("id", "src", "dst", "label")


def graph_stats(spark: SparkSession, root: str) -> DataFrame:
    """Vertex and edge counts, with edges also counted without direction."""
    return ops.graph_stats(load_raw_graph(spark, root).graph)


def graph_schema(spark: SparkSession, root: str) -> DataFrame:
    """Vertex and edge labels of the graph."""
    return ops.graph_schema(load_raw_graph(spark, root).graph)
