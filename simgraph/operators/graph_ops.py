"""Maintenance and lookup operators over a :class:`~simgraph.operators.graph.Graph`.

Write operators are pure: they return new tables and leave their inputs untouched.
Lookups take their keys as a DataFrame and use semi joins, so any number of keys is
answered in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.functions.ids import ENTITY_LABEL, HAS_TYPE, TYPE_LABEL, TYPE_PREFIX, type_vertex_id
from simgraph.operators.graph import ENTITY_COLUMNS, Graph

ENTITY_FIELDS = ("name", "description", "type")


def update_entities(entities: DataFrame, changes: DataFrame, order: str) -> DataFrame:
    """Apply field changes to entities (id, name, description, type).

    ``changes`` holds ``id``, an ordering column ``order`` and any of name, description
    and type.  A column present in ``changes`` is a given field, and a null in it clears
    the field; a column absent from ``changes`` leaves the field alone.  Changes apply
    in ``order``, so the last change per id decides.  Unknown ids are ignored.
    """
    given = [c for c in ENTITY_FIELDS if c in changes.columns]
    last = changes.groupBy("id").agg(
        F.max(F.struct(F.col(order), *[F.col(c) for c in given])).alias("_last")
    )
    joined = entities.join(last, "id", "left")
    out = []
    for c in ENTITY_FIELDS:
        if c in given:
            out.append(F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select("id", *out)


def delete_entities(graph: Graph, ids: DataFrame) -> Graph:
    """Remove entities whose id is in ``ids`` and every edge touching them."""
    doomed = ids.select("id").distinct()
    ents = graph.vertices.filter(F.col("label") == ENTITY_LABEL).join(doomed, "id", "left_anti")
    keep_v = ents.unionByName(graph.vertices.filter(F.col("label") != ENTITY_LABEL))
    src_gone = doomed.select(F.col("id").alias("src"))
    dst_gone = doomed.select(F.col("id").alias("dst"))
    edges = graph.edges.join(src_gone, "src", "left_anti").join(dst_gone, "dst", "left_anti")
    return Graph(keep_v, edges)


def create_types(existing: DataFrame, requested: DataFrame) -> DataFrame:
    """Get or create types: one row per distinct name with ``created`` for new names."""
    have = existing.select("name").distinct().withColumn("_have", F.lit(True))
    want = requested.select("name").distinct()
    both = have.select("name").unionByName(want).distinct()
    return both.join(have, "name", "left").select("name", F.col("_have").isNull().alias("created"))


def delete_types(graph: Graph, names: DataFrame) -> Graph:
    """Remove types by name with their membership edges; member entities stay."""
    doomed = names.select(type_vertex_id("name").alias("id")).distinct()
    verts = graph.vertices.join(doomed, "id", "left_anti")
    edges = graph.edges.join(doomed.select(F.col("id").alias("dst")), "dst", "left_anti")
    return Graph(verts, edges)


def merge_edge_props(edges: DataFrame, patches: DataFrame, order: str = "created_at") -> DataFrame:
    """Merge property patches (id, props, ``order``) into edges (id, ..., props).

    Patches apply in ``order``: each patch's keys overwrite the edge's keys, other keys
    stay, a key with a null value is removed, a null patch changes nothing.  Unknown ids are ignored; id and label never
    change.  Work is per (edge, key), so a heavily patched edge stays spread out.
    """
    per_key = (
        patches.filter(F.col("props").isNotNull())
        .select("id", F.col(order).alias("_o"), F.explode("props").alias("key", "value"))
        .groupBy("id", "key")
        .agg(F.max(F.struct("_o", "value")).alias("_v"))
        .groupBy("id")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", F.col("_v.value")))).alias("_patch"))
    )
    joined = edges.join(per_key, "id", "left")
    kept_old = F.map_filter(F.col("props"), lambda k, v: ~F.array_contains(F.map_keys(F.col("_patch")), k))
    merged = F.when(F.col("_patch").isNull(), F.col("props")).otherwise(F.map_concat(F.coalesce(kept_old, F.create_map().cast("map<string,string>")), F.map_filter("_patch", lambda k, v: v.isNotNull())))
    return joined.withColumn("props", merged).drop("_patch")


def delete_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove edges whose id is in ``ids``."""
    return edges.join(ids.select("id").distinct(), "id", "left_anti")


def get_entities(graph: Graph, ids: DataFrame) -> DataFrame:
    """Entities by id; type vertices are never returned; a miss gives nothing."""
    return graph.entities().join(ids.select("id").distinct(), "id", "left_semi")


def find_entities(
    graph: Graph,
    name: str | None = None,
    type: str | None = None,
    description_contains: str | None = None,
    limit: int | None = 50,
) -> DataFrame:
    """AND of exact name, exact type property and case-sensitive description substring.

    Unset or empty criteria are ignored.  Returns the first ``limit`` matches by id.
    """
    cond: Column = F.lit(True)
    if name:
        cond = cond & (F.col("name") == name)
    if type:
        cond = cond & (F.col("type") == type)
    if description_contains:
        cond = cond & F.coalesce(F.col("description").contains(description_contains), F.lit(False))
    out = graph.entities().filter(cond)
    if limit is not None:
        out = out.orderBy("id").limit(limit)
    return out.select(*ENTITY_COLUMNS)


def get_types(graph: Graph, names: DataFrame) -> DataFrame:
    """Types by exact name as (id, name)."""
    return graph.types().join(names.select("name").distinct(), "name", "left_semi").select("id", "name")


def list_types(graph: Graph) -> DataFrame:
    """All type names, plain."""
    return graph.types().select("name").distinct()


def type_members(graph: Graph) -> DataFrame:
    """(type_name, entity_id) per membership edge."""
    return graph.memberships().select(
        F.expr(f"substring(dst, {len(TYPE_PREFIX) + 1})").alias("type_name"),
        F.col("src").alias("entity_id"),
    ).distinct()


def get_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Edges by id; a miss gives nothing."""
    return edges.join(ids.select("id").distinct(), "id", "left_semi")


def find_edges(
    edges: DataFrame,
    endpoints: DataFrame | None = None,
    relation: str | None = None,
    directed: bool = False,
) -> DataFrame:
    """Entity-to-entity edges by label and endpoint.

    ``endpoints`` holds ``source_id`` (and optionally ``target_id``) rows; a null one
    leaves that end open.  Without ``directed`` an endpoint may sit at either end.  Each edge is listed once per
    request row.  Membership edges never match.
    """
    rel = edges.filter(F.col("label") != HAS_TYPE)
    if relation:
        rel = rel.filter(F.col("label") == relation)
    if endpoints is None:
        return rel
    has_target = "target_id" in endpoints.columns
    req = endpoints.select("source_id", *(["target_id"] if has_target else []))
    fwd = F.col("src") == F.col("source_id")
    rev = F.col("dst") == F.col("source_id")
    if has_target:
        fwd = fwd & (F.col("target_id").isNull() | (F.col("dst") == F.col("target_id")))
        rev = rev & (F.col("target_id").isNull() | (F.col("src") == F.col("target_id")))
        alone = req.where("source_id is null and target_id is not null")
        at_target = rel.join(alone, F.col("dst") == F.col("target_id"))
        if not directed:
            at_target = at_target.unionByName(rel.join(alone, (F.col("src") == F.col("target_id")) & (F.col("src") != F.col("dst"))))
    # Two equi-joins instead of one join on an OR condition, which Spark cannot hash.
    a = rel.join(req, fwd)
    b = rel.join(req, rev) if not directed else None
    out = a if b is None else a.unionByName(b).dropDuplicates(["id", "source_id"])
    return out.unionByName(at_target) if has_target else out


def endpoint_degrees(edges: DataFrame) -> DataFrame:
    """(id, degree): edges at either end per vertex, a loop counted once."""
    ends = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def busiest_entity(graph: Graph) -> DataFrame:
    """One row (id): the entity with the most relationship edges (ties: smallest id)."""
    deg = endpoint_degrees(graph.relationships())
    ents = graph.entities().select("id")
    return deg.join(ents, "id", "left_semi").orderBy(F.desc("degree"), F.asc("id")).limit(1).select("id")


def graph_stats(graph: Graph) -> DataFrame:
    """One row: nodes, edges, and relationships counted without direction (2 per non-loop)."""
    v = graph.vertices.select(F.lit(True).alias("_v"), F.lit(0).alias("_w"))
    e = graph.edges.select(F.lit(False).alias("_v"), F.when(F.col("src") == F.col("dst"), 1).otherwise(2).alias("_w"))
    return v.unionByName(e).agg(
        F.count_if(F.col("_v")).alias("nodes"),
        F.count_if(~F.col("_v")).alias("edges"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("relationships"),
    )


def graph_schema(graph: Graph) -> DataFrame:
    """(kind, label): vertex labels and edge labels in use, plus the built-in ones."""
    spark = graph.vertices.sparkSession
    builtin = spark.createDataFrame(
        [("vertex", ENTITY_LABEL), ("vertex", TYPE_LABEL), ("edge", HAS_TYPE)], "kind string, label string"
    )
    v = graph.vertices.select(F.lit("vertex").alias("kind"), "label")
    e = graph.edges.select(F.lit("edge").alias("kind"), "label")
    return v.unionByName(e).unionByName(builtin).distinct()


def add_entities(graph: Graph, requests: DataFrame) -> tuple[Graph, DataFrame]:
    """Add entity create requests (id, name, description, type, ingested_at) to a graph.

    The load rules apply to the requests; a request whose id is already a vertex is
    rejected as 'repeat', so existing entities never change.
    """
    from simgraph.operators.graph import entity_vertices, keep_entities

    kept, rejects = keep_entities(requests)
    existing = graph.vertices.select("id").withColumn("_old", F.lit(True))
    tagged = kept.join(existing, "id", "left")
    new = tagged.filter(F.col("_old").isNull()).drop("_old")
    clash = tagged.filter(F.col("_old").isNotNull()).drop("_old").withColumn("reason", F.lit("repeat"))
    return Graph(graph.vertices.unionByName(entity_vertices(new)), graph.edges), rejects.unionByName(clash)


def add_edges(graph: Graph, requests: DataFrame) -> tuple[Graph, DataFrame]:
    """Add relationship create requests to a graph whose entities are already stored.

    Both endpoints must be entities of the graph ('dangling' otherwise); an id already
    used by an edge is rejected as 'repeat'.
    """
    from simgraph.operators.graph import EDGE_COLUMNS, accept_relationships

    edges, rejects, _ = accept_relationships(requests, graph.entities().select("id"))
    existing = graph.edges.select("id").withColumn("_old", F.lit(True))
    tagged = edges.join(existing, "id", "left")
    new = tagged.filter(F.col("_old").isNull()).select(*EDGE_COLUMNS)
    clash = tagged.filter(F.col("_old").isNotNull()).select(*EDGE_COLUMNS).withColumn("reason", F.lit("repeat"))
    return Graph(graph.vertices, graph.edges.unionByName(new)), rejects.unionByName(clash, allowMissingColumns=True)


def assign_types_to(graph: Graph, requests: DataFrame) -> tuple[Graph, DataFrame]:
    """Link entities to types of the graph, idempotently: existing links are not repeated."""
    from simgraph.operators.graph import assign_types

    names = graph.types().select("name")
    edges, rejects = assign_types(requests, graph.entities().select("id"), names)
    fresh = edges.join(graph.edges.select("id"), "id", "left_anti")
    return Graph(graph.vertices, graph.edges.unionByName(fresh)), rejects
