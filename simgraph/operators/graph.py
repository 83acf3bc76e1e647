"""Building the property graph from raw create requests.

The graph is two tables:

- ``vertices``: id, label ('Entity' or 'kg_type'), name, description, type
- ``edges``: id, src, dst, label, props (map<string,string>, never null)

Types are vertices with id ``'type:' + name``; memberships are ``HAS_TYPE`` edges from an
entity to a type vertex.  Every builder returns the accepted rows and the rejected input
rows with a ``reason``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.functions.ids import (
    ENTITY_LABEL,
    HAS_TYPE,
    TYPE_LABEL,
    TYPE_PREFIX,
    derived_id,
    membership_edge_id,
    sorted_props,
    type_vertex_id,
)
from simgraph.operators.dedupe import distinct_copies, keep_first
from simgraph.sources.tables import broadcast_if_small, cut_lineage

VERTEX_COLUMNS = ["id", "label", "name", "description", "type"]
EDGE_COLUMNS = ["id", "src", "dst", "label", "props"]
ENTITY_COLUMNS = ["id", "name", "description", "type"]
def empty_props():
    """An empty map<string,string> literal."""
    return F.create_map().cast("map<string,string>")


@dataclass
class Graph:
    """Vertex and edge tables of one property graph."""

    vertices: DataFrame
    edges: DataFrame

    def entities(self) -> DataFrame:
        """Entity vertices as (id, name, description, type)."""
        return self.vertices.filter(F.col("label") == ENTITY_LABEL).select(*ENTITY_COLUMNS)

    def types(self) -> DataFrame:
        """Type vertices as (id, name)."""
        return self.vertices.filter(F.col("label") == TYPE_LABEL).select("id", "name")

    def relationships(self) -> DataFrame:
        """Entity-to-entity edges (everything but memberships)."""
        return self.edges.filter(F.col("label") != HAS_TYPE)

    def memberships(self) -> DataFrame:
        return self.edges.filter(F.col("label") == HAS_TYPE)


@dataclass
class GraphLoad:
    """Result of loading raw requests: the graph and the rejected rows per input."""

    graph: Graph
    entity_rejects: DataFrame
    membership_rejects: DataFrame
    relationship_rejects: DataFrame


def keep_entities(entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entity create requests -> (kept entities, rejects).

    Ids are keys.  Rows without an id are rejected as 'empty id', and ids with the reserved
    'type:' prefix as 'reserved id'.  Per id the row with the earliest ``ingested_at`` wins (ties: the
    smallest (name, description, type), nulls first); the rest are 'repeat'.  Values are
    kept exactly as given.  Kept rows carry (id, name, description, type, ingested_at).
    """
    cols = ["id", "name", "description", "type", "ingested_at"]
    rows = entities.select(*cols)
    reason = F.when(F.coalesce("id", F.lit("")) == "", "empty id").when(F.col("id").startswith(TYPE_PREFIX), "reserved id")
    bad = rows.withColumn("reason", reason).where("reason is not null")
    good = rows.where(reason.isNull())
    kept, repeats = keep_first(good, ["id"], ["ingested_at", "name", "description", "type"])
    return kept, bad.unionByName(repeats)


def declared_types(kg_types: DataFrame) -> DataFrame:
    """Distinct declared type names, exactly as given (case and spaces count)."""
    return kg_types.select("name").distinct()


def type_vertices(type_names: DataFrame) -> DataFrame:
    return type_names.select(
        type_vertex_id("name").alias("id"),
        F.lit(TYPE_LABEL).alias("label"),
        F.col("name"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("type"),
    )


def entity_vertices(kept: DataFrame) -> DataFrame:
    return kept.select("id", F.lit(ENTITY_LABEL).alias("label"), "name", "description", "type")


def assign_types(memberships: DataFrame, entity_ids: DataFrame, type_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Membership requests -> (HAS_TYPE edges, rejects).

    One edge per distinct (entity_id, type_name) whose entity is kept and whose type is
    declared; repeated requests collapse.  Others are rejected as 'unknown entity' or
    'unknown type'.
    """
    req = memberships.withColumn("_row", F.struct(*[F.col(c) for c in memberships.columns]))
    ents = entity_ids.select(F.col("id").alias("entity_id"), F.lit(True).alias("_ent"))
    names = type_names.select(F.col("name").alias("type_name"), F.lit(True).alias("_typ"))
    tagged = req.join(ents, "entity_id", "left").join(names, "type_name", "left")
    ok = F.col("_ent").isNotNull() & F.col("_typ").isNotNull()
    edges = (
        tagged.filter(ok)
        .select("entity_id", "type_name")
        .distinct()
        .select(
            membership_edge_id("entity_id", "type_name").alias("id"),
            F.col("entity_id").alias("src"),
            type_vertex_id("type_name").alias("dst"),
            F.lit(HAS_TYPE).alias("label"),
            empty_props().alias("props"),
        )
    )
    reason = F.when(F.col("_ent").isNull(), F.lit("unknown entity")).otherwise(F.lit("unknown type"))
    rejects = tagged.filter(~ok).select("_row.*", reason.alias("reason"))
    return edges, rejects


def accept_relationships(relationships: DataFrame, entity_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Relationship create requests -> (edges, rejects, patches).

    A row is accepted when src and dst are kept entities, otherwise it is 'dangling'.
    Identical rows count once.  Per non-null id the earliest ``created_at`` row wins
    (ties: smallest label, then props as sorted text); later rows of the id are rejected
    as 'repeat' and returned again as ``patches`` (id, props, created_at) for property
    updates.  Rows without an id get an id derived from their content, so reruns agree.
    Loops and parallel edges are kept.
    """
    cols = ["id", "src", "dst", "label", "props", "created_at"]
    rows = relationships.select(*cols).withColumn("props", sorted_props("props"))
    # Only ids are shuffled to find the ends that are missing; whole rows stay where they are unless very many are.
    ends = relationships.select(F.col("src").alias("id")).union(relationships.select("dst")).distinct()
    missing = broadcast_if_small(ends.join(entity_ids.select("id"), "id", "left_anti").where("id is not null"))
    no_src = missing.select(F.col("id").alias("src"), F.lit(True).alias("_s"))
    no_dst = missing.select(F.col("id").alias("dst"), F.lit(True).alias("_d"))
    tagged = rows.join(no_src, "src", "left").join(no_dst, "dst", "left")
    ok = F.col("_s").isNull() & F.col("_d").isNull() & F.col("src").isNotNull() & F.col("dst").isNotNull()
    dangling = tagged.filter(~ok).select(*cols).withColumn("reason", F.lit("dangling"))
    accepted = tagged.filter(ok).select(*cols)

    with_id = accepted.filter(F.col("id").isNotNull())
    kept, repeats = keep_first(with_id, ["id"], ["created_at", "label", "props", "src", "dst"])

    no_id = accepted.filter(F.col("id").isNull())
    unique, copies = distinct_copies(no_id)
    generated = unique.withColumn(
        "id", derived_id("rel-", F.col("src"), F.col("dst"), F.col("label"), F.to_json("props"), F.unix_micros("created_at"))
    )

    def to_map(df: DataFrame) -> DataFrame:
        return df.withColumn("props", F.map_from_entries("props"))

    edges = to_map(kept.unionByName(generated)).select(*EDGE_COLUMNS)
    rejects = to_map(dangling.unionByName(repeats).unionByName(copies))
    patches = to_map(repeats).select("id", "props", "created_at")
    return edges, rejects, patches


def load_graph(entities: DataFrame, kg_types: DataFrame, memberships: DataFrame, relationships: DataFrame) -> GraphLoad:
    """Validate raw requests into a graph (see the module docstring)."""
    kept, entity_rejects = keep_entities(entities)
    kept = cut_lineage(kept)
    names = declared_types(kg_types)
    has_type, membership_rejects = assign_types(memberships, kept, names)
    rels, relationship_rejects, _ = accept_relationships(relationships, kept)
    vertices = entity_vertices(kept).unionByName(type_vertices(names))
    edges = rels.unionByName(has_type)
    return GraphLoad(Graph(vertices, edges), entity_rejects, membership_rejects, relationship_rejects)


def graph_elements(graph: Graph) -> DataFrame:
    """One row per element: kind ('vertex'/'edge'), id, label, src, dst."""
    v = graph.vertices.select(
        F.lit("vertex").alias("kind"), "id", "label",
        F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst"),
    )
    e = graph.edges.select(F.lit("edge").alias("kind"), "id", "label", "src", "dst")
    return v.unionByName(e)
