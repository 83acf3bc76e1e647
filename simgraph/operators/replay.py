"""The graph that remains after all requests have run one by one, in the order of time.

Between its creation and the next removal an entity lives; removed and created again, it has
another life.  A request applies when its entities live at its moment, and what it adds lasts
until the first of them is removed.  So requests are joined to lives instead of being run in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.functions.ids import HAS_TYPE, TYPE_PREFIX, derived_id, membership_edge_id, sorted_props, type_vertex_id
from simgraph.operators.graph import EDGE_COLUMNS, Graph, declared_types, empty_props, entity_vertices, type_vertices
from simgraph.operators.timeline import carry, segments
from simgraph.sources.tables import cut_lineage


def entity_lives(created: DataFrame, removed: DataFrame) -> DataFrame:
    """When entities were present: ``id, start, end``, the end null for those that remain.

    ``created`` and ``removed`` have ``id`` and ``at``.  At one moment creation comes first,
    so an entity created and removed at the same time is gone.
    """
    events = created.select("id", "at", F.lit(None).cast("timestamp").alias("removed")).union(removed.select("id", "at", F.col("at").alias("removed")))
    events = cut_lineage(events.distinct().withColumn("last", F.col("removed").isNotNull()))
    ended = carry(events, "id", ["at", "last"], "removed", segments(events, F.unix_micros("at")), "end", backwards=True)
    return ended.where("removed is null").groupBy("id", "end").agg(F.min("at").alias("start")).select("id", "start", "end")


def _living(requests: DataFrame, lives: DataFrame, entity: str, at: str, name: str) -> DataFrame:
    """The requests whose ``entity`` lives at their moment, with the end of that life as ``name``."""
    life = lives.select(F.col("id").alias("_entity"), F.col("start").alias("_start"), F.col("end").alias(name))
    met = (F.col(entity) == F.col("_entity")) & (F.col("_start") <= F.col(at)) & (F.col(name).isNull() | (F.col(at) <= F.col(name)))
    return requests.join(life, met).drop("_entity", "_start")


def _lasting_edges(requests: DataFrame) -> DataFrame:
    """Of requests that repeat an edge id, the one whose edge remains.

    The first request of an id adds the edge, and others are lost until it is removed.
    Each pass settles one edge for every id; only ids whose edge was removed need another.
    """
    order = ["created_at", "label", "src", "dst", "props"]
    lasting, open_ = None, requests
    while True:
        first = cut_lineage(open_.groupBy("id").agg(F.min(F.struct(*order, "end")).alias("first")).select("id", "first.*"))
        kept = first.where("end is null")
        lasting = kept if lasting is None else lasting.union(kept)
        ended = first.where("end is not null").select("id", F.col("end").alias("_gone"))
        open_ = cut_lineage(open_.join(ended, "id").where("created_at > _gone").drop("_gone"))
        if open_.isEmpty():
            return lasting


def replay(entities: DataFrame, kg_types: DataFrame, memberships: DataFrame, relationships: DataFrame, removals: DataFrame) -> Graph:
    """Run all requests in time order: the graph that is left.

    ``removals`` has ``id`` and ``at``.  At one moment entities come first, then
    memberships, relationships and removals.  An entity request creates the entity or sets
    its name, description and type, nulls included; of several at one moment the largest
    values stay.  Empty ids and ids that start with 'type:' are passed over.  A membership
    needs the entity and a declared type; a relationship needs both entities, and no present
    edge with its id.  Removing an entity removes its edges, which do not come back with it.
    Identical rows count once, and relationships without an id get one from their content.
    """
    valid = entities.where((F.col("id") != "") & ~F.col("id").startswith(TYPE_PREFIX))
    lives = cut_lineage(entity_lives(valid.select("id", F.col("ingested_at").alias("at")), removals))

    last = valid.groupBy("id").agg(F.max(F.struct("ingested_at", "name", "description", "type")).alias("last")).select("id", "last.*")
    present = last.join(lives.where("end is null").select("id"), "id", "left_semi")
    names = declared_types(kg_types)

    linked = _living(memberships, lives, "entity_id", "assigned_at", "end").where("end is null")
    linked = linked.join(names.withColumnRenamed("name", "type_name"), "type_name", "left_semi").select("entity_id", "type_name").distinct()
    has_type = linked.select(
        membership_edge_id("entity_id", "type_name").alias("id"), F.col("entity_id").alias("src"), type_vertex_id("type_name").alias("dst"), F.lit(HAS_TYPE).alias("label"), empty_props().alias("props")
    )

    asked = relationships.select(*EDGE_COLUMNS, "created_at").withColumn("props", sorted_props("props")).distinct()
    met = _living(_living(asked, lives, "src", "created_at", "_src_end"), lives, "dst", "created_at", "_dst_end")
    met = cut_lineage(met.withColumn("end", F.least("_src_end", "_dst_end")).drop("_src_end", "_dst_end"))
    unnamed = met.where("id is null and end is null").withColumn("id", derived_id("rel-", F.col("src"), F.col("dst"), F.col("label"), F.to_json("props"), F.unix_micros("created_at")))
    edges = unnamed.unionByName(_lasting_edges(met.where("id is not null"))).withColumn("props", F.map_from_entries("props")).select(*EDGE_COLUMNS)
    return Graph(entity_vertices(present).unionByName(type_vertices(names)), edges.unionByName(has_type))
