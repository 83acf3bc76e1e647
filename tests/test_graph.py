"""Graph loading rules and the maintenance scenario, on rows the tests build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from simgraph.operators import graph_ops as ops
from simgraph.operators.graph import Graph, accept_relationships, assign_types, keep_entities, load_graph

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)
ENT = "id string, name string, description string, type string, ingested_at timestamp"
REL = "id string, src string, dst string, label string, props map<string,string>, created_at timestamp"


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_entity_keep_rules(spark):
    # Names and descriptions below are made up for the test.
    rows = [
        ("e1", "Alpha", "First", None, ts(1)),
        ("e1", "Alpha", "First", None, ts(1)),   # exact repeat
        ("e1", "Alpha2", None, "T", ts(5)),      # later row of the id
        ("e2", " Beta ", None, None, ts(2)),     # spaces kept as given
        ("e2", "Aardvark", None, None, ts(2)),   # same time: smallest name wins
        ("type:x", "Bad", None, None, ts(1)),    # reserved prefix
        ("", "Empty", None, None, ts(1)),
        (None, "Without id", None, None, ts(1)),
    ]
    kept, rejects = keep_entities(spark.createDataFrame(rows, ENT))
    got = {r.id: r.name for r in kept.collect()}
    assert got == {"e1": "Alpha", "e2": " Beta "}
    reasons = sorted((r.id or "", r.reason) for r in rejects.collect())
    assert reasons == [("", "empty id"), ("", "empty id"), ("e1", "repeat"), ("e1", "repeat"), ("e2", "repeat"), ("type:x", "reserved id")]


def test_loading_shuffles_relationships_once(spark, capsys):
    ents = spark.createDataFrame([("a",), ("b",)], "id string")
    rows = [("r1", "a", "b", "KNOWS", {}, ts(1)), ("r2", "a", None, "KNOWS", {}, ts(1)), ("r3", "zz", "b", "KNOWS", {}, ts(1))]
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges, rejects, _ = accept_relationships(spark.createDataFrame(rows, REL), ents)
        edges.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert [r.id for r in edges.collect()] == ["r1"]
    assert sorted((r.id, r.reason) for r in rejects.collect()) == [("r2", "dangling"), ("r3", "dangling")]


def test_relationship_rules(spark):
    ents = spark.createDataFrame([("a",), ("b",)], "id string")
    rows = [
        ("r1", "a", "b", "KNOWS", {"since": "2020"}, ts(1)),
        ("r1", "a", "b", "KNOWS", {"since": "2021", "note": "None"}, ts(3)),  # later: a patch
        (None, "a", "b", "KNOWS", None, ts(2)),                               # generated id
        (None, "a", "b", "KNOWS", None, ts(2)),                               # identical copy
        ("r2", "a", "zz", "KNOWS", None, ts(1)),                              # dangling
        ("r3", "a", "a", "knows", {}, ts(1)),                                 # loop, lower-case label
    ]
    edges, rejects, patches = accept_relationships(spark.createDataFrame(rows, REL), ents)
    got = {r.id: (r.label, r.props) for r in edges.collect()}
    gen = [k for k in got if k.startswith("rel-")]
    assert len(gen) == 1 and got["r1"] == ("KNOWS", {"since": "2020"}) and got["r3"] == ("knows", {})
    assert sorted(r.reason for r in rejects.collect()) == ["dangling", "repeat", "repeat"]
    again, _, _ = accept_relationships(spark.createDataFrame(rows, REL), ents)
    assert sorted(r.id for r in again.collect()) == sorted(got)
    merged = {r.id: r.props for r in ops.merge_edge_props(edges, patches).collect()}
    assert merged["r1"] == {"since": "2021", "note": "None"}


def test_edges_are_found_changed_and_removed_with_their_entities(spark):
    rows = [(i, i.title(), None, None, ts(0)) for i in ("pear", "plum", "wall")]
    kinds = spark.createDataFrame([("Tree",), ("Place",)], "name string")
    assigned = spark.createDataFrame([(i, "Tree", ts(1)) for i in ("pear", "plum")], "entity_id string, type_name string, assigned_at timestamp")
    rels = spark.createDataFrame([("g1", "pear", "wall", "LEANS_ON", {"side": "south", "age": "9"}, ts(2)), ("g2", "plum", "wall", "SHADES", None, ts(3))], REL)
    graph = load_graph(spark.createDataFrame(rows, ENT), kinds, assigned, rels).graph
    ends = spark.createDataFrame([(None, "wall"), ("plum", None)], "source_id string, target_id string")
    assert sorted((r.source_id or "", r.id) for r in ops.find_edges(graph.edges, ends).collect()) == [("", "g1"), ("", "g2"), ("plum", "g2")]
    change = spark.createDataFrame([("g1", {"side": None, "age": "10"}, ts(4)), ("g2", {"since": "May"}, ts(4))], "id string, props map<string,string>, created_at timestamp")
    props = {r.id: r.props for r in ops.merge_edge_props(graph.edges, change).collect()}
    assert props["g1"] == {"age": "10"} and props["g2"] == {"since": "May"}
    left = ops.delete_entities(graph, spark.createDataFrame([("plum",)], "id string"))
    assert sorted(r.id for r in left.edges.collect()) == ["g1", "pear/HAS_TYPE/type:Tree"]
    assert sorted(r.name for r in ops.list_types(ops.delete_types(left, spark.createDataFrame([("Tree",)], "name string"))).collect()) == ["Place"]


def test_membership_rules(spark):
    ents = spark.createDataFrame([("a",)], "id string")
    names = spark.createDataFrame([("Person",), ("person",)], "name string")
    req = spark.createDataFrame(
        [("a", "Person", ts(0)), ("a", "Person", ts(1)), ("b", "Person", ts(0)), ("a", "Nope", ts(0)), ("a", "person", ts(0))],
        "entity_id string, type_name string, assigned_at timestamp",
    )
    edges, rejects = assign_types(req, ents, names)
    assert sorted(r.id for r in edges.collect()) == ["a/HAS_TYPE/type:Person", "a/HAS_TYPE/type:person"]
    assert sorted(r.reason for r in rejects.collect()) == ["unknown entity", "unknown type"]
    assert edges.filter(F.col("label") != "HAS_TYPE").count() == 0


def test_incremental_adds_to_a_stored_graph(spark):
    ents = spark.createDataFrame([("a", "A", None, None, ts(0)), ("b", "B", None, None, ts(0))], ENT)
    types = spark.createDataFrame([("T",)], "name string")
    none_m = spark.createDataFrame([], "entity_id string, type_name string, assigned_at timestamp")
    rels = spark.createDataFrame([("r1", "a", "b", "KNOWS", None, ts(1))], REL)
    graph = load_graph(ents, types, none_m, rels).graph
    more = spark.createDataFrame([("a", "A2", None, None, ts(5)), ("c", "C", None, None, ts(5))], ENT)
    g2, rej = ops.add_entities(graph, more)
    assert sorted(r.id for r in g2.entities().collect()) == ["a", "b", "c"]
    assert [(r.id, r.reason) for r in rej.collect()] == [("a", "repeat")]
    new_rels = spark.createDataFrame([("r1", "a", "c", "KNOWS", None, ts(6)), ("r2", "b", "c", "KNOWS", None, ts(6)), ("r3", "c", "zz", "KNOWS", None, ts(6))], REL)
    g3, rej = ops.add_edges(g2, new_rels)
    assert sorted(r.id for r in g3.edges.collect()) == ["r1", "r2"]
    assert sorted(r.reason for r in rej.collect()) == ["dangling", "repeat"]
    req = spark.createDataFrame([("c", "T", ts(7)), ("c", "T", ts(8))], "entity_id string, type_name string, assigned_at timestamp")
    g4, _ = ops.assign_types_to(g3, req)
    g5, _ = ops.assign_types_to(g4, req)
    assert g5.memberships().count() == 1
