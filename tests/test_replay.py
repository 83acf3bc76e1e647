"""Replays of whole request logs against running the requests one by one, on random logs made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from simgraph.operators.replay import replay
from simgraph.operators.timeline import carry
from simgraph.plans.graph_jobs import graph_apply_changes, graph_elements
from simgraph.plans.vector_jobs import vector_apply_changes, vector_change_results

T0 = dt.datetime(2026, 1, 5)


def one_by_one(entities, types, memberships, relationships, removals):
    """Vertices, membership pairs and edges (by id, or by content without one) left in the end."""
    calls = [(e[4], 1, e[1:4], e) for e in set(entities)] + [(m[2], 2, (), m) for m in set(memberships)]
    calls += [(r[5], 3, (r[3], r[1], r[2]), r) for r in set(relationships)] + [(r[1], 4, (), r) for r in set(removals)]
    def order(call):
        return call[0], call[1], [(v is not None, v or "") for v in call[2]]

    vertices, members, edges = {}, set(), {}
    for _, kind, _, row in sorted(calls, key=order):
        if kind == 1 and row[0] and not row[0].startswith("type:"):
            vertices[row[0]] = row[1:4]
        elif kind == 2 and row[0] in vertices and row[1] in types:
            members.add(row[:2])
        elif kind == 3 and row[1] in vertices and row[2] in vertices:
            edges.setdefault(row[0] or row, row[1:4])
        elif kind == 4:
            vertices.pop(row[0], None)
            members = {m for m in members if m[0] != row[0]}
            edges = {k: e for k, e in edges.items() if row[0] not in e[:2]}
    return vertices, members, edges


@pytest.mark.parametrize("seed", range(4))
def test_graph_equals_single_calls(spark, seed):
    rng = random.Random(seed)
    ids, moments = ["a", "b", "c", "d", "", "type:x"], [T0 + dt.timedelta(minutes=m) for m in range(40)]
    entities = [(rng.choice(ids), rng.choice("xyz"), rng.choice(["t", None]), None, rng.choice(moments)) for _ in range(30)]
    memberships = [(rng.choice(ids), rng.choice(["Person", "Unknown"]), rng.choice(moments)) for _ in range(30)]
    relationships = [(rng.choice(["e1", "e2", "e3", None]), rng.choice(ids), rng.choice(ids), rng.choice("KL"), None, rng.choice(moments)) for _ in range(90)]
    removals = [(rng.choice(ids), rng.choice(moments)) for _ in range(12)]
    graph = replay(
        spark.createDataFrame(entities + entities[:5], "id string, name string, description string, type string, ingested_at timestamp"),
        spark.createDataFrame([("Person",), ("Person",)], "name string"),
        spark.createDataFrame(memberships, "entity_id string, type_name string, assigned_at timestamp"),
        spark.createDataFrame(relationships + relationships[:9], "id string, src string, dst string, label string, props map<string,string>, created_at timestamp"),
        spark.createDataFrame(removals, "id string, at timestamp"),
    )
    vertices, members, edges = one_by_one(entities, {"Person"}, memberships, relationships, removals)
    assert {r.id: (r.name, r.description, r.type) for r in graph.entities().collect()} == vertices
    assert {(r.src, r.dst) for r in graph.memberships().collect()} == {(e, "type:" + t) for e, t in members}
    rows = graph.relationships().collect()
    assert {r.id: (r.src, r.dst, r.label) for r in rows if not r.id.startswith("rel-")} == {k: e for k, e in edges.items() if isinstance(k, str)}
    assert sorted((r.src, r.dst, r.label) for r in rows if r.id.startswith("rel-")) == sorted(e for k, e in edges.items() if not isinstance(k, str))
    assert len({r.id for r in rows}) == len(rows)


def test_graph_tables(spark, sf0001, tmp_path):
    got = graph_apply_changes(spark, sf0001, str(tmp_path))
    ids = got.where("kind = 'vertex'").select("id")
    edges = got.where("kind = 'edge'")
    assert edges.join(ids.withColumnRenamed("id", "src"), "src", "left_anti").isEmpty() and edges.join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti").isEmpty()
    assert not edges.isEmpty() and got.groupBy("kind", "id").count().where("count > 1").isEmpty()


def test_carry_equals_one_window_for_any_segments(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aab"), i, rng.choice([None, None, i])) for i in range(200)]
    log = spark.createDataFrame(rows, "key string, seq long, value long")
    for backwards in (False, True):
        want, last = {}, {}
        for key, seq, value in reversed(rows) if backwards else rows:
            want[seq] = last.get(key)
            last[key] = value if value is not None else last.get(key)
        for width in (7, 1000):
            got = carry(log, "key", ["seq"], "value", F.expr(f"seq div {width}"), "known", backwards)
            assert {r.seq: r.known for r in got.collect()} == want


def test_change_results_account_for_the_final_table(spark, sf001):
    outcomes = {r.outcome: r["count"] for r in vector_change_results(spark, sf001).groupBy("outcome").count().collect()}
    before = spark.read.parquet(f"{sf001}/vectors.parquet").count()
    assert before + outcomes["inserted"] - outcomes["deleted"] == vector_apply_changes(spark, sf001).count()


def test_empty_logs(spark):
    empty = [spark.createDataFrame([], s) for s in ("id string, name string, description string, type string, ingested_at timestamp", "name string", "entity_id string, type_name string, assigned_at timestamp", "id string, src string, dst string, label string, props map<string,string>, created_at timestamp", "id string, at timestamp")]
    assert graph_elements(replay(*empty)).collect() == []
