"""Paths, suggestions, ranks and merges against plain Python, on graphs made up for the test."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from simgraph.operators import ranking
from simgraph.operators.knn import same_direction
from simgraph.operators.ranking import entity_ranks
from simgraph.plans.search_jobs import entity_merge, knn_by_id, link_suggestions, search_explain
from simgraph.sources.tables import cut_lineage

EDGES = "id string, src string, dst string, label string, props map<string,string>"


def random_edges(rng, nodes, n, hub=None):
    """Edges with loops and parallels; a hub takes part in a third of them."""
    ends = [(hub if hub and rng.random() < 0.33 else rng.choice(nodes), rng.choice(nodes)) for _ in range(n)]
    return [(f"e{i}", *(e if rng.random() < 0.5 else e[::-1]), rng.choice("KLM"), None) for i, e in enumerate(ends)]


def neighbor_labels(edges):
    """Labels between each two different entities, either way."""
    out = {}
    for _, s, d, label, _ in edges:
        if s != d:
            out.setdefault((s, d), set()).add(label)
            out.setdefault((d, s), set()).add(label)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_ranks_solve_their_equations(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:02}" for i in range(40)]
    edges = random_edges(rng, nodes[:30], 90, "n03")
    n, out = len(nodes), {a: [d for _, s, d, _, _ in edges if s == a] for a in nodes}
    spread = np.full((n, n), 1.0 / n)
    for j, a in enumerate(nodes):
        if out[a]:
            spread[:, j] = [out[a].count(b) / len(out[a]) for b in nodes]
    want = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    got = {r.id: r.score for r in entity_ranks(spark.createDataFrame([(a,) for a in nodes], "id string"), spark.createDataFrame(edges, EDGES)).collect()}
    assert np.abs(np.array([got[a] for a in nodes]) / want - 1).max() < 0.01 and abs(sum(got.values()) - 1) < 1e-9


def test_rank_passes_carry_no_ids(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(ranking, "cut_lineage", lambda df: kept.append(df) or cut_lineage(df))
    edges = [("e1", "a", "b", "L", None), ("e2", "b", "a", "L", None), ("e3", "a", "c", "L", None)]
    ranks = entity_ranks(spark.createDataFrame([("a",), ("b",), ("c",)], "id string"), spark.createDataFrame(edges, EDGES))
    assert {r.id for r in ranks.collect()} == {"a", "b", "c"}
    passes = [df for df in kept if "id" not in df.columns]
    assert len(passes) > 2 and not [name for df in passes for name, kind in df.dtypes if kind == "string"]


def test_ranks_without_edges(spark):
    ids = spark.createDataFrame([("a",), ("b",)], "id string")
    none = spark.createDataFrame([], EDGES)
    assert {r.score for r in entity_ranks(ids, none).collect()} == {0.5}
    assert entity_ranks(ids.limit(0), none).collect() == []


def test_copies_are_linked_once(spark):
    rows = [(f"c{i}", [1.0, 2.0]) for i in range(50)] + [("d", [2.0, 4.0]), ("e", [1.0, -2.0]), ("z", [0.0, 0.0]), ("y", [0.0, 0.0])]
    got = {(r.a, r.b) for r in same_direction(spark.createDataFrame(rows, "id string, embedding array<float>"), 1e-4).collect()}
    assert got == {(f"c{i}", "c0") for i in range(1, 50)} | {("c0", "d")}


def test_jobs_on_tables(spark, sf0001, tmp_path):
    kept = entity_merge(spark, sf0001, str(tmp_path)).collect()
    names = [m for r in kept for m in r.members]
    assert len(names) == len(set(names)) and all(r.id == r.members[0] for r in kept)
    explained = search_explain(spark, sf0001).collect()
    hits = {(r.request_id, r.rank): r.id for r in knn_by_id(spark, sf0001).collect()}
    assert explained and all(hits[r.request_id, r.rank] == r.id for r in explained)
    assert all(r.nodes is None or (r.nodes[-1] == r.id and len(r.labels) == len(r.nodes) - 1 <= 5) for r in explained)
    suggested = link_suggestions(spark, sf0001).collect()
    assert suggested and all(r.id != r.suggested_id and 1 <= r.rank <= 10 for r in suggested)
