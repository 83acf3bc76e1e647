"""Exact kNN: fixture rankings, both execution strategies, and brute force on real requests."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from simgraph.functions.jsondoc import document_contains
from simgraph.operators import knn
from simgraph.operators.knn import close_pairs, nearest, nearest_others, within_distance
from simgraph.plans import search_jobs

# Vectors and metadata are made up for the test.
VECTORS = [
    ("v1", [1.0, 0.0], '{"team":"eng","tags":["x","y"],"n":1}'),
    ("v2", [1.0, 1.0], '{"team":"design","n":"1"}'),
    ("v3", [0.0, 1.0], '{"team":"eng","n":1.0,"geo":{"r":"NA","z":2}}'),
    ("v4", [-1.0, 0.0], '{"team":null}'),
    ("v5", [2.0, 0.0], "{}"),
    ("v6", [0.0, 0.0], "{}"),
]
SCHEMA = "id string, embedding array<float>, metadata string"
QSCHEMA = "query_id bigint, query_vector array<float>, k int, filter string, exclude_id string"


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(VECTORS, SCHEMA)


def ranked(df):
    return [(r.id, None if r.score is None else round(r.score, 6)) for r in df.orderBy("query_id", "rank").collect()]


@pytest.mark.parametrize("strategy", ["broadcast", "blocked"])
def test_fixture_rankings(spark, vectors, strategy):
    q = spark.createDataFrame(
        [(1, [1.0, 0.0], 6, None, None), (2, [1.0, 0.0], 2, '{"team":"eng"}', None), (3, [1.0, 0.0], 2, None, "v1")], QSCHEMA
    )
    out = nearest(q, vectors, strategy=strategy, block_rows=2)
    all6 = ranked(out.filter("query_id = 1"))
    assert all6 == [("v1", 0.0), ("v5", 0.0), ("v2", 0.292893), ("v3", 1.0), ("v4", 2.0), ("v6", None)]
    assert [i for i, _ in ranked(out.filter("query_id = 2"))] == ["v1", "v3"]
    assert [i for i, _ in ranked(out.filter("query_id = 3"))] == ["v5", "v2"]


def test_within_distance_pairs_copies(spark):
    rows = [("a", [1.0, 2.0]), ("b", [1.0, 2.0]), ("c", [2.0, 4.0]), ("d", [0.0, 0.0]), ("e", [2.0, -1.0])]
    v = spark.createDataFrame(rows, "id string, embedding array<float>")
    q = v.select(F.col("id").alias("query_id"), F.col("embedding").alias("query_vector"))
    pairs = {(r.query_id, r.id) for r in within_distance(q, v, 1e-4).collect() if r.query_id < r.id}
    assert pairs == {("a", "b"), ("a", "c"), ("b", "c")}


def brute_force(vectors, query, k, flt=None, exclude=None):
    qn = math.sqrt(sum(x * x for x in query))
    scored = []
    for vid, emb, meta in vectors:
        if vid == exclude:
            continue
        if flt is not None:
            try:
                doc = json.loads(meta) if meta is not None else None
            except ValueError:
                doc = None
            if doc is None or not document_contains(doc, flt):
                continue
        vn = math.sqrt(sum(x * x for x in emb))
        if qn == 0 or vn == 0:
            s = None
        else:
            s = min(max(1 - math.fsum(a * b for a, b in zip(query, emb)) / (qn * vn), 0.0), 2.0)
        scored.append((s is None, s or 0.0, vid, s))
    scored.sort()
    return [(vid, s) for _, _, vid, s in scored[:k]]


def test_filtered_and_by_id_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    vec = [(r["id"], [float(np.float32(x)) for x in r["embedding"]], r["metadata"]) for r in pq.read_table(f"{root}/vectors.parquet").to_pylist()]
    stored = {v[0]: v[1] for v in vec}
    reqs = pq.read_table(f"{root}/search_requests.parquet").to_pylist()
    got = {}
    for r in search_jobs.knn_filtered(spark, root).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.id, r.score))
    for r in reqs:
        qv, flt = r["query_vector"], r["metadata_filter"]
        if qv is None or len(qv) != 768 or any(x is None or not math.isfinite(x) for x in qv):
            continue
        try:
            f = json.loads(flt) if flt is not None else None
        except ValueError:
            f = None
        if not isinstance(f, dict):
            continue
        k = min(max(r["k"] if r["k"] is not None else 10, 1), 200)
        want = brute_force(vec, [float(np.float32(x)) for x in qv], k, f)
        have = [(i, s) for _, i, s in sorted(got.get(r["request_id"], []))]
        assert [i for i, _ in have] == [i for i, _ in want]
        assert all((a is None and b is None) or abs(a - b) < 1e-12 for (_, a), (_, b) in zip(have, want))
    got = {}
    for r in search_jobs.knn_by_id(spark, root).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.id))
    for r in reqs:
        if r["query_vector"] is not None or r["source_id"] not in stored:
            continue
        k = min(r["k"] if r["k"] is not None else 10, 200)
        try:
            f = json.loads(r["metadata_filter"]) if r["metadata_filter"] is not None else None
        except ValueError:
            f = None
        want = [] if k <= 0 else brute_force(vec, stored[r["source_id"]], k, f if isinstance(f, dict) else None, r["source_id"])
        assert [i for _, i in sorted(got.get(r["request_id"], []))] == [i for i, _ in want]


def test_strategies_agree_on_random_data(spark):
    rng = np.random.default_rng(5)
    cands = [(f"c{i:03d}", rng.standard_normal(6).round(2).tolist(), "{}") for i in range(300)]
    cands += [("dup-a", cands[0][1], "{}"), ("zero", [0.0] * 6, "{}")]
    v = spark.createDataFrame(cands, SCHEMA)
    q = spark.createDataFrame(
        [(i, rng.standard_normal(6).tolist(), int(rng.integers(1, 30)), None, None) for i in range(40)], QSCHEMA
    )
    a = sorted(tuple(r) for r in nearest(q, v, strategy="broadcast").collect())
    b = sorted(tuple(r) for r in nearest(q, v, strategy="blocked", block_rows=50).collect())
    c = sorted(tuple(r) for r in nearest(q, v, max_broadcast_bytes=100, block_rows=70).collect())
    assert a == b == c
    assert len(a) == sum(min(r.k, len(cands)) for r in q.collect())


def test_tiles_do_not_change_a_result(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(f"c{i:03d}", rng.integers(-2, 3, 3).astype(float).tolist(), json.dumps({"n": i % 3})) for i in range(200)]
    asked = [(i, rng.standard_normal(3).tolist(), int(rng.integers(0, 40)), '{"n": 1}' if i % 2 else None, f"c{i:03d}") for i in range(50)]
    candidates = pa.table({"id": [r[0] for r in rows], "embedding": pa.array([r[1] for r in rows], pa.list_(pa.float32())), "metadata": [r[2] for r in rows]})
    queries = {name: [a[n] for a in asked] for n, name in enumerate(["query_id", "query_vector", "k", "filter", "exclude_id"])}

    def answer():
        top = knn._TopK(knn._Queries(pa.table(queries), "bigint"))
        top.add(candidates)
        return top.result().to_pylist()

    whole = answer()
    monkeypatch.setattr(knn, "QUERY_TILE", 7)
    monkeypatch.setattr(knn, "CANDIDATE_TILE", 13)
    assert answer() == whole
    for i, vector, k, text, own in asked:
        want = brute_force(rows, vector, k, json.loads(text) if text else None, own)
        assert [r["id"] for r in whole if r["query_id"] == i] == [w[0] for w in want]


def test_hits_carry_columns_of_the_candidates(spark, vectors):
    q = spark.createDataFrame([(1, [1.0, 0.0], 2)], "query_id bigint, query_vector array<float>, k int")
    hits = nearest(q, vectors, returning=["metadata", "embedding"]).orderBy("rank").collect()
    assert [(h.id, h.metadata, h.embedding) for h in hits] == [("v1", VECTORS[0][2], [1.0, 0.0]), ("v5", "{}", [2.0, 0.0])]


@pytest.fixture(scope="module")
def alike(spark):
    """Vectors with exact copies, near copies and zero vectors, made up for the test."""
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 8))
    rows = np.concatenate([base, base[:20], base[:20] + 1e-3, np.zeros((3, 8))])
    return spark.createDataFrame([(f"v{i:03d}", r.tolist()) for i, r in enumerate(rows)], "id string, embedding array<float>").cache()


def test_blocks_that_meet_once_find_the_nearest_in_both_directions(alike):
    queries = alike.select(F.col("id").alias("query_id"), F.col("embedding").alias("query_vector"), F.lit(7).alias("k"), F.col("id").alias("exclude_id"))
    want = sorted(map(tuple, nearest(queries, alike).collect()), key=lambda r: r[:2])
    assert len(want) == 7 * alike.count()
    for limits in ({}, {"max_broadcast_bytes": 100, "block_rows": 20}):
        assert sorted(map(tuple, nearest_others(alike, 7, **limits).collect()), key=lambda r: r[:2]) == want


def test_blocks_that_meet_once_find_all_close_pairs(alike):
    queries = alike.select(F.col("id").alias("query_id"), F.col("embedding").alias("query_vector"))
    want = sorted(map(tuple, within_distance(queries, alike, 1e-4).where("query_id < id").collect()))
    assert len(want) >= 60
    for limits in ({}, {"max_broadcast_bytes": 100, "block_rows": 20}):
        assert sorted(map(tuple, close_pairs(alike, 1e-4, **limits).collect())) == want


def test_exact_sums_equal_fsum():
    rng = np.random.default_rng(4)
    plain = rng.standard_normal((500, 300))
    spread = plain * 10.0 ** rng.integers(-30, 30, plain.shape)
    cancelling = np.concatenate([plain, -plain, 1e-20 * plain[:, :1]], axis=1)
    for terms in (plain, spread, cancelling, np.zeros((3, 5))):
        assert knn._exact_sums(terms).tolist() == [math.fsum(row) for row in terms.tolist()]
