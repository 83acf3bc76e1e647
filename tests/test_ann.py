"""The cell index: laws of its cells, recall, and agreement with exact search."""

from __future__ import annotations

import os

import numpy as np
import pytest

from simgraph.operators import ann
from simgraph.operators.knn import nearest
from simgraph.plans import ann_jobs, search_jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="module")
def index(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    return folder, ann_jobs.ann_index_build(spark, root, out=folder).collect()


def cell_of(vector, centroids):
    v = np.array(vector, dtype=np.float64)
    return min((1 - v @ c / np.linalg.norm(v) / np.linalg.norm(c), cell) for cell, c in centroids.items())


def test_every_vector_lies_in_its_nearest_cell(spark, root, index):
    stored = {r.id: r.embedding for r in search_jobs.vectors(spark, root).collect()}
    rows = index[1]
    assert sorted(r.id for r in rows) == sorted(stored)
    centroids = {r.cell: np.array(r.centroid) for r in rows if r.cell is not None}
    assert 1 < len(centroids) <= 64
    for r in rows:
        if not any(stored[r.id]):
            assert r.cell is None and r.centroid is None
        else:
            v = np.array(stored[r.id], dtype=np.float64)
            own = 1 - v @ centroids[r.cell] / np.linalg.norm(v) / np.linalg.norm(centroids[r.cell])
            assert own <= cell_of(v, centroids)[0] + 1e-9


def test_stored_index_answers_like_exact_search(spark, root, index):
    recall = {r.request_id: r.recall for r in ann_jobs.ann_recall(spark, root, index=index[0]).collect()}
    assert recall[None] >= 0.9
    everything = sorted(map(tuple, ann_jobs.ann_knn(spark, root, nprobe=64, index=index[0]).collect()))
    assert everything == sorted(map(tuple, search_jobs.knn(spark, root).collect()))


def test_filtered_search_fills_every_request(spark, root, index, tmp_path):
    got = ann_jobs.ann_knn_filtered(spark, root, nprobe=4, index=index[0], out=str(tmp_path)).groupBy("request_id").count()
    exact = search_jobs.knn_filtered(spark, root).groupBy("request_id").count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exact.collect()))
    recall = ann_jobs.latest_table(spark, str(tmp_path), "recall").where("query_id is null").first()
    assert recall.recall >= 0.9


def test_zero_vectors_fill_up_a_short_result(spark):
    rows = [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [-1.0, 0.1]), ("zero", [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "id string, embedding array<float>")
    centroids, indexed = ann.build_index(vectors, cells=2)
    queries = spark.createDataFrame([(1, [1.0, 0.2], 10), (2, [1.0, 0.2], 1)], "query_id long, query_vector array<float>, k int")
    got = sorted(map(tuple, ann.approximate_nearest(queries, indexed, centroids, nprobe=1).collect()), key=lambda r: r[:2])
    assert got == sorted(map(tuple, nearest(queries, vectors).collect()), key=lambda r: r[:2])
    assert [r[2] for r in got] == ["a", "b", "c", "zero", "a"]


def test_new_vectors_get_cells_without_training(spark, root, index):
    stored = [r for r in index[1] if r.cell is not None]
    centroids = {r.cell: np.array(r.centroid) for r in stored}
    first = search_jobs.vectors(spark, root).where(f"id = '{stored[0].id}'").select("id", "embedding").collect()[0]
    fresh = [float(x) for x in centroids[stored[-1].cell]]
    table = spark.createDataFrame([tuple(first), ("new", fresh), ("zero", [0.0] * 768)], "id string, embedding array<float>")
    got = ann.assign_new(table, *reversed(ann_jobs.stored_index(spark, index[0])))
    assert {r.id: r.cell for r in got.collect()} == {stored[0].id: stored[0].cell, "new": cell_of(np.float32(fresh), centroids)[1], "zero": None}


def test_hybrid_query_through_the_stored_index(spark, root, index):
    exact = {(r.request_id, r.id): r for r in search_jobs.hybrid_query(spark, root).collect()}
    stored = {r.id: r for r in search_jobs.vectors(spark, root).collect()}
    got = {(r.request_id, r.id): r for r in ann_jobs.hybrid_query_indexed(spark, root, index=index[0]).collect()}
    assert len(exact.keys() & got.keys()) >= 0.9 * len(exact) > 0
    for key, r in got.items():
        assert (r.metadata, r.embedding) == (stored[r.id].metadata, stored[r.id].embedding)
        assert r.sql_row.id == r.id and r.sql_row.region == "NA"
        assert key not in exact or (r.score, r.neighbors) == (exact[key].score, exact[key].neighbors)


def test_an_index_is_built_once_for_a_table(spark, data_dir, monkeypatch):
    small = os.path.join(data_dir, "sf0.001")
    first = sorted(map(tuple, ann_jobs.ann_knn(spark, small, cells=5).collect()))
    monkeypatch.setattr(ann_jobs, "build", None)
    assert sorted(map(tuple, ann_jobs.ann_knn(spark, small, cells=5).collect())) == first
