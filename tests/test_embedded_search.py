"""Embedding of entities and text search on the stored tables, against plain NumPy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from simgraph.functions.embedders import hashing_embedder
from simgraph.plans import embedding_jobs
from simgraph.plans.graph_jobs import kept_entities
from simgraph.plans.search_jobs import anchor_vectors
from simgraph.sources.tables import read_table

MODEL = embedding_jobs.ENTITY_MODEL


@pytest.fixture(scope="module")
def embedding_of(spark, sf0001):
    """What a text's embedding must be: the cached one when valid, else the embedder's."""
    rows = read_table(spark, sf0001, "embedding_cache").where(f"model = '{MODEL}' and size(embedding) = 768").collect()
    cached = {r.content_hash: r.embedding for r in rows}
    embed = hashing_embedder()
    return lambda text: np.array(cached.get(hashlib.sha256(text.encode()).hexdigest()) or embed(MODEL, [text])[0])


def test_entities_without_a_vector_get_one(spark, sf0001, embedding_of):
    stored = {r.id: r.embedding for r in read_table(spark, sf0001, "vectors").collect()}
    described = {r.id: r.description for r in kept_entities(spark, sf0001).where("description <> ''").collect()}
    got = {r.id: r.embedding for r in embedding_jobs.embed_entities(spark, sf0001).collect()}
    assert all(got[i] == e for i, e in stored.items())
    new = described.keys() - stored.keys()
    assert new and new <= got.keys()
    for i in new:
        np.testing.assert_allclose(got[i], embedding_of(described[i]), atol=1e-6)


def test_text_search_finds_the_nearest_vectors(spark, sf0001, embedding_of):
    matrix = np.array([r.embedding for r in read_table(spark, sf0001, "vectors").collect()], dtype=np.float64)
    matrix = matrix[np.linalg.norm(matrix, axis=1) > 0]
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    got = {}
    for r in embedding_jobs.text_knn(spark, sf0001).orderBy("text_id", "rank").collect():
        got.setdefault(r.text_id, []).append(r.score)
    texts = {r.text_id: r.content for r in read_table(spark, sf0001, "texts").where(f"model = '{MODEL}' and content is not null").collect()}
    checked = 0
    for text_id, text in texts.items():
        vector = embedding_of(text)
        if vector.any():
            want = np.sort(1 - matrix @ vector / np.linalg.norm(vector))[:10]
            np.testing.assert_allclose([np.nan if s is None else s for s in got[text_id][: len(want)]], want, atol=1e-6)
            checked += 1
    assert checked


def test_only_named_vectors_are_shuffled(spark, capsys):
    stored = spark.createDataFrame([("a", [1.0]), ("b", [2.0]), ("c", [3.0])], "id string, embedding array<float>")
    asking = spark.createDataFrame([("b",), ("b",), ("zz",), (None,)], "source_id string")
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        named = anchor_vectors(asking, stored)
        named.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert [tuple(r) for r in named.collect()] == [("b", [2.0])]
