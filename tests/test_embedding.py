"""Cached embedding: the model is called only for uncached keys, and never on a rerun."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import functions as F

from simgraph.functions.embedders import hashing_embedder
from simgraph.operators.embedding import decode_responses, embed_keys, embed_texts


def counting_embedder(spark, dim):
    calls = spark.sparkContext.accumulator(0)
    base = hashing_embedder(dim)

    def embed(model, texts):
        calls.add(len(texts))
        return [None if t == "bad" else v for t, v in zip(texts, base(model, texts))]

    return embed, calls


def test_cache_hits_misses_and_rerun(spark):
    dim = 8
    # Texts and cache entries are made up for the test.
    texts = spark.createDataFrame(
        [(1, "m", "hello"), (2, "m", "hello"), (3, "m", "Hello"), (4, "m", None), (5, "m", ""), (6, "m", "bad"), (6, "m", "bad"), (7, "n", "hello")],
        "text_id bigint, model string, content string",
    )
    cached = [0.5] * dim
    h = hashlib.sha256("hello".encode("utf-8")).hexdigest()
    cache = spark.createDataFrame(
        [("m", h, cached, None), ("m", hashlib.sha256(b"Hello").hexdigest(), [1.0], None)],
        "model string, content_hash string, embedding array<float>, created_at timestamp",
    )
    embed, calls = counting_embedder(spark, dim)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    res = embed_texts(texts, cache, embed, dim=dim, folder=folder)
    rows = {r.text_id: r for r in res.rows.collect()}
    assert rows[1].embedding == cached and rows[2].embedding == cached
    assert rows[1].content_hash == h
    assert set(rows) == {1, 2, 3, 5, 7}
    assert calls.value == 4  # 'Hello' (bad cache entry), '', 'bad', and 'hello' under model n
    assert sorted(r.reason.split(":")[0] for r in res.rejects.collect()) == ["invalid embedding", "null content"]
    grown = res.cache.cache()
    assert grown.count() == 1 + 3
    embed2, calls2 = counting_embedder(spark, dim)
    again = embed_texts(texts.filter("text_id <> 6"), grown, embed2, dim=dim, folder=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert again.rows.count() == 5 and calls2.value == 0


def test_service_reply_shapes(spark):
    bodies = [
        '{"embeddings":[[1,2]]}', '{"embedding":[1,2]}', '{"data":[{"embedding":[1,2]}]}', "[[1,2]]", "[1,2]",
        "[1,2,3]", "[]", "{broken", '{"embedding":["1",2]}', '{"embedding":[1],"data":[{"embedding":[1,2]}]}', None,
    ]
    rows = [(i, "m", "h", 200, b) for i, b in enumerate(bodies)] + [(99, "m", "h", 500, "[1,2]")]
    df = spark.createDataFrame(rows, "request_id bigint, model string, content_hash string, status int, body string")
    ok, rejects = decode_responses(df, dim=2)
    assert {r.request_id: r.embedding for r in ok.collect()} == {i: [1.0, 2.0] for i in range(5)}
    assert sorted(r.request_id for r in rejects.collect()) == [5, 6, 7, 8, 9, 10, 99]


def test_the_embedder_gets_few_texts_at_once(spark):
    keys = spark.range(0, 600, 1, 1).select(F.lit("m").alias("model"), F.col("id").cast("string").alias("content_hash"), F.col("id").cast("string").alias("content"))
    sizes = embed_keys(keys, lambda model, texts: [[float(len(texts)), float(t)] for t in texts]).collect()
    assert sorted(int(r.embedding[1]) for r in sizes) == list(range(600))
    assert max(r.embedding[0] for r in sizes) <= 256
