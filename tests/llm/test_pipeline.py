"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    result = corpus_pipeline.run(spark, root)
    assert result.columns == [*docs.columns, "token_ids", "n_tokens"]
    kept = {r.doc_id: r for r in result.collect()}
    assert 0.5 * len(texts) < len(kept) < len(texts) and len({r.text for r in kept.values()}) == len(kept)
    assert all(r.n_chars == len(r.text) for r in kept.values())
    assert sum(r.text == texts[i] for i, r in kept.items()) > 0.8 * len(kept)


def test_stages_take_odd_rows_and_clashing_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = [(None, None, None, "s", 0, 1), (1, "", "en", None, None, 2), (2, "some words here", "en", "s", 15, 3), (2, "some words here", "en", "s", 15, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id int").withColumn("score", F.lit(9)).withColumn("a b", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, root)
        assert got.columns[: len(docs.columns)] == docs.columns, name
        assert sorted(r.doc_id or 0 for r in got.collect()) == ([0, 1, 2] if name == "near_duplicates" else [0, 1, 2, 2]), name
        assert stage(spark, docs.limit(0), root).collect() == [], name


def test_texts_that_share_an_id_with_a_copy_stay(spark, data_dir):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    docs = spark.createDataFrame([(3, a, "s"), (5, a, "s"), (5, b, "s"), (5, b, "s")], "doc_id long, text string, hash string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, os.path.join(data_dir, "sf0.01")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(3, a), (5, b)]
