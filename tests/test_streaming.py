"""Streaming jobs equal their batch jobs after all rows arrive, in any arrival order."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from oracle import rows_of_spark
from simgraph.plans import embedding_jobs, graph_jobs
from simgraph.sources.tables import latest_table
from simgraph.streaming.embed_stream import embed_text_stream
from simgraph.streaming.graph_stream import current_rejects, graph_changes_stream


def split_source(root: str, names: list[str], parts: int = 3) -> str:
    """Copy tables into a new folder as several files each, rows shuffled across files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(root):
        if name.endswith(".parquet") and name[:-8] not in names:
            shutil.copy(os.path.join(root, name), folder)
    for name in names:
        t = pq.read_table(os.path.join(root, f"{name}.parquet"))
        n = t.num_rows
        order = sorted(range(n), key=lambda i: (i * 7919) % max(n, 1))
        for p in range(parts):
            idx = order[p::parts]
            pq.write_table(t.take(idx), os.path.join(folder, f"{name}_{parts - p}.parquet"))
    return folder


def out_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_stream_equals_batch(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.exists(root):
        pytest.skip("no such table folder")
    src = split_source(root, ["entities", "memberships", "relationships"])
    out, batch_out = out_dir(), out_dir()
    got = graph_changes_stream(spark, root, out=out, source=src, max_files_per_trigger=1)
    want = graph_jobs.graph_load(spark, root, batch_out)
    assert rows_of_spark(got) == rows_of_spark(want)
    # An edge that came before its entity is no longer among the rejects once it is accepted.
    rejects = {k: latest_table(spark, batch_out, name) for k, name in (("entities", "entity_rejects"), ("memberships", "membership_rejects"), ("relationships", "relationship_rejects"))}
    count = current_rejects(spark, out).groupBy("input", "reason").count()
    assert {(r.input, r.reason): r["count"] for r in count.collect()} == {(k, r.reason): r["count"] for k, t in rejects.items() for r in t.groupBy("reason").count().collect()}


@pytest.mark.parametrize("parts", [2])
def test_embed_stream_equals_batch(spark, sf001, parts):
    src = split_source(sf001, ["texts"], parts)
    got = embed_text_stream(spark, sf001, out=out_dir(), source=src, max_files_per_trigger=1)
    want = embedding_jobs.embed_text(spark, sf001)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_embedder_is_called_once_for_each_text(spark, tmp_path):
    # Texts made up for the test; one of them never gets a valid embedding.
    calls = spark.sparkContext.accumulator(0)

    def embed(model, texts):
        calls.add(len(texts))
        return [None if t == "bad" else [1.0] * 768 for t in texts]

    spark.createDataFrame([], "model string, content_hash string, embedding array<float>, created_at timestamp").write.parquet(f"{tmp_path}/embedding_cache.parquet")
    for part, texts in enumerate((["bad", "a"], ["a", "bad", "b"], ["bad"])):
        rows = [(10 * part + i, "m", t, None) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, "text_id long, model string, content string, submitted_at timestamp").coalesce(1).write.parquet(f"{tmp_path}/texts_{part}.parquet")
    got = embed_text_stream(spark, str(tmp_path), embed, out=str(tmp_path / "out"), max_files_per_trigger=1)
    assert sorted(r.text_id for r in got.collect()) == [1, 10, 12] and calls.value == 3
    spark.read.parquet(f"{tmp_path}/texts_*.parquet").write.parquet(f"{tmp_path}/texts.parquet")
    for _ in range(2):  # the second run finds the outputs of the first in the shared folder
        assert embedding_jobs.embed_text(spark, str(tmp_path), embed).count() == 3 and calls.value == 6
