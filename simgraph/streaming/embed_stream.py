"""Embedding texts as they are submitted, reusing and growing the cache.

Each micro-batch embeds its new text ids against the start cache plus every entry
written by earlier batches, then appends its new entries.  All that the embedder gave,
invalid output too, is kept in one table before anything reads it.  So neither a later
batch nor a replayed one calls it again for the same text, and a write that was cut short
is not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.functions.embedders import Embedder, hashing_embedder
from simgraph.operators.embedding import embed_texts
from simgraph.sources.tables import read_table
from simgraph.streaming.common import read_batches, run_until_caught_up, stream_folder, table_stream, write_batch


def embed_text_stream(
    spark: SparkSession,
    root: str,
    embedder: Embedder | None = None,
    out: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Stream ``texts`` files from ``source`` (default ``root``); returns all answers."""
    folder = stream_folder(spark, "embed_text_stream", out)
    model = embedder or hashing_embedder()
    start_cache = read_table(spark, root, "embedding_cache")
    stream = table_stream(spark, source or root, "texts", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, folder, "answers")
        fresh = batch.dropDuplicates(["text_id"])
        if done is not None:
            fresh = fresh.join(done.filter(F.col("batch") != batch_id).select("text_id"), "text_id", "left_anti")
        grown = read_batches(spark, folder, "cache_added")
        cache = start_cache
        if grown is not None:
            cache = cache.unionByName(grown.filter(F.col("batch") != batch_id).drop("batch"))
        res = embed_texts(fresh, cache, model, folder=folder)
        write_batch(res.rows, folder, "answers", batch_id)
        write_batch(res.new_entries, folder, "cache_added", batch_id)
        write_batch(res.rejects, folder, "rejects", batch_id)

    run_until_caught_up(stream, handle, f"{folder}/_checkpoint", processing_time)
    answers = read_batches(spark, folder, "answers")
    if answers is None:
        return spark.createDataFrame([], "text_id bigint, model string, content_hash string, embedding array<float>")
    return answers.drop("batch")
