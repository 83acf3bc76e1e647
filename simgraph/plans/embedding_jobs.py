"""Embedding jobs: texts through the cache, entity descriptions, service replies, search.

Every job takes an ``embedder`` (``(model, texts) -> vectors``); the default is the
deterministic hashing stand-in from :mod:`simgraph.functions.embedders`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.functions.embedders import Embedder, hashing_embedder
from simgraph.operators import embedding as em
from simgraph.operators.knn import nearest
from simgraph.plans.graph_jobs import kept_entities
from simgraph.sources.tables import job_folder, latest_table, output_dir, read_table, write_table

ENTITY_MODEL = "embed-small-v1"


def _embedder(embedder: Embedder | None) -> Embedder:
    return embedder if embedder is not None else hashing_embedder()


def embed_text(spark: SparkSession, root: str, embedder: Embedder | None = None, out: str | None = None) -> DataFrame:
    """Embed every submitted text, calling the model only for uncached keys; grow the cache.

    What the model gave is kept in ``out``, or in a shared folder for ``root``, where the
    next run finds it.  So a model's name must always stand for the same embeddings.
    """
    folder = out or job_folder(spark, "embed_text", root)
    res = em.embed_texts(read_table(spark, root, "texts"), read_table(spark, root, "embedding_cache"), _embedder(embedder), folder=folder)
    write_table(res.cache, folder, "embedding_cache")
    write_table(res.rejects, folder, "rejects")
    return res.rows


def embedding_responses_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode raw embedding-service replies into vectors; rejects keep status and reason."""
    accepted, rejects = em.decode_responses(read_table(spark, root, "embed_responses"))
    write_table(rejects, output_dir(spark, "embedding_responses_load", out), "rejects")
    return accepted.select("request_id", "model", "content_hash", "embedding")


def embed_entities(spark: SparkSession, root: str, embedder: Embedder | None = None, out: str | None = None) -> DataFrame:
    """Embed descriptions of entities that have no vector yet and add them to the vectors."""
    folder = output_dir(spark, "embed_entities", out)
    vectors = read_table(spark, root, "vectors")
    todo = (
        kept_entities(spark, root)
        .filter(F.col("description").isNotNull())
        .join(vectors.select("id"), "id", "left_anti")
        .select("id", "description")
    )
    res = em.embed_texts(
        todo, read_table(spark, root, "embedding_cache"), _embedder(embedder),
        key="id", text="description", model=F.lit(ENTITY_MODEL), folder=folder,
    )
    added = res.rows.select("id", "embedding", F.lit("{}").alias("metadata"))
    grown = vectors.select("id", "embedding", "metadata").unionByName(added)
    write_table(res.cache, folder, "embedding_cache")
    write_table(res.rejects, folder, "rejects")
    write_table(grown, folder, "vectors")
    return latest_table(spark, folder, "vectors")


def text_knn(spark: SparkSession, root: str, embedder: Embedder | None = None, k: int = 10) -> DataFrame:
    """Embed submitted texts of the small model, then find the nearest stored vectors."""
    texts = read_table(spark, root, "texts").filter(F.col("model") == ENTITY_MODEL)
    res = em.embed_texts(texts, read_table(spark, root, "embedding_cache"), _embedder(embedder))
    q = res.rows.select(F.col("text_id").alias("query_id"), F.col("embedding").alias("query_vector"), F.lit(k).alias("k"))
    hits = nearest(q, read_table(spark, root, "vectors"))
    return hits.select(F.col("query_id").alias("text_id"), "rank", "id", "score")
