"""Approximate search jobs: build the cell index, search through it, measure recall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.operators import ann
from simgraph.operators import hybrid as hy
from simgraph.plans.graph_jobs import accepted_edges
from simgraph.plans.search_jobs import filtered_queries, knn, knn_filtered, people, vector_queries, vectors
from simgraph.plans.vector_jobs import vector_apply_changes
from simgraph.sources.tables import latest_table, output_dir, shared_dir, write_table

DEFAULT_CELLS = 64
DEFAULT_NPROBE = 16


def build(spark: SparkSession, root: str, cells: int = DEFAULT_CELLS, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Train and assign the index; write ``centroids`` and ``vectors`` laid out by cell.

    Returns (centroids, indexed vectors), read back from the written tables, so
    later stages do not retrain.
    """
    centroids, indexed = ann.build_index(vectors(spark, root), cells)
    folder = output_dir(spark, "ann_index", out)
    write_table(centroids, folder, "centroids")
    # A few files for each cell, so that a probe opens no more than it must.
    spread = F.expr("pmod(xxhash64(id), 4)")
    write_table(indexed.repartition("cell", spread), folder, "vectors", partition_by=["cell"])
    return latest_table(spark, folder, "centroids"), latest_table(spark, folder, "vectors")


def ann_index_build(spark: SparkSession, root: str, cells: int = DEFAULT_CELLS, out: str | None = None) -> DataFrame:
    """(id, cell, centroid) for every stored vector; zero vectors have no cell."""
    centroids, indexed = build(spark, root, cells, out)
    return indexed.select("id", "cell").join(centroids, "cell", "left").select("id", "cell", "centroid")


def stored_index(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(centroids, vectors with cell) of the index that :func:`build` wrote to ``folder``."""
    stored = latest_table(spark, folder, "centroids"), latest_table(spark, folder, "vectors")
    if any(table is None for table in stored):
        raise ValueError(f"no complete index in {folder}")
    return stored


def index_folder(spark: SparkSession, root: str, cells: int = DEFAULT_CELLS) -> str:
    """The shared folder for an index over the files that the vector table has now."""
    files = vectors(spark, root).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.hex(F.bit_xor(F.xxhash64("*")))).first()[0]
    return f"{shared_dir(spark).rstrip('/')}/simgraph-out/ann_index-{cells}-{state}"


def open_index(spark: SparkSession, root: str, cells: int = DEFAULT_CELLS, index: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The index stored in the folder ``index``.

    Without a folder it is the shared one of the vector table, built by the first search
    after the table has changed.
    """
    if index is None:
        index = index_folder(spark, root, cells)
        if latest_table(spark, index, "vectors") is None:
            return build(spark, root, cells, index)
    return stored_index(spark, index)


def ann_knn(spark: SparkSession, root: str, nprobe: int = DEFAULT_NPROBE, cells: int = DEFAULT_CELLS, index: str | None = None) -> DataFrame:
    """Approximate 10 nearest vectors per request vector through the cell index (a stored one, if named)."""
    centroids, indexed = open_index(spark, root, cells, index)
    q = vector_queries(spark, root, k=10).drop("metadata_filter")
    hits = ann.approximate_nearest(q, indexed, centroids, nprobe)
    return hits.select(F.col("query_id").alias("request_id"), "rank", "id", "score")


def ann_knn_filtered(
    spark: SparkSession, root: str, nprobe: int = DEFAULT_NPROBE, cells: int = DEFAULT_CELLS, index: str | None = None, out: str | None = None
) -> DataFrame:
    """Approximate top k among the vectors whose metadata contains the request's filter.

    Also writes ``recall``: that of each request against exact filtered search, and the mean.
    """
    centroids, indexed = open_index(spark, root, cells, index)
    hits = ann.approximate_nearest(filtered_queries(spark, root), indexed, centroids, nprobe)
    folder = output_dir(spark, "ann_knn_filtered", out)
    write_table(hits.select(F.col("query_id").alias("request_id"), "rank", "id", "score"), folder, "hits")
    hits = latest_table(spark, folder, "hits")
    exact = knn_filtered(spark, root)
    write_table(ann.recall(*(d.withColumnRenamed("request_id", "query_id") for d in (hits, exact))), folder, "recall")
    return hits


def hybrid_query_indexed(spark: SparkSession, root: str, nprobe: int = DEFAULT_NPROBE, cells: int = DEFAULT_CELLS, index: str | None = None) -> DataFrame:
    """The hybrid query through the stored index, with every hit's metadata, embedding and people row."""
    centroids, indexed = open_index(spark, root, cells, index)
    queries = vector_queries(spark, root, k=20).drop("metadata_filter")
    hits = hy.hits_join_table(ann.approximate_nearest(queries, indexed, centroids, nprobe), people(spark, root), {"region": "NA"})
    found = hy.attach_neighbors(hits, accepted_edges(spark, root)).join(indexed.select("id", "metadata", "embedding"), "id")
    return found.select(F.col("query_id").alias("request_id"), "rank", "id", "score", "metadata", "embedding", "sql_row", "neighbors")


def ann_recall(spark: SparkSession, root: str, nprobe: int = DEFAULT_NPROBE, cells: int = DEFAULT_CELLS, index: str | None = None) -> DataFrame:
    """Recall@10 of approximate against exact search, per request and overall (null id)."""
    approx = ann_knn(spark, root, nprobe, cells, index).withColumnRenamed("request_id", "query_id")
    r = ann.recall(approx, knn(spark, root).withColumnRenamed("request_id", "query_id"))
    return r.select(F.col("query_id").alias("request_id"), "k", "found", "recall")


def ann_assign_new(spark: SparkSession, root: str, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Cells for the table after the change log, from centroids built before it."""
    centroids, indexed = open_index(spark, root, cells)
    table = vector_apply_changes(spark, root)
    return ann.assign_new(table, indexed, centroids)
