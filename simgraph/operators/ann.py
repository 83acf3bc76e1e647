"""Approximate nearest-neighbour search through an inverted-file cell index.

Build: centroids are learned by k-means on the direction of the non-zero vectors
(``pyspark.ml`` KMeans with cosine distance); every non-zero vector then goes to the
cell whose centroid has the smallest cosine distance to it (ties: smallest cell), by an
exact rule of our own, so the assignment does not depend on the trainer.  All-zero
vectors get no cell.  The index is the centroids table plus the vectors with ``cell``,
written laid out by cell so a search reads only the cells it probes.

Search: each query probes its ``nprobe`` nearest cells and is scored exactly against
the vectors in them; probing every cell gives the exact answer.  The centroid table
is bounded by the number of cells, which is what makes broadcasting it safe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simgraph.functions.vectors import is_zero_vector
from simgraph.operators.knn import _exact_norm, _list_matrix, nearest
from simgraph.sources.tables import cut_lineage


def train_centroids(vectors: DataFrame, cells: int = 64, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """(cell, centroid array<double>) learned from the non-zero vectors by direction."""
    spark = vectors.sparkSession
    data = vectors.filter(~is_zero_vector("embedding")).select(array_to_vector("embedding").alias("features"))
    model = KMeans(k=cells, distanceMeasure="cosine", seed=seed, maxIter=max_iter, featuresCol="features").fit(data)
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters()) if np.linalg.norm(c) > 0]
    return spark.createDataFrame(rows, "cell int, centroid array<double>")


def assign_cells(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``cell`` to each vector: the nearest centroid by cosine distance, ties to the
    smallest cell; null for all-zero vectors."""
    rows = centroids.orderBy("cell").collect()
    ids = np.array([r["cell"] for r in rows], dtype=np.int64)
    mat = np.array([r["centroid"] for r in rows], dtype=np.float64).reshape(len(rows), -1)
    norms = np.linalg.norm(mat, axis=1)
    exact = [_exact_norm(c) for c in mat]
    bc = vectors.sparkSession.sparkContext.broadcast((ids, mat, norms, exact))
    out_schema = T.StructType(vectors.schema.fields + [T.StructField("cell", T.IntegerType())])

    def nearest_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cids, cmat, cnorm, cexact = bc.value
        for b in batches:
            emb = b.column(b.schema.names.index("embedding"))
            vm, ok = _list_matrix(emb, cmat.shape[1])
            vn = np.linalg.norm(vm, axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                d = 1.0 - (vm @ cmat.T) / (vn[:, None] * cnorm[None, :])
            cells = []
            for i in range(b.num_rows):
                if not ok[i] or not np.isfinite(vn[i]) or vn[i] == 0:
                    cells.append(None)
                    continue
                row = d[i]
                near = np.nonzero(row <= np.nanmin(row) + 1e-9)[0]
                if len(near) == 1:
                    cells.append(int(cids[near[0]]))
                    continue
                vx = _exact_norm(vm[i])
                best = min(
                    (1.0 - math.fsum((vm[i] * cmat[j]).tolist()) / (vx * cexact[j]), int(cids[j])) for j in near
                )
                cells.append(best[1])
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array(cells, pa.int32())], names=list(b.schema.names) + ["cell"]
            )

    return vectors.mapInArrow(nearest_cell, out_schema)


def build_index(vectors: DataFrame, cells: int = 64, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(centroids, vectors with cell)."""
    centroids = train_centroids(vectors, cells, seed)
    return centroids, assign_cells(vectors, centroids)


def probe_cells(queries: DataFrame, centroids: DataFrame, nprobe: int) -> DataFrame:
    """Add ``probe``: the ``nprobe`` cells nearest each query."""
    cells = centroids.select(F.col("cell").cast("string").alias("id"), F.col("centroid").cast("array<float>").alias("embedding"))
    near = nearest(queries.select("query_id", "query_vector", F.lit(nprobe).alias("k")), cells)
    probes = near.groupBy("query_id").agg(F.collect_list(F.col("id").cast("int")).alias("probe"))
    return queries.join(probes, "query_id", "left").withColumn("probe", F.coalesce("probe", F.array().cast("array<int>")))


def approximate_nearest(queries: DataFrame, indexed: DataFrame, centroids: DataFrame, nprobe: int = 16) -> DataFrame:
    """Top k through the cell index: (query_id, rank, id, score) with exact scores.

    ``queries`` are those of :func:`simgraph.operators.knn.nearest`, filters included.
    A query whose cells hold fewer than ``k`` vectors that it may return is answered by
    exact search, so every query gets as many rows as there.
    """
    probed = cut_lineage(probe_cells(queries, centroids, nprobe))
    wanted = [r.cell for r in probed.select(F.explode("probe").alias("cell")).distinct().collect()]
    hits = cut_lineage(nearest(probed, indexed.where(F.col("cell").isin(wanted))))
    found = hits.groupBy("query_id").agg(F.count("*").alias("found"))
    short = cut_lineage(queries.join(found, "query_id", "left").where("coalesce(found, 0) < k").drop("found"))
    if short.isEmpty():
        return hits
    return hits.join(short.select("query_id"), "query_id", "left_anti").select(hits.columns).unionByName(nearest(short, indexed))


def recall(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Per query recall of ``approx`` against ``exact`` (both query_id, id), plus the mean.

    Returns (query_id, k, found, recall); the overall mean has a null query_id.
    """
    truth = exact.select("query_id", "id")
    hits = approx.select("query_id", "id").join(truth, ["query_id", "id"], "left_semi")
    per = truth.groupBy("query_id").agg(F.count(F.lit(1)).alias("k")).join(
        hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("found")), "query_id", "left"
    ).fillna(0, ["found"]).withColumn("recall", F.col("found") / F.col("k"))
    overall = per.agg(
        F.lit(None).cast(per.schema["query_id"].dataType).alias("query_id"),
        F.sum("k").alias("k"),
        F.sum("found").alias("found"),
        F.avg("recall").alias("recall"),
    )
    return per.select("query_id", "k", "found", "recall").unionByName(overall)


def assign_new(table: DataFrame, indexed: DataFrame, centroids: DataFrame) -> DataFrame:
    """(id, cell) for every row of ``table`` without retraining.

    Rows whose embedding is unchanged since the build keep their cell; the others are
    assigned to their nearest centroid.
    """
    built = indexed.select("id", F.col("embedding").alias("_built"), F.col("cell").alias("_cell"))
    joined = table.select("id", "embedding").join(built, "id", "left")
    same = joined.filter(F.col("_built").isNotNull() & (F.col("_built") == F.col("embedding")))
    changed = joined.filter(F.col("_built").isNull() | (F.col("_built") != F.col("embedding")))
    kept = same.select("id", F.col("_cell").alias("cell"))
    fresh = assign_cells(changed.select("id", "embedding"), centroids).select("id", "cell")
    return kept.unionByName(fresh)
