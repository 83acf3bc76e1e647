"""Vector table jobs over ``vectors`` (the stored table) and ``vector_ops`` (a change log).

Jobs that maintain tables write their outputs to ``out`` (or a new folder under the
session's shared checkpoint folder), never over their input, and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.functions.vectors import is_zero_vector, vector_to_text
from simgraph.operators import vector_ops as vo
from simgraph.operators.facets import facets
from simgraph.plans.graph_jobs import kept_entities
from simgraph.sources.tables import latest_table, output_dir, read_table, write_table


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vectors")


def _ops(spark: SparkSession, root: str) -> DataFrame:
    return vo.normalized_ops(read_table(spark, root, "vector_ops"))


def _persist(spark: SparkSession, job: str, out: str | None, table: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
    folder = output_dir(spark, job, out)
    write_table(table, folder, "vectors")
    if rejects is not None:
        write_table(rejects, folder, "rejects")
    return latest_table(spark, folder, "vectors")


def vector_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Coerce incoming vectors (arrays or '[a, b]' text), check the dimension, split bad rows."""
    rows, rejects = vo.ingest(read_table(spark, root, "vector_ops"))
    write_table(rejects, output_dir(spark, "vector_ingest", out), "rejects")
    return rows


def vector_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the exported vector table into the dataset's vector table."""
    table, rejects = vo.load_vectors(_vectors(spark, root))
    return _persist(spark, "vector_load", out, table, rejects)


def vector_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply 'update' log rows to stored vectors; unknown ids are ignored."""
    updates = _ops(spark, root).filter((F.col("op") == "update") & F.col("id").isNotNull())
    table, rejects = vo.update_vectors(_vectors(spark, root), updates)
    return _persist(spark, "vector_update", out, table, rejects)


def vector_change_results(spark: SparkSession, root: str) -> DataFrame:
    """What each operation of the change log did to the stored vectors: one row per operation."""
    return vo.change_results(_vectors(spark, root), read_table(spark, root, "vector_ops"))


def vector_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete the ids of 'delete' log rows; report requested, deleted and remaining."""
    ids = _ops(spark, root).filter(F.col("op") == "delete").select("id")
    table, report = vo.delete_vectors(_vectors(spark, root), ids)
    _persist(spark, "vector_delete", out, table)
    return report


def vector_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count, all-zero vectors, and whether the table carries a cell assignment."""
    return stats_of(_vectors(spark, root))


def stats_of(table: DataFrame) -> DataFrame:
    has_index = "cell" in table.columns
    return table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_zero_vector("embedding")).alias("zero_vectors"),
    ).withColumn("has_index", F.lit(has_index))


def vector_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored vectors with embeddings as '[a,b,...]' text that reads back exactly."""
    exported = _vectors(spark, root).select("id", vector_to_text("embedding").alias("embedding_text"), "metadata")
    folder = output_dir(spark, "vector_export", out)
    write_table(exported, folder, "export")
    return latest_table(spark, folder, "export")


def vector_bulk_delete_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the distinct ids that its deletes name and how many of them it was the first to remove."""
    deletes = read_table(spark, root, "vector_ops").where("lower(trim(op)) = 'delete'").groupBy("seq").agg(F.min("batch_id").alias("batch_id"), F.min("id").alias("id"))
    requested = deletes.groupBy("batch_id").agg(F.count_distinct("id").alias("requested"))
    first = deletes.where("id is not null").groupBy("id").agg(F.min_by("batch_id", "seq").alias("batch_id"))
    deleted = first.join(_vectors(spark, root).select("id"), "id", "left_semi").groupBy("batch_id").agg(F.count("*").alias("deleted"))
    return requested.join(deleted, "batch_id", "left").select("batch_id", "requested", F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted"))


def metadata_facets(spark: SparkSession, root: str) -> DataFrame:
    """What the stored vectors' metadata can be filtered by: every path and value, with its number of vectors."""
    return facets(_vectors(spark, root))


def orphan_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Stored vectors whose id is no kept entity."""
    return _vectors(spark, root).select("id").join(kept_entities(spark, root).select("id"), "id", "left_anti")


def _bulk(spark: SparkSession, root: str, upsert: bool) -> vo.BulkResult:
    mode = "upsert" if upsert else "insert"
    batch = _ops(spark, root).filter(F.col("op") == mode)
    return vo.bulk_load(_vectors(spark, root), batch, upsert)


def vector_bulk_insert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bulk insert: first valid item per id wins, stored rows stay, errors are counted."""
    res = _bulk(spark, root, upsert=False)
    folder = output_dir(spark, "vector_bulk_insert", out)
    write_table(res.report, folder, "report")
    return _persist(spark, "vector_bulk_insert", folder, res.table, res.rejects)


def vector_bulk_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bulk upsert: last valid item per id replaces or adds the row."""
    res = _bulk(spark, root, upsert=True)
    folder = output_dir(spark, "vector_bulk_upsert", out)
    write_table(res.report, folder, "report")
    return _persist(spark, "vector_bulk_upsert", folder, res.table, res.rejects)


def vector_bulk_report(spark: SparkSession, root: str) -> DataFrame:
    """What each bulk load does: inserted, updated, skipped and invalid items per mode."""
    return _bulk(spark, root, upsert=False).report.unionByName(_bulk(spark, root, upsert=True).report)


def vector_apply_changes(spark: SparkSession, root: str, out: str | None = None, on_error: str = "set_aside") -> DataFrame:
    """Apply the whole change log in seq order; invalid rows are set aside (or raise)."""
    table, rejects = vo.apply_changes(_vectors(spark, root), read_table(spark, root, "vector_ops"), on_error=on_error)
    return _persist(spark, "vector_apply_changes", out, table, rejects)


def dataset_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Create a dataset, save the loaded graph and vector tables into it, read them
    back, then drop it; one row per table with rows written and read, and whether the
    dataset still exists after the drop."""
    from simgraph.plans.graph_jobs import load_raw_graph
    from simgraph.sources.dataset import create_dataset, dataset_exists, drop_dataset

    graph = load_raw_graph(spark, root).graph
    vectors, _ = vo.load_vectors(_vectors(spark, root))
    ds = create_dataset(spark, output_dir(spark, "dataset", None))
    written = {"vertices": graph.vertices, "edges": graph.edges, "vectors": vectors}
    counts = []
    for table, df in written.items():
        ds.save(table, df)
        counts.append((table, df.count(), ds.load(table).count()))
    drop_dataset(ds)
    gone = not dataset_exists(spark, ds.name)
    return spark.createDataFrame(
        [(t, w, r, gone) for t, w, r in counts], "table string, rows_written bigint, rows_read bigint, dropped boolean"
    )
