"""Reading input tables, choosing where job outputs go, and cutting lineage."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_KEYS = 200_000
"""Rows of a table of keys up to which joins may broadcast it, some 20 MB of ids."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as ``spark.checkpoint.dir`` or the context names it.

    A session on one machine that names none gets a new temporary folder.  On a cluster
    a missing folder is an error: executors could not see each other's files.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if named:
        return named
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="simgraph-"))
    return spark.sparkContext.getCheckpointDir()


def output_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """Folder for a job's written tables.

    ``out`` wins when given.  Otherwise a new folder under the shared checkpoint folder
    is used, so concurrent runs never collide.
    """
    return out.rstrip("/") if out else f"{shared_dir(spark).rstrip('/')}/simgraph-out/{job}-{uuid.uuid4().hex}"


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """Version numbers under ``path`` and whether each was written to its end."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return []
    names = [s.getPath() for s in store.listStatus(folder) if s.getPath().getName().startswith("version-")]
    done = [store.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in names]
    return sorted((int(p.getName()[8:]), ok) for p, ok in zip(names, done, strict=True))


def new_version(spark: SparkSession, folder: str, name: str) -> str:
    """Path of the version after all that lie under ``<folder>/<name>``, complete or not."""
    versions = _versions(spark, f"{folder}/{name}")
    return f"{folder}/{name}/version-{versions[-1][0] + 1 if versions else 1:06d}"


def latest_version(spark: SparkSession, folder: str, name: str) -> str | None:
    """Path of the newest version that was written to its end, or None."""
    done = [n for n, ok in _versions(spark, f"{folder}/{name}") if ok]
    return f"{folder}/{name}/version-{done[-1]:06d}" if done else None


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new version under ``<folder>/<name>``; return its path.

    Earlier versions stay as they are, so a job can run again with the same folder, and
    a run that was stopped while writing leaves nothing that a reader would take.
    """
    path = new_version(df.sparkSession, folder, name)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The newest complete version of a table that :func:`write_table` wrote, or None."""
    path = latest_version(spark, folder, name)
    return spark.read.parquet(path) if path else None


def all_versions(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The rows of every complete version of a table to which each run adds only what is new, or None."""
    done = [f"{folder}/{name}/version-{n:06d}" for n, ok in _versions(spark, f"{folder}/{name}") if ok]
    return spark.read.parquet(*done) if done else None


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """The shared folder in which a job over the tables of ``root`` finds what its earlier runs have stored."""
    return f"{shared_dir(spark).rstrip('/')}/simgraph-out/{job}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:32]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder.

    Used where a result feeds several consumers or ends a long chain of iterations, so
    it is computed once and recovery after a lost executor starts from stable storage.
    """
    shared_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def broadcast_if_small(keys: DataFrame, most_rows: int = BROADCAST_KEYS) -> DataFrame:
    """``keys`` written once, and broadcast in joins when it has at most ``most_rows`` rows.

    The other side of such a join is then not shuffled; larger tables are joined by key.
    """
    keys = cut_lineage(keys)
    return F.broadcast(keys) if keys.count() <= most_rows else keys
