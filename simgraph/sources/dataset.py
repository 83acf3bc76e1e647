"""Datasets: an isolated, named bundle of graph and vector tables in the Spark catalog.

A dataset is a catalog namespace whose location is a folder the dataset itself creates
(under the given folder, or the session's shared checkpoint folder).  Its tables are
written with ``saveAsTable`` and read back with fixed schemas; dropping the dataset
drops the namespace with its tables, which removes only what the dataset created.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from simgraph.sources.tables import shared_dir

SCHEMAS = {
    "vertices": "id string, label string, name string, description string, type string",
    "edges": "id string, src string, dst string, label string, props map<string,string>",
    "vectors": "id string, embedding array<float>, metadata string",
    "embedding_cache": "model string, content_hash string, embedding array<float>, created_at timestamp",
}


@dataclass
class Dataset:
    """A named dataset; ``name`` is its catalog namespace."""

    spark: SparkSession
    name: str

    def table_name(self, table: str) -> str:
        if table not in SCHEMAS:
            raise ValueError(f"unknown dataset table {table!r}")
        return f"`{self.name}`.`{table}`"

    def save(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as the dataset's ``table``, replacing the previous contents."""
        cols = [c.split(" ")[0] for c in SCHEMAS[table].split(", ")]
        df.select(*cols).write.mode("overwrite").saveAsTable(self.table_name(table))

    def load(self, table: str) -> DataFrame:
        """Read ``table``; a table never saved reads as empty with its fixed schema."""
        if self.spark.catalog.tableExists(f"{self.name}.{table}"):
            return self.spark.table(self.table_name(table))
        return self.spark.createDataFrame([], SCHEMAS[table])

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.name))


def create_dataset(spark: SparkSession, folder: str | None = None, name: str | None = None) -> Dataset:
    """Create an empty dataset named ``name`` (default: a random 32-hex id)."""
    name = name or f"ds_{uuid.uuid4().hex}"
    base = folder or shared_dir(spark)
    location = f" LOCATION '{base.rstrip('/')}/{name}'" if base else ""
    spark.sql(f"CREATE NAMESPACE `{name}`{location}")
    return Dataset(spark, name)


def open_dataset(spark: SparkSession, name: str) -> Dataset:
    """An existing dataset by name."""
    if not spark.catalog.databaseExists(name):
        raise ValueError(f"no dataset named {name!r}")
    return Dataset(spark, name)


def drop_dataset(dataset: Dataset) -> None:
    """Drop the dataset's namespace and every table in it."""
    dataset.spark.sql(f"DROP NAMESPACE IF EXISTS `{dataset.name}` CASCADE")


def dataset_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.databaseExists(name)
