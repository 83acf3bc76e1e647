"""Datasets survive save and reload, and dropping removes them."""

from __future__ import annotations

import tempfile

from simgraph.sources.dataset import create_dataset, dataset_exists, drop_dataset, open_dataset


def test_create_save_reload_drop(spark):
    ds = create_dataset(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert ds.load("vectors").count() == 0
    v = spark.createDataFrame([("v1", [0.1] * 4, '{"a":1}'), ("v2", [0.2] * 4, "{}")], "id string, embedding array<float>, metadata string")
    ds.save("vectors", v)
    again = open_dataset(spark, ds.name)
    assert sorted(r.id for r in again.load("vectors").collect()) == ["v1", "v2"]
    assert again.tables() == ["vectors"]
    drop_dataset(ds)
    assert not dataset_exists(spark, ds.name)
