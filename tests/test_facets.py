"""Metadata facets: each count is what a filter with that path and value keeps."""

from __future__ import annotations

import json
import os

from simgraph.functions.jsondoc import document_contains
from simgraph.operators import facets as facets_module
from simgraph.operators.facets import facets
from simgraph.plans.vector_jobs import metadata_facets


def as_filter(row):
    """The filter document that asks for just this place and value."""
    value = {"null": None, "boolean": row.text == "true", "string": row.text, "number": row.number}[row.kind]
    for step in reversed(row.path):
        value = [value] if step == "[]" else {step[1:]: value}
    return value


def check(rows, texts):
    documents = [json.loads(t) for t in texts]
    assert len({(tuple(r.path), r.kind, r.text, r.number) for r in rows}) == len(rows)
    for r in rows:
        assert r.vectors == sum(document_contains(d, as_filter(r)) for d in documents), r


def test_small_documents(spark, monkeypatch):
    monkeypatch.setattr(facets_module, "HELD", 3)
    texts = ['{"a": 1, "tags": ["x", "x", ["y"]]}', '{"a": 1.0, "tags": []}', '{"a": "1", "b": {"": null}}', '{"a": true, "a": false}', '{"a": -0.0, "x.y": [{"k": 1}, {"k": 2}]}', "{}", '{"a": 0}']
    broken = [None, "", "{", '{"a": NaN}', "[" * 100_000]
    table = spark.createDataFrame([(t, 1) for t in [*texts, *broken]], "metadata string, vectors int")
    rows = facets(table).collect()
    check(rows, texts)
    got = {(*r.path, r.kind, r.text, r.number): r.vectors for r in rows}
    assert got == {
        (".a", "number", None, 1.0): 2, (".a", "string", "1", None): 1, (".a", "boolean", "false", None): 1, (".a", "number", None, 0.0): 2,
        (".tags", "[]", "string", "x", None): 1, (".tags", "[]", "[]", "string", "y", None): 1, (".b", ".", "null", None, None): 1,
        (".x.y", "[]", ".k", "number", None, 1.0): 1, (".x.y", "[]", ".k", "number", None, 2.0): 1,
    }
    assert facets(table.limit(0)).collect() == []


def test_stored_vectors(spark, sf0001):
    texts = [r.metadata for r in spark.read.parquet(os.path.join(sf0001, "vectors.parquet")).select("metadata").collect() if r.metadata is not None]
    rows = metadata_facets(spark, sf0001).collect()
    assert rows
    check(rows, texts)
