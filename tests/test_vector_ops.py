"""Vector table maintenance against a sequential replay of the same rows."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from simgraph.plans import vector_jobs

LOG_SCHEMA = "seq bigint, batch_id bigint, op string, id string, embedding array<float>, embedding_text string, metadata string"


def vec(v, dim=2):
    return [float(v)] * dim


def _replay(root):
    def parse(t):
        import re
        num = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
        if t is None or not (t.startswith("[") and t.endswith("]")):
            return None
        body = t[1:-1]
        if body.strip() == "":
            return []
        parts = body.split(",")
        if not all(re.fullmatch(r"\s*" + num + r"\s*", p) for p in parts):
            return None
        return [float(np.float32(float(p))) for p in parts]

    def ok(v):
        return v is not None and len(v) == 768 and all(x is not None and math.isfinite(x) for x in v)

    def obj(m):
        if m is None:
            return True
        try:
            return isinstance(json.loads(m), dict)
        except ValueError:
            return False

    state = {r["id"]: (r["embedding"], r["metadata"]) for r in pq.read_table(f"{root}/vectors.parquet").to_pylist()}
    log = {r["seq"]: r for r in pq.read_table(f"{root}/vector_ops.parquet").to_pylist()}
    for seq in sorted(log):
        r = log[seq]
        op = (r["op"] or "").strip().lower()
        given = r["embedding"] is not None or r["embedding_text"] is not None
        v = r["embedding"] if r["embedding"] is not None else parse(r["embedding_text"])
        if op not in ("upsert", "insert", "update", "delete") or (op in ("update", "delete") and r["id"] is None):
            continue
        if (op in ("upsert", "insert") and not given) or (given and not ok(v)) or not obj(r["metadata"]):
            continue
        i = r["id"] if r["id"] is not None else f"gen-{r['batch_id']}-{r['seq']}"
        m = r["metadata"]
        if op == "upsert" or (op == "insert" and i not in state):
            state[i] = (v, m if m is not None else "{}")
        elif op == "update" and i in state:
            state[i] = (v if v is not None else state[i][0], m if m is not None else state[i][1])
        elif op == "delete":
            state.pop(i, None)
    return state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_changes_equals_replay(spark, data_dir, folder):
    root = os.path.normpath(os.path.join(data_dir, folder))
    if not os.path.exists(root):
        pytest.skip("no such table folder")
    want = _replay(root)
    got = {r.id: (r.embedding, r.metadata) for r in vector_jobs.vector_apply_changes(spark, root).collect()}
    assert set(got) == set(want)
    for i, (e, m) in want.items():
        assert [float(np.float32(x)) for x in got[i][0]] == [float(np.float32(x)) for x in e]
        assert (None if got[i][1] is None else json.loads(got[i][1])) == (None if m is None else json.loads(m))


def test_ingest_and_export_laws(spark, sf001):
    rows = vector_jobs.vector_ingest(spark, sf001).collect()
    assert all((r.embedding is not None) == r.valid for r in rows)
    assert all(len(r.embedding) == 768 for r in rows if r.valid)
    exp = vector_jobs.vector_export(spark, sf001)
    from simgraph.functions.vectors import parse_vector_text

    back = exp.select("id", parse_vector_text("embedding_text").alias("e")).join(
        spark.read.parquet(f"{sf001}/vectors.parquet").select("id", "embedding"), "id"
    )
    assert back.filter("e <> embedding").count() == 0
