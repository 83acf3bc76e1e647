"""Column functions: JSON containment, vector text codec and cosine scores."""

from __future__ import annotations

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from simgraph.functions.jsondoc import contains_filter, document_contains, is_json_object
from simgraph.functions.vectors import cosine_distance, cosine_similarity, parse_vector_text, vector_to_text

DOCS = [
    ("v1", '{"team":"eng","tags":["x","y"],"n":1}'),
    ("v2", '{"team":"design","n":"1"}'),
    ("v3", '{"team":"eng","n":1.0,"geo":{"r":"NA","z":2}}'),
    ("v4", '{"team":null}'),
    ("v5", "{}"),
    ("v6", None),
    ("v7", "not json"),
]
CASES = [
    ({"n": 1}, {"v1", "v3"}),
    ({"tags": ["y"]}, {"v1"}),
    ({"tags": "y"}, set()),
    ({"geo": {"r": "NA"}}, {"v3"}),
    ({"team": None}, {"v4"}),
    ({"team": "eng"}, {"v1", "v3"}),
    ({}, {"v1", "v2", "v3", "v4", "v5"}),
]


def reference_contains(doc, flt):
    """Containment written out independently for the test."""
    if isinstance(flt, dict):
        return isinstance(doc, dict) and all(k in doc and reference_contains(doc[k], v) for k, v in flt.items())
    if isinstance(flt, list):
        return isinstance(doc, list) and all(any(reference_contains(d, f) for d in doc) for f in flt)
    if flt is None or isinstance(flt, bool):
        return doc is flt if flt is None else (isinstance(doc, bool) and doc == flt)
    if isinstance(flt, (int, float)):
        return isinstance(doc, (int, float)) and not isinstance(doc, bool) and float(doc) == float(flt)
    return isinstance(doc, str) and doc == flt


@pytest.mark.parametrize("flt,want", CASES)
def test_compiled_containment_fixture(spark, flt, want):
    df = spark.createDataFrame(DOCS, "id string, metadata string")
    got = {r.id for r in df.filter(contains_filter("metadata", flt)).collect()}
    assert got == want
    py = {i for i, m in DOCS if m is not None and m != "not json" and document_contains(json.loads(m), flt)}
    assert py == want


json_leaf = st.one_of(st.none(), st.booleans(), st.integers(-3, 3), st.sampled_from([1.0, 2.5]), st.sampled_from(["x", "y", "1"]))
json_value = st.recursive(
    json_leaf,
    lambda kids: st.one_of(st.lists(kids, max_size=3), st.dictionaries(st.sampled_from(["a", "b", "c"]), kids, max_size=3)),
    max_leaves=6,
)


@settings(max_examples=25, deadline=None)
@given(docs=st.lists(st.dictionaries(st.sampled_from(["a", "b", "c"]), json_value, max_size=3), min_size=1, max_size=6),
       flt=st.dictionaries(st.sampled_from(["a", "b", "c"]), json_value, max_size=2))
def test_containment_forms_agree(spark, docs, flt):
    rows = [(str(i), json.dumps(d)) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "id string, metadata string")
    got = {r.id for r in df.filter(contains_filter("metadata", flt)).collect()}
    want = {i for i, m in rows if reference_contains(json.loads(m), flt)}
    assert got == want
    assert {i for i, m in rows if document_contains(json.loads(m), flt)} == want


def test_is_json_object(spark):
    df = spark.createDataFrame([("{}",), ('{"a":1}',), ("[1]",), ("{broken",), (None,)], "m string")
    assert [r.o for r in df.select(is_json_object("m").alias("o")).collect()] == [True, True, False, False, False]


def test_vector_text_round_trip(spark):
    rng = random.Random(3)
    vecs = [[rng.uniform(-1, 1) * 10 ** rng.randint(-8, 3) for _ in range(16)] for _ in range(20)] + [[0.0] * 4, [1e-45, 3.4e38]]
    df = spark.createDataFrame([(v,) for v in vecs], "v array<float>")
    back = df.select("v", parse_vector_text(vector_to_text("v")).alias("w")).collect()
    assert all(r.v == r.w for r in back)


def test_vector_text_parse_rules(spark):
    texts = ["[1, 2.5, -3e2]", "[]", "[ 1 ,2 ]", "[1,,2]", "[nan]", "1,2", "[1, 2", None, "[.5, 5.]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_vector_text("t").alias("v")).collect()]
    assert got == [[1.0, 2.5, -300.0], [], [1.0, 2.0], None, None, None, None, None, [0.5, 5.0]]


def test_cosine_scores(spark):
    rows = [([1.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [1.0, 1.0]), ([1.0, 0.0], [-1.0, 0.0]), ([1.0, 0.0], [0.0, 0.0]), ([1.0], [1.0, 2.0])]
    df = spark.createDataFrame(rows, "a array<float>, b array<float>")
    out = df.select(cosine_similarity("a", "b").alias("s"), cosine_distance("a", "b").alias("d")).collect()
    assert out[0].d == 0.0 and out[0].s == pytest.approx(1.0)
    assert out[1].d == pytest.approx(1 - 1 / math.sqrt(2))
    assert out[2].d == pytest.approx(2.0)
    assert out[3].s == 0.0 and out[3].d is None
    assert out[4].s is None and out[4].d is None


def test_column_helpers_need_no_python_udf(spark, capsys):
    df = spark.createDataFrame(DOCS, "id string, metadata string").filter(contains_filter("metadata", {"tags": ["x"]}))
    df.explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
