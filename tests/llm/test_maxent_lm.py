"""Language model: exact base scores, a true distribution, and gains on texts it has not seen."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from simgraph.llm import maxent_lm
from simgraph.llm.maxent_lm import LEVELS, Tokens, fit, log_probabilities, score


def tokens(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*folded.replace("\n", " ").replace("\t", " ").split(" "), None]


@pytest.mark.parametrize("head", [1 << 20, 5])
def test_base_scores_and_gain_on_new_texts(spark, data_dir, monkeypatch, head):
    monkeypatch.setattr(maxent_lm, "HEAD", head)
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select(F.col("doc_id").alias("id"), "text")
    new = F.col("id") % 7 == 0
    model = fit(docs.where(~new))
    rows = {r.id: r for r in score(docs, model).collect()}
    texts = {r.id: [t for t in tokens(r.text) if t != ""] for r in docs.collect()}
    seen = Counter(t for i, words in texts.items() if i % 7 for t in words)
    below = math.log10(sum(seen.values()) + len(seen) + 1)
    assert model.tokens == sum(seen.values()) and model.words == len(seen)
    for i, words in texts.items():
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(t in seen for t in words))
        assert math.isclose(rows[i].base_score, sum(math.log10(seen[t] + 1) - below for t in words), rel_tol=1e-9)
    gain = [rows[i].score - rows[i].base_score for i in texts if i % 7 == 0]
    assert sum(gain) / sum(rows[i].n_tokens for i in texts if i % 7 == 0) > 0.15
    some = Tokens.of(pa.array([docs.where("id = 1").first().text]))
    leaves = np.arange(1 << LEVELS, 2 << LEVELS)
    for at in range(0, len(some.leaf), 50):
        context = [np.full(len(leaves), f[at]) for f in some.features]
        assert math.isclose(np.exp(log_probabilities(leaves, context, model.base, model.weights)).sum(), 1, rel_tol=1e-4)


def test_learns_which_words_follow_each_other(spark):
    rows = [(i, f"a{i} new york b{i} old pork") for i in range(300)]
    model = fit(spark.createDataFrame(rows, "id long, text string"))
    asked = spark.createDataFrame([(1, "new york x old pork"), (2, "new pork x old york")], "id long, text string")
    got = {r.id: r for r in score(asked, model).collect()}
    assert got[1].score > got[2].score + 1 and math.isclose(got[1].base_score, got[2].base_score)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 1), (2, "a b", 1), (2, "a b", 1), (3, "x " * 100_000, 1)], "id long, text string, score int")
    rows = score(docs, fit(docs.where("id = 2"), 2)).collect()
    assert sorted((r.id or 0, r.n_tokens, r.n_known) for r in rows) == [(0, 1, 1), (1, 1, 1), (2, 3, 3), (2, 3, 3), (3, 100_001, 1)]
    assert all(r.score < 0 for r in rows)
    empty = fit(docs.limit(0), 1)
    assert score(docs.limit(0), empty).collect() == [] and all(r.n_known == 0 for r in score(docs, empty).collect())
