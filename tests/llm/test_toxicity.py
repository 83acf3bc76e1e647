"""Toxicity: grammar states, learned insults and accuracy on texts that were not learned from."""

from __future__ import annotations

import itertools
import os
import random

from pyspark.sql import functions as F

from simgraph.llm.toxicity import KINDS, MATCH, NEGATED, REPORTED, TARGETED, Grammar, fit, labelled_sample, prior_weights, readings, score
from simgraph.sources.tables import read_table


def test_patterns_follow_the_clause():
    # The insults are made up for the test.
    grammar = Grammar({"blorf": 1, "zweedle": 0.5}, tuple(prior_weights()))
    assert dict(grammar.matches("You blorf, she said. A blorfs! They never zweedle")) == {("insult", 1, 0, 0): 1, ("insult", 1, 1, 0): 0.5}
    assert dict(grammar.matches("he called him a Blorf")) == {("insult", 1, 0, 1): 1}
    assert dict(grammar.matches("I will kill you; kill time")) == {("threat", 1, 0, 0): 1}
    assert not grammar.matches("")


def test_negation_denies_what_follows():
    # The insult is made up for the test.
    grammar = Grammar({"blorf": 1}, tuple(prior_weights()))
    for text, negated in (("not a blorf", 1), ("a blorf is not here", 0), ("this isn't a blorf", 1), ("aren’t blorf", 1), ("not in this whole town a blorf", 0), ("never not blorf", 0)):
        assert dict(grammar.matches(text)) == {("insult", 0, negated, 0): 1}, text
    assert dict(grammar.matches("a blorf said hello")) == {("insult", 0, 0, 0): 1}


def marks_by_definition(kinds):
    """Marks of a clause, each found by looking at the whole clause."""
    out = []
    for i, kind in enumerate(kinds):
        reach = 0
        for before in kinds[:i]:
            reach = (0 if reach else 3) if before == "negation" else max(reach - 1, 0)
        out.append((kind if kind in ("insult", "threat") else None, int("target" in kinds), int(reach > 0), int("report" in kinds[:i])))
    return out


def test_composition_equals_all_ways_through_its_parts():
    for size in range(5):
        for kinds in itertools.product(KINDS, repeat=size):
            parts = [readings(kinds, part) for part in (MATCH, TARGETED, NEGATED, REPORTED)]
            together = [list(zip(*ways, strict=True)) for ways in itertools.product(*parts)]
            assert readings(kinds) == together == [marks_by_definition(kinds)]


def test_learns_insults_from_labels(spark):
    rng = random.Random(5)
    neutral = [f"{a}{b}{c}" for a in "bdgkm" for b in "aeiou" for c in ("rin", "sol", "tek", "nal")]
    rows = []
    for i in range(400):
        text = rng.choices(neutral, k=40)
        toxic = i % 4 == 0
        if toxic:  # words made up for the test
            text[rng.randrange(40)] = rng.choice(["Plonker", "snarkify", "Gloob"])
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "id long, text string, toxic int")
    grammar = fit(table.where("id < 300").select("text", "toxic"))
    got = score(table.where("id >= 300"), grammar).join(table, "id").collect()
    assert len(got) == 100 and all((r.score >= 0.5) == bool(r.toxic) for r in got)


def test_accuracy_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), "toxic")
    held_out = F.col("id") % 4 == 0
    got = score(docs.where(held_out), fit(labelled_sample(docs, labels.where(~held_out)))).join(labels, "id").collect()
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in got)
    found = [r.score >= 0.5 for r in got if r.toxic]
    assert right >= 0.98 * len(got) and sum(found) >= 0.85 * len(found)


def test_odd_rows(spark):
    odd = spark.createDataFrame([(None, None, 1), (1, "", 0), (1, "", None), (2, "word " * 50_000, 7)], "id long, text string, toxic int")
    grammar = fit(labelled_sample(odd.select("id", "text"), odd.select("id", "toxic")))
    rows = score(odd.withColumn("score", F.lit("x")), grammar).collect()
    assert len(rows) == 4 and all(0 <= r.score < 0.5 for r in rows)
    assert score(odd.limit(0), fit(odd.limit(0).select("text", "toxic"))).collect() == []
