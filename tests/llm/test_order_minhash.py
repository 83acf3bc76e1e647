"""Order minhash: equal texts, edits, moved passages and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from simgraph.llm.order_minhash import EMPTY, PARTS, fingerprint, likeness


def compare(spark, pairs):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    made = rows.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return [(r.a, r.b, r.near) for r in made.withColumn("near", likeness(F.col("a"), F.col("b"))).orderBy("i").collect()]


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(2)
    text = [f"w{rng.randrange(5000)}" for _ in range(900)]
    few, many = list(text), list(text)
    for i in range(0, 900, 90):
        few[i] = "x"
    for i in range(0, 900, 9):
        many[i] = "x"
    blocks = [text[i : i + 30] for i in range(0, 900, 30)]
    rng.shuffle(blocks)
    other = [f"v{rng.randrange(5000)}" for _ in range(900)]
    near = [n for _, _, n in compare(spark, [(" ".join(text), "  \n".join(t)) for t in (text, few, many, sum(blocks, []), other)])]
    assert near[0] == 1.0 and near[1] > 0.8 and near[4] == 0.0
    # Moved blocks keep nine tenths of all runs; their order is what lowers the likeness.
    assert 0.2 < near[3] < 0.75 and near[2] < near[1]


def test_repeats_are_numbered(spark):
    (a, b, near), (c, d, same) = compare(spark, [("a b " * 50, "a b " * 500), ("a b " * 500, "a b " * 500)])
    assert a != b and near < 1 and c == d and same == 1.0


def test_odd_texts(spark):
    nothing = EMPTY * PARTS
    got = compare(spark, [(None, ""), (" \n\t", None), ("one", "one"), ("one", None), ("é " * 100_000, "é " * 100_000)])
    assert got[0] == got[1] == (nothing, nothing, 1.0)
    assert got[2][2] == 1.0 and got[3][2] == 0.0 and got[4][2] == 1.0
