"""Benchmark matches against a search for every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from simgraph.llm import contamination
from simgraph.llm.contamination import item_matches, judged, without_matches

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items, window):
    w, hit, names = words(text), set(), set()
    for name, item in items:
        t = words(item)
        n = min(window, len(t))
        grams = {tuple(t[i : i + n]) for i in range(len(t) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i : i + n]) in grams:
                hit |= set(range(i, i + n))
                names |= {name} - {None}
    return len(w), len(hit), sorted(names)


@pytest.mark.parametrize("block_words", [200_000, 40])
def test_matches_equal_search_for_every_window(spark, block_words):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Of", "the", "é", "x1"]
    items = [(str(i), " ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 6, 9, 30])))) for i in range(25)]
    items += [("25", items[3][1]), (None, "the the b of"), ("26", ""), ("27", None), ("28", "... !")]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices([*vocabulary, "zz"], k=rng.randrange(80)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "é " * 3000), (203, items[4][1] + " " + items[4][1]), (203, items[4][1] + " " + items[4][1])]
    found = judged(item_matches(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item_id string, text string"), 6, block_words))
    got = sorted((r.id, r.n_words, r.n_hit, r["items"]) for r in found.collect())
    assert got == sorted((i, *brute_force(t, items, 6)) for i, t in docs)


def test_automata_are_built_by_tasks(spark, monkeypatch):
    def fail(*_):
        raise AssertionError("built outside a task")

    monkeypatch.setattr(contamination, "build", fail)
    items = spark.createDataFrame([(i, f"one two three {i}") for i in range(5)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "one two three 4 and one two three 0"), (2, "one two")], "id long, text string")
    for block_words in (200_000, 8):
        assert sorted((r.id, r.n_words, r["items"]) for r in item_matches(docs, items, block_words=block_words).collect()) == [(1, 9, ["0", "4"]), (2, 2, [])]


def test_spans_are_cut_out_and_share_of_words_decides(spark):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Été: One, two... THREE! rest"), (2, "one two"), (3, "x " * 58 + "one two three"), (4, "x " * 57 + "one two three")], "id long, text string")
    found = judged(item_matches(docs, items)).join(docs, "id")
    rows = {r.id: r for r in found.withColumn("left", without_matches(found["text"], found["spans"])).collect()}
    assert rows[1].left == "Été: ! rest" and rows[2].left == "one two"
    assert [rows[i].contaminated for i in (1, 2, 3, 4)] == [True, False, False, True]


def test_no_items_and_no_documents(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c")], "id long, text string")
    assert [tuple(r) for r in item_matches(docs, items).collect()] == [(1, 3, [], [])]
    assert item_matches(docs.limit(0), items).collect() == []
