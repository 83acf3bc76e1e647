"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from simgraph.llm.near_duplicates import near_duplicates


def brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(w[j : j + width]) for j in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_all_pairs_comparison(spark, width):
    rng = random.Random(width)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, n = [], 0
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 200]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(copy) // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((n, " ".join(copy)))
            n += 1
    rows += [(n, None), (n + 1, ""), (n + 2, "  \n "), (n + 3, "One"), (n + 4, "one"), (n + 5, "Été"), (n + 6, "x " * 30000), (n + 7, "X  " * 30000)]
    rng.shuffle(rows)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), width=width)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == brute_force(rows, width, 80)


def test_empty_table_missing_ids_repeats_and_clashing_columns(spark):
    schema = "doc_id long, text string, id long, key string, signature string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c", 1, "k", "s"), (5, "a b c", 1, "k", "s"), (5, "a b c", 1, "k", "s"), (4, "a b c", 2, "k", "s")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, True), (4, True), (5, False), (5, False)]


def test_rows_that_repeat_an_id_are_judged_by_their_texts(spark):
    # Texts made up for the test; the second text of 7 is a near copy of the first.
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(3, a), (5, a + " end"), (5, b), (7, c), (7, c + " end"), (8, c), (9, b + " end")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    groups = sorted((r.doc_id, r.component_id) for r in got)
    assert groups == [(3, 3), (5, 3), (5, 5), (7, 7), (7, 7), (8, 7), (9, 5)]
    assert sorted(r.doc_id for r in got if r.kept) == [3, 5, 7]
