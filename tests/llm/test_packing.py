"""Packed sequences hold every token once, and recipes follow the lengths."""

from __future__ import annotations

import os
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from simgraph.llm.jobs import document_packing
from simgraph.llm.packing import non_negative_least_squares, place, plan, recipes
from simgraph.llm.word_tokens import WordTokenizer

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts made up for the test.
ODD = ["it's DON'T 's", "<|endoftext|>a<|endoftext|> b", "ΑΣ σ ß İ", "é É́ ́x", "a\x1cb \x85c\xa0d  \n\te", "½ ²3 १२", "東京 🙂🙂!?", "", None, "x" * 5000]


def test_word_ids_equal_the_library(sf001):
    import pyarrow.parquet as pq

    library, fast = Tokenizer.from_file(WORDS), WordTokenizer(WORDS)
    texts = ODD + [f"a{chr(c)}B {chr(c)} {chr(c)}{chr(c)}1" for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    for text in texts + pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist():
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def check(pieces, tokens, length):
    """Every token of every document lies in one piece, and no sequence has room between its pieces."""
    at = dict.fromkeys(tokens, 0)
    for row, start, size, *_ in sorted(pieces):
        assert start == at[row] and size > 0
        at[row] += size
    assert at == tokens
    filled: dict[int, int] = {}
    for _, _, size, sequence, offset in sorted(pieces, key=lambda p: p[3:]):
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + size
    assert sorted(filled) == list(range(len(filled)))
    assert all(n == length or n < length and n & (n - 1) == 0 for n in filled.values())


@pytest.mark.parametrize("lengths", [[1], [64] * 7, [63, 1] * 20, list(range(1, 400)), [900, 3, 64, 128, 5] * 30, [33] * 101, []])
def test_every_token_has_one_place(spark, lengths):
    tokens = dict(enumerate(lengths))
    rows = spark.createDataFrame(list(tokens.items()), "row long, tokens long").repartition(3)
    got = [tuple(r) for r in place(rows, length=64, steps=16, depth=3).collect()]
    check(got, tokens, 64)


def test_documents_with_odd_texts(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(ODD * 40)]
    spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_packing(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(WORDS)
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t, _ in rows}
    check([(r.doc_id, r.start, r.length, r.sequence_id, r.offset) for r in got], {i: len(v) for i, v in ids.items()}, 4096)
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id]) for r in got)


def test_recipes_are_all_ways_to_fill_a_sequence():
    brute = {tuple(reversed(w)) for depth in (1, 2, 3) for w in combinations_with_replacement(range(1, 13), depth) if sum(w) == 12}
    assert set(recipes(12, 3)) == brute and len(recipes(12, 3)) == len(brute)


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = rng.integers(0, 3, (12, 40)).astype(float), rng.integers(0, 50, 12).astype(float)
        x = non_negative_least_squares(a, b)
        gradient = a.T @ (b - a @ x)
        assert (x >= 0).all() and gradient.max() < 1e-5 and abs(gradient @ x) < 1e-4


def test_documents_that_fit_together_stay_whole():
    chosen = plan({40: 500, 24: 500, 64: 3}, (40 + 24) * 64 * 500 + 3 * 4095, depth=2)
    assert chosen.sequences >= 501 and sum(last - first + 1 for _, first, last, _, _ in chosen.places) >= 1000
