"""BPE encoding against the tokenizers library, and joined halves against whole encodings."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from simgraph.llm import bpe_codec
from simgraph.llm.bpe_codec import BytePairs, decode, encode, join_tree

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def unsplit_texts():
    rng = random.Random(1)
    yield from ("a" * 5001, "ab" * 2500, "é" * 3000, "=" * 4999, "\n" * 4097, "日本" * 2000)
    for letters in ("ab", "theing", "aàâé", "-=*#"):
        yield "".join(rng.choices(letters, k=6000))


def test_joined_halves_equal_the_whole(path, monkeypatch):
    vocabulary = BytePairs.load(path)
    for text in unsplit_texts():
        for longest in (3, 50, 1000):
            monkeypatch.setattr(bpe_codec, "LONG", longest)
            pieces = [vocabulary.encode_unsplit(h) for h in bpe_codec.halves(text)]
            assert join_tree(vocabulary, pieces) == vocabulary.encode_unsplit(text)


def test_equals_tokenizers_library_and_decodes_to_the_text(spark, path):
    library = Tokenizer.from_file(path)
    texts = [None, "", " ", "Hello  world, it's 12:30!\n\n", "a<|endoftext|>b <|endoftext|>", "naïve 👍🏽 日本語 　x", "same", "same"]
    texts += ["x " + t * 4 + " <|endoftext|>" + t * 7 + "  end" for t in unsplit_texts()]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    vocabulary = spark.sparkContext.broadcast(BytePairs.load(path))
    rows = decode(encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.text == text


def test_white_space_before_long_parts(spark, path):
    library = Tokenizer.from_file(path)
    blanks = ["", "\n\n", " \n", "\t\t", "\n\n ", "\n \t\n"]
    texts = [f"{start}{blank}{part * 70_000}{blank}end" for start in ("", "It's 1.") for blank in blanks for part in "=a"]
    texts += ["x" + "\n" * 70_000 + "y", "\n\n" + "=" * 70_000 + "\n\n" + "a" * 70_000]
    vocabulary = BytePairs.load(path)
    for text in texts:
        pieces = list(vocabulary.parts(text))
        assert len(pieces) > 1 and "".join(piece for _, piece in pieces) == text
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    for row in encode(docs, spark.sparkContext.broadcast(vocabulary)).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(texts[row.id], add_special_tokens=False).ids


def test_empty_table_and_broken_bytes(spark, path):
    vocabulary = spark.sparkContext.broadcast(BytePairs.load(path))
    assert encode(spark.createDataFrame([], "id long, text string"), vocabulary).collect() == []
    half = vocabulary.value.encode("é")[:1] if len(vocabulary.value.encode("é")) > 1 else [vocabulary.value.ranks[b"\xc3"]]
    tokens = spark.createDataFrame([(1, bytearray(np.array(half, "<u4").tobytes())), (2, None)], "id long, token_ids binary")
    assert [r.text for r in decode(tokens, vocabulary).orderBy("id").collect()] == ["�", None]
