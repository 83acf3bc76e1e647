"""Aligned tokens against both tokenizer libraries and plain loops, on texts made up for the test."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from simgraph.llm.bpe_codec import BytePairs
from simgraph.llm.jobs import document_alignment
from simgraph.llm.token_alignment import shared_ends

TEXTS = [
    "The cat, the hat and the unbelievable tokenization.",
    "The cat, the hat and the unbelievable tokenization.",
    "Ünïcode überall: 東京 и Москва 🙂🙂",
    "two  spaces\tand\n\n newlines \n  here  ",
    " ",
    "\n",
    "<|endoftext|> and <s> </s> <0x41> are plain text",
    "a ▁ mark that one model takes for a space",
    "x" * 3000 + " " + "ab" * 2000,
    "",
    None,
]


def expected(texts):
    """Both encodings by the libraries, and groups by walking from byte to byte."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    spelled = {i: t for t, i in BytePairs.load(os.path.join(folder, "byte_bpe_50k.json")).ranks.items()}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    groups = []
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        written = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(written) != (" " + text).encode():
            groups.append([])
            continue
        ends = [np.cumsum([len(spelled[i]) for i in a]).tolist(), np.cumsum([len(w) for w in written]).tolist()]
        found, start = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = ends[0].index(end) + 1, ends[1].index(end) + 1
            found.append((a[start[0] : stop[0]], b[start[1] : stop[1]]))
            start = stop
        groups.append(found)
    return groups


def test_groups_links_and_counts(spark, tmp_path):
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, id string, n_a int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_alignment(spark, str(tmp_path)).collect()}
    groups = expected(TEXTS)
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert len(got) == len(TEXTS) and groups[7] == [] and len(groups[3]) > 5
    for i, found in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in found]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        want = (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links))
        assert tuple(got[i][1:7]) == want, TEXTS[i]
        assert got[i].groups_sha256 == (sha256(text.encode()).hexdigest() if found else "")


def test_shared_ends_of_random_cuts():
    rng = np.random.default_rng(5)
    for share in (0.02, 0.3, 0.9):
        a, b = (np.flatnonzero(rng.random(4000) < share) for _ in "ab")
        closed = np.array([999, 1999, 3999])
        a, b = np.union1d(a, closed), np.union1d(b, closed)
        last = np.searchsorted(a, closed) + 1
        first = np.array([0, *last[:-1]])
        # An empty text stands between the second and the third.
        first, last = np.insert(first, 2, last[1]), np.insert(last, 2, last[1])
        assert a[shared_ends(a, b, first, last)].tolist() == np.intersect1d(a, b).tolist()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).collect() == []
