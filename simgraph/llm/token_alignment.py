"""Align the tokens of two tokenizers, and count which token of one stands for which of the other.

Both cut the same bytes, in places that often agree.  A text is divided there: a shared end
near the middle is looked up by bisection, and both halves are divided in the same way, until
an interval holds no further shared end.  Such an interval is a group: the smallest stretch
that both write with whole tokens.  All intervals of one depth are divided at once.

The two tokens that end a group are linked.  One of them then ends with the bytes of the
other, so the two vocabularies alone limit how many pairs there are, whatever the corpus.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.llm.bpe_codec import PATTERN, BytePairs
from simgraph.llm.words import slices

MOST_PARTS = 300_000
"""Parts of texts that a task remembers before it starts afresh, some 100 MB."""
_SPACE_AFTER_SPACE = re.compile(r"\s ").search
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )").split


def _parts(text: str | None) -> list[str]:
    """A space and the text, cut before each space behind other text; the space of each part is left out."""
    if not text:
        return []
    text = " " + text
    return [p[1:] for p in _BEFORE_SPACE(text)] if _SPACE_AFTER_SPACE(text) else text.split(" ")[1:]


class TokenizerPair:
    """A byte-level BPE file (A) and a model of pieces that mark spaces (B), small enough to ship to every task.

    A encodes a space and the text, B the text, to which it adds that space itself.  Neither
    merges across the start of a space behind other text, so parts that begin there are
    encoded once each.  The strings of special tokens are plain text.
    """

    def __init__(self, byte_pairs: str, pieces: str):
        self._load(BytePairs.load(byte_pairs).ranks, Path(pieces).read_bytes())

    def _load(self, ranks: dict[bytes, int], model: bytes) -> None:
        self.ranks, self.model = ranks, model
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("a piece of the model holds a space behind other text")
        self.space = self.b.piece_to_id("▁")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "model": self.model}

    def __setstate__(self, state: dict) -> None:
        self._load(**state)

    def _ids(self, part: str, b: list[int]) -> tuple[bytes, bytes] | None:
        """Ids of a space and ``part`` in both vocabularies, or None if B writes other bytes."""
        if b"".join([self.b_bytes[i] for i in b]) != b" " + part.encode():
            return None
        return array("I", self.a.encode_ordinary(" " + part)).tobytes(), array("I", b).tobytes()

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Both encodings of every text as little-endian unsigned 32-bit integers.

        They are empty if a text is null or empty, or if B writes other bytes.
        """
        cut = [_parts(t) for t in texts]
        if len(self.known) > MOST_PARTS:
            self.known = {}
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        for part, b in zip(new, self.b.encode(new, num_threads=1), strict=True):
            self.known[part] = self._ids(part, b or [self.space])
        coded = [[self.known[p] for p in parts] for parts in cut]
        return [(b"", b"") if None in c else (b"".join([a for a, _ in c]), b"".join([b for _, b in c])) for c in coded]


def shared_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where in ``a`` the ends stand that ``b`` has too; both hold rising byte offsets.

    ``first`` and ``last`` bound the intervals of ``a`` to divide, one for each text; an
    interval begins behind a shared end and closes with one.
    """
    filled = first < last
    lo, hi = first[filled], last[filled]
    found = [hi - 1]
    while len(lo):
        middle, cut = (lo + hi - 2) // 2, np.full(len(lo), -1)
        looking, step = np.arange(len(lo)), 0
        while len(looking):
            for way in (-step, step) if step else (0,):
                at = middle[looking] + way
                ends = a[at]
                shared = (at >= lo[looking]) & (at < hi[looking] - 1) & (b[np.searchsorted(b, ends)] == ends)
                cut[looking[shared]] = at[shared]
                looking = looking[~shared]
            step += 1
            looking = looking[middle[looking] + step < hi[looking] - 1]
        divided = cut >= 0
        lo, cut, hi = lo[divided], cut[divided], hi[divided]
        found.append(cut)
        lo, hi = np.column_stack([lo, cut + 1]).ravel(), np.column_stack([cut + 1, hi]).ravel()  # in order, which bisects faster
        long = hi - lo > 1
        lo, hi = lo[long], hi[long]
    return np.sort(np.concatenate(found))


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut into one binary for each text."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def align(docs: DataFrame, pair: Broadcast) -> DataFrame:
    """Both encodings of every text and its groups: ``id, a_ids, a_last, b_ids, b_last``.

    ``docs`` has ``id`` and ``text``.  Ids are little-endian unsigned 32-bit integers;
    ``a_last`` and ``b_last`` have a byte for each token, 1 where it is the last of its group.
    Texts that are null or empty, or that B cannot write byte by byte, have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            coded = pair.value.encode(part["text"].to_pylist())
            a, b = (np.frombuffer(b"".join([c[side] for c in coded]), "<u4") for side in (0, 1))
            a_bounds, b_bounds = (np.cumsum([0, *(len(c[side]) // 4 for c in coded)]) for side in (0, 1))
            a_ends, b_ends = np.cumsum(pair.value.a_sizes[a]), np.cumsum(pair.value.b_sizes[b])
            cuts = shared_ends(a_ends, b_ends, a_bounds[:-1], a_bounds[1:])
            a_last, b_last = np.zeros(len(a), np.uint8), np.zeros(len(b), np.uint8)
            a_last[cuts] = 1
            b_last[np.searchsorted(b_ends, a_ends[cuts])] = 1
            yield pa.RecordBatch.from_arrays([part["id"], _binary(a, a_bounds), _binary(a_last, a_bounds), _binary(b, b_bounds), _binary(b_last, b_bounds)], ["id", "a_ids", "a_last", "b_ids", "b_last"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, a_ids binary, a_last binary, b_ids binary, b_last binary")


class _Side:
    """The tokens of many texts in one vocabulary."""

    def __init__(self, batch: pa.RecordBatch, name: str):
        last = batch[f"{name}_last"].to_pylist()
        self.ids = np.frombuffer(b"".join(batch[f"{name}_ids"].to_pylist()), "<u4").astype(np.int64)
        self.last = np.frombuffer(b"".join(last), np.uint8)
        self.bounds = np.cumsum([0, *map(len, last)])
        self.linked = self.ids[self.last == 1]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each two tokens are linked in all texts: ``a, b, n``.  Tasks add up their own links first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in slices(batches, "a_ids"):
            more, n = np.unique(_Side(part, "a").linked << 32 | _Side(part, "b").linked, return_counts=True)
            keys, where = np.unique(np.concatenate([keys, more]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array((keys >> 32).astype(np.int32)), pa.array((keys & 0xFFFFFFFF).astype(np.int32)), pa.array(counts)], ["a", "b", "n"])

    return aligned.select("a_ids", "a_last", "b_ids", "b_last").mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """How usual the links of every text are: ``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``counts`` are the links of the corpus, which are broadcast: the vocabularies bound
    them.  ``n_best`` counts links to the token of A that the one of B is linked with most
    often, ties included; ``count_sum`` adds up the counts of all links.  ``groups`` writes
    the ids out, as in ``a1,a2|b1;a3|b2,b3``.
    """
    table = counts.toArrow()
    a, b, n = (table[c].to_numpy().astype(np.int64) for c in ("a", "b", "n"))
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, n)
    order = np.argsort(a << 32 | b)
    shared = aligned.sparkSession.sparkContext.broadcast(((a << 32 | b)[order], n[order], (n == most[b])[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        written: dict[str, np.ndarray] = {}

        def spelled(side: _Side, end: str) -> np.ndarray:
            size = int(side.ids.max(initial=0)) + 1
            if len(written.get(end, ())) < 2 * size:
                written[end] = np.array([f"{i}{mark}" for i in range(size) for mark in (",", end)], dtype=object)
            return written[end][side.ids * 2 + side.last]

        for part in slices(batches, "a_ids"):
            a, b = _Side(part, "a"), _Side(part, "b")
            at = np.searchsorted(keys, a.linked << 32 | b.linked)
            links = np.concatenate([[0], np.cumsum(a.last, dtype=np.int64)])[a.bounds]
            sums = [np.concatenate([[0], np.cumsum(v[at], dtype=np.int64)])[links] for v in (best, n)]
            # Each token moves behind those of the other side that belong to earlier groups, or to its own if it is one of B's.
            a_done, b_done = np.flatnonzero(a.last) + 1, np.flatnonzero(b.last) + 1
            a_group, b_group = np.cumsum(a.last, dtype=np.int64) - a.last, np.cumsum(b.last, dtype=np.int64) - b.last
            line = np.empty(len(a.ids) + len(b.ids), dtype=object)
            line[np.arange(len(a.ids)) + np.concatenate([[0], b_done])[a_group]] = spelled(a, "|")
            line[np.arange(len(b.ids)) + a_done[b_group]] = spelled(b, ";")
            ends = (a.bounds + b.bounds).tolist()
            groups = ["".join(line[s:e].tolist())[:-1] for s, e in zip(ends, ends[1:], strict=False)]
            numbers = [np.diff(x) for x in (a.bounds, b.bounds, links, links, *sums)]
            yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, numbers), pa.array(groups, pa.string())], ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return aligned.mapInArrow(run, f"id {aligned.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
