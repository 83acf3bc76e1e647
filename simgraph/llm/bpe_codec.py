"""Byte-level BPE encoding and decoding, with long unsplit text encoded as a tree.

A tokenizer first splits text by a pattern and then merges bytes within each part.  A
part without any split point, such as a megabyte of base64 or one repeated character,
would keep a single task busy.  Texts that hold one are cut up: long parts are halved
until the halves are short, the pieces are encoded in parallel, and neighbours are
joined pairwise.  At each join a window around the cut is encoded again and grows until
its first and last tokens are those that the two sides have there already.  In a BPE
encoding every two neighbouring tokens encode to themselves, and any sequence with that
property is the encoding, so the joined tokens are exactly those of the whole part.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the public byte-level tokenizers split text before merging."""

LONG = 65_536
"""Characters beyond which an unsplit part is halved."""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a tokenizer file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


@dataclass
class BytePairs:
    """A byte-level BPE vocabulary as read from a tokenizer file; small enough to ship to every task."""

    ranks: dict[bytes, int]
    special: dict[str, int]
    _built: dict[str, tiktoken.Encoding] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def load(cls, path: str) -> BytePairs:
        """Read a local ``tokenizer.json`` whose ids follow the order of its merges."""
        raw = json.loads(Path(path).read_text(encoding="utf-8"))
        letters, model = byte_letters(), raw["model"]
        special = {t["content"]: t["id"] for t in raw["added_tokens"]}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model["merges"]]
        if model["type"] != "BPE" or raw["normalizer"] or [model["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the tokenizer is not a plain byte-level BPE with ids in merge order")
        return cls({bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}, special)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "special": self.special, "_built": {}}

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._built:
            self._built[pattern] = tiktoken.Encoding("bpe", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens=self.special)
        return self._built[pattern]

    def encode(self, text: str) -> list[int]:
        return self._encoding(PATTERN).encode(text, allowed_special="all")

    def encode_unsplit(self, text: str) -> list[int]:
        """Encode text as one part, whatever it holds."""
        return self._encoding(r"(?s:.+)").encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        return self._encoding(PATTERN).decode(ids)

    def parts(self, text: str) -> Iterator[tuple[bool, str]]:
        """Cut text into pieces to encode on their own; the flag tells that a piece continues an unsplit part."""
        marks = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        for mark in marks:
            if mark in self.special:
                yield False, mark
                continue
            # A piece must end where the pattern sees no more than it does in the whole text.  It looks ahead
            # at white space only, so before a long part each match of white space is a piece of its own.
            done, blanks = 0, []
            for m in regex.finditer(PATTERN, mark):
                if m.end() - m.start() > LONG:
                    before = blanks[0].start() if blanks else m.start()
                    if before > done:
                        yield False, mark[done:before]
                    yield from ((False, b[0]) for b in blanks)
                    yield from ((i > 0, half) for i, half in enumerate(halves(m[0])))
                    done, blanks = m.end(), []
                else:
                    blanks = [*blanks, m] if regex.fullmatch(r"\s+", m[0]) else []
            if done < len(mark):
                yield False, mark[done:]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of an unsplit part from those of its two sides."""
        size = 4
        while True:
            i, j = max(0, len(left) - size), min(len(right), size)
            while i and not self._starts_character(left[i]):
                i -= 1
            while j < len(right) and not self._starts_character(right[j]):
                j += 1
            window = self.encode_unsplit(self._text(left[i:] + right[:j]))
            if (i == 0 or window[0] == left[i]) and (j == len(right) or window[-1] == right[j - 1]):
                return left[:i] + window + right[j:]
            size *= 2

    def _starts_character(self, token: int) -> bool:
        return self._encoding(PATTERN).decode_single_token_bytes(token)[0] & 0xC0 != 0x80

    def _text(self, ids: list[int]) -> str:
        return self._encoding(PATTERN).decode_bytes(ids).decode()


def halves(text: str) -> list[str]:
    """Halve text until no piece is longer than ``LONG``."""
    if len(text) <= LONG:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle]) + halves(text[middle:])


def join_tree(vocabulary: BytePairs, pieces: list[list[int]]) -> list[int]:
    """Join neighbouring pieces of one unsplit part pairwise until one is left."""
    while len(pieces) > 1:
        pieces = [vocabulary.join(*pieces[i : i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
    return pieces[0]


def _ids(tokens: list[list[int]]) -> pa.Array:
    return pa.array([np.array(t, dtype="<u4").tobytes() for t in tokens], pa.binary())


def encode(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Token ids of every text: ``id, token_ids``, as little-endian unsigned 32-bit integers.

    ``docs`` has ``id`` and ``text``; null counts as empty and gives no tokens.  The
    strings of special tokens in a text become those tokens.  Each row gives one row.
    """
    kind = docs.schema["id"].dataType.simpleString()
    unsplit = F.coalesce(F.octet_length("text") > LONG, F.lit(False)) & F.coalesce(F.regexp_like("text", F.lit(rf"[^\s]{{{LONG}}}|\s{{{LONG}}}")), F.lit(False))

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part["id"], _ids([vocabulary.value.encode(t or "") for t in part["text"].to_pylist()])], ["id", "token_ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for row, i, text in zip(part["row"].to_pylist(), part["id"], part["text"].to_pylist(), strict=True):
                flags, pieces = zip(*vocabulary.value.parts(text), strict=True)
                n = len(pieces)
                yield pa.RecordBatch.from_arrays([pa.array([row] * n, pa.int64()), pa.array([i.as_py()] * n, i.type), pa.array(range(n), pa.int32()), pa.array(flags), pa.array(pieces)], ["row", "id", "place", "continued", "text"])

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens = _ids([vocabulary.value.encode(t) for t in part["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([part["row"], part["id"], part["place"], part["continued"], tokens], ["row", "id", "place", "continued", "token_ids"])

    def joined(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        groups: list[list[list[int]]] = []
        for continued, ids in zip(table["continued"].to_pylist(), table["token_ids"].to_pylist(), strict=True):
            groups = groups if continued else [*groups, []]
            groups[-1].append(np.frombuffer(ids, "<u4").tolist())
        whole = reduce(list.__add__, (join_tree(vocabulary.value, g) for g in groups))
        return pa.table({"id": table["id"][:1], "token_ids": _ids([whole])})

    numbered = docs.where(unsplit).select(F.monotonically_increasing_id().alias("row"), "id", "text")
    pieces = numbered.mapInArrow(cut, f"row long, id {kind}, place int, continued boolean, text string")
    encoded = pieces.repartition("row", "place").mapInArrow(encode_pieces, f"row long, id {kind}, place int, continued boolean, token_ids binary")
    return docs.where(~unsplit).select("id", "text").mapInArrow(plain, f"id {kind}, token_ids binary").union(encoded.groupBy("row").applyInArrow(joined, f"id {kind}, token_ids binary"))


def decode(tokens: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The text that token ids stand for, special tokens included: the columns of ``tokens`` and ``text``.

    Bytes that are no valid UTF-8 become replacement characters.  Null ids give null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "token_ids"):
            texts = [None if i is None else vocabulary.value.decode(np.frombuffer(i, "<u4").tolist()) for i in part["token_ids"].to_pylist()]
            yield part.append_column("text", pa.array(texts, pa.string()))

    return tokens.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema) + ", text string")
