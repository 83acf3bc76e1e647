"""Fast exact encoding with a lower-casing, word-level BPE tokenizer.

Such a tokenizer drops white space and merges only inside words, so a text's ids are those
of its parts between spaces, one after the other.  Each task encodes a distinct part, and a
distinct word within parts, once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import regex
from tokenizers import Tokenizer

from simgraph.llm.bpe_codec import byte_letters

MOST_PARTS = 600_000
"""Parts and words that a task remembers before it starts afresh, some 120 MB."""
STEADY = "".join(map(chr, range(0x180)))
"""Characters whose case and class are the same in every Unicode version and that no accent can follow."""


class _Remembered(dict):
    """A function of short strings that is called once for each."""

    def __init__(self, function: Callable[[str], bytes]):
        self.function = function

    def __missing__(self, key: str) -> bytes:
        if len(self) >= MOST_PARTS:
            self.clear()
        value = self.function(key)
        if len(key) <= 64:
            self[key] = value
        return value


class WordTokenizer:
    """A tokenizer file of this kind, small enough to ship to every task."""

    def __init__(self, path: str):
        self._load(Path(path).read_text(encoding="utf-8"))

    def _load(self, text: str) -> None:
        self.text, self.whole, raw = text, Tokenizer.from_str(text), json.loads(text)
        kinds = [n["type"] for n in raw["normalizer"]["normalizers"]], [p["type"] for p in raw["pre_tokenizer"]["pretokenizers"]]
        if kinds != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]):
            raise ValueError("the tokenizer does not lower-case text and split it into words")
        self.whole.no_truncation()
        self.whole.no_padding()
        self.model = self.whole.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.code = [i.to_bytes(4, "little") for i in range(self.whole.get_vocab_size())]
        # The classes are written out for the steady characters, which is twice as fast as asking for each one's class.
        pattern = raw["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name in (r"\p{L}", r"\p{N}", r"\s"):
            pattern = pattern.replace(name, "".join(map(re.escape, regex.findall(name, STEADY))))
        self.split = re.compile(pattern).findall
        self.odd = re.compile("|".join([f"[^{re.escape(STEADY)}]", *(re.escape(t["content"]) for t in raw["added_tokens"])])).search
        self.parts, self.words = _Remembered(self._part), _Remembered(self._word)

    def __getstate__(self) -> dict:
        return {"text": self.text}

    def __setstate__(self, state: dict) -> None:
        self._load(state["text"])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; null counts as empty."""
        return b"".join(map(self.parts.__getitem__, (text or "").split(" ")))

    def _part(self, part: str) -> bytes:
        if self.odd(part):
            return b"".join([self.code[i] for i in self.whole.encode(part, add_special_tokens=False).ids])
        return b"".join(map(self.words.__getitem__, self.split(part.lower())))

    def _word(self, word: str) -> bytes:
        # Printable ASCII characters stand for themselves.
        spelled = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        return b"".join([self.code[t.id] for t in self.model.tokenize(spelled)])
