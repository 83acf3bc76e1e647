"""Embedders: functions ``(model, texts) -> vectors`` that embedding jobs call in batches.

A real deployment passes a function that calls its model.  ``hashing_embedder`` is a
deterministic stand-in with no model behind it: it hashes word tokens into signed
buckets and normalises the result.  It shows the data flow and keeps reruns
reproducible, but says nothing about embedding quality.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence

import numpy as np

Embedder = Callable[[str, Sequence[str]], Sequence[Sequence[float] | None]]

_TOKEN = re.compile(r"\w+", re.UNICODE)


def hashing_embedder(dim: int = 768) -> Embedder:
    """A deterministic feature-hashing embedder of ``dim`` values, salted by model name."""

    def embed(model: str, texts: Sequence[str]) -> list[list[float]]:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        salt = model.encode("utf-8") + b"\x00"
        for i, text in enumerate(texts):
            for tok in _TOKEN.findall(text.lower()):
                h = zlib.crc32(salt + tok.encode("utf-8"))
                out[i, h % dim] += 1.0 if (h >> 31) & 1 else -1.0
            n = float(np.linalg.norm(out[i]))
            if n > 0:
                out[i] /= n
        return out.tolist()

    return embed
