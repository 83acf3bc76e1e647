"""Token counts under a unigram vocabulary, by dynamic programming shared over a trie.

A unigram tokenizer cuts a word into the pieces whose scores add up highest.  The best
cut of a prefix does not depend on what follows, so the distinct words of a stretch of
text form a trie, and the forward scores are computed once for each of its nodes, all
nodes of one depth together.  A word's count stands at the node where it ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from simgraph.llm.words import AS_WRITTEN, slices, word_hashes, word_spans

STRETCH = 8 << 20
"""Bytes of text whose distinct words share a trie; bounds its memory."""
SPACE = "▁"
"""Stands in front of every word, as pieces have it."""


def zipf_scores(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece file with log-probabilities by Zipf's law on their rank.

    Such a file ranks its pieces by frequency but keeps no probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(r) - total for r, piece in enumerate(pieces, 1)}


class UnigramVocabulary:
    """Pieces as a trie of bytes in flat arrays.

    Every single byte is a piece too, worth less than any other, so each text can be cut.
    """

    def __init__(self, scores: Mapping[str, float]):
        children: list[dict[int, int]] = [{}]
        worth = [math.nan]
        lowest = min(scores.values(), default=0.0) - 10
        for piece, score in [*((bytes([b]), lowest) for b in range(256)), *((p.encode(), s) for p, s in scores.items() if p)]:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    worth.append(math.nan)
                node = children[node][byte]
            worth[node] = score
        moves = sorted((node << 8 | byte, child) for node, c in enumerate(children) for byte, child in c.items())
        self.moves, self.targets = (np.array(column, dtype=np.int64) for column in zip(*moves, strict=True))
        self.worth = np.array(worth)

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The node below each node by a byte, or -1."""
        wanted = nodes << 8 | data
        at = np.minimum(np.searchsorted(self.moves, wanted), len(self.moves) - 1)
        return np.where(self.moves[at] == wanted, self.targets[at], -1)

    def _best(self, node: np.ndarray, piece: np.ndarray, score: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every trie node the highest score of the pieces that end there, and its token count; ties take fewer tokens."""
        ends = ~np.isnan(self.worth[piece])
        node, score, count = node[ends], score[ends] + self.worth[piece[ends]], count[ends] + 1
        order = np.lexsort((-count, score, node))
        last = order[np.concatenate([np.flatnonzero(np.diff(node[order])), [len(order) - 1]])]
        return score[last], count[last]

    def count(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each distinct word, given by where it lies in ``raw``."""
        tokens = np.zeros(len(starts), dtype=np.int64)
        # Open pieces: the trie node they have reached, their own node, and the score and count before them.
        node = piece = count = np.zeros(1, dtype=np.int64)
        score = np.zeros(1)
        for byte in SPACE.encode():
            score, count, node, piece = self._advance(np.zeros(1, np.int64), np.array([byte]), node, piece, score, count)[:4]
        words, at, depth = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64), 0
        while len(words):
            keys, at = np.unique(at << 8 | raw[starts[words] + depth], return_inverse=True)
            score, count, node, piece, found = self._advance(keys >> 8, keys & 255, node, piece, score, count)
            depth += 1
            done = ends[words] - starts[words] == depth
            tokens[words[done]] = found[at[done]]
            words, at = words[~done], at[~done]
        return tokens

    def _advance(self, parent: np.ndarray, data: np.ndarray, node: np.ndarray, piece: np.ndarray, score: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extend the open pieces of the parents by one byte for each new node, and open a piece at every new node."""
        first, end = np.searchsorted(node, parent), np.searchsorted(node, parent, side="right")
        sizes = end - first
        new = np.repeat(np.arange(len(parent)), sizes)
        source = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
        below = self.step(piece[source], data[new])
        keep = below >= 0
        new, below, source = new[keep], below[keep], source[keep]
        best, found = self._best(new, below, score[source], count[source])
        fresh = np.arange(len(parent))
        node = np.concatenate([new, fresh])
        order = np.argsort(node, kind="stable")
        return (
            np.concatenate([score[source], best])[order],
            np.concatenate([count[source], found])[order],
            node[order],
            np.concatenate([below, np.zeros(len(parent), dtype=np.int64)])[order],
            found,
        )


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """``id, n_words, n_tokens`` of every row; null, empty and blank texts have none of either.

    Words are runs without ASCII white space.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most_bytes=STRETCH):
            hashes, bounds = word_hashes(part["text"], AS_WRITTEN)
            _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
            raw, starts, ends, _ = word_spans(part["text"], AS_WRITTEN)
            total = np.concatenate([[0], np.cumsum(shipped.value.count(raw, starts[first], ends[first])[word])])
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(bounds), pa.int64()), pa.array(np.diff(total[bounds]), pa.int64())], ["id", "n_words", "n_tokens"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_tokens long")
