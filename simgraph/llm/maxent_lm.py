"""Language-model scores from a hashed maximum-entropy model over nested word classes.

Words are the leaves of a binary tree of classes.  Words with alike endings share its upper
levels and part further down; frequent words are soon nearly alone in a leaf.  The
probability of a word is the product of the choices on the way to its leaf, times its
share of the leaf:

* Every choice is a softmax over two classes.  Its features are the word before, the word
  two places back (a skip), both together, and the endings of both.  Each feature, joined
  with the place in the tree, is hashed to one of ``WEIGHTS`` weights.  Without features a
  choice follows the counts of the training words.
* The share comes from the word's training count plus one.  An unseen word takes what its
  leaf leaves for unseen words.

Training passes once over the corpus, in ``ROUNDS`` updates that each read another part of
the texts.  Tasks add up gradients by weight, and Spark sums them by block of weights.
Word counts grow with the corpus and are joined to the texts by word; only the counts of
the ``HEAD`` most frequent words are shipped to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.llm.words import mix, slices, text_bytes, word_hashes, word_spans
from simgraph.sources.tables import cut_lineage

STRETCH = 8 << 20
"""Bytes of text whose words are counted or scored together."""
ENDINGS = 4096
LEVELS = 12
"""Choices above each leaf; there are ``2 ** LEVELS`` leaves."""
ROW_LEVELS = 4
"""Choices in a row whose weights of one feature lie side by side."""
ENDING_LEVELS = 5
"""Upper levels on which the ending of a word decides."""
HEAD = 1 << 20
WEIGHT_BITS = 21
WEIGHTS = 1 << WEIGHT_BITS
BLOCK = 1 << 14
"""Weights whose gradients travel together."""
ROUNDS = 3
"""Gradient updates."""
CALM = 4.0
"""Evidence that a weight needs before it moves far."""
MOST_ODDS = np.float32(50)
"""Log-odds of a choice at most; the product of all choices then stays within a double."""
TOKENS = 16_000
"""Tokens that are walked down the tree at once."""

END = np.uint64(0xE0D)


def ending_keys(texts: pa.Array) -> np.ndarray:
    """A key below ``ENDINGS`` for every word: its last three bytes in lower case, and its length up to four."""
    _, starts, ends, _ = word_spans(texts)
    raw = text_bytes(texts)[0]
    size = ends - starts
    key = np.minimum(size, 4).astype(np.uint64)
    for i in (1, 2, 3):
        byte = np.where(size >= i, raw[np.maximum(ends - i, 0)], 0).astype(np.uint64)
        byte += np.where((byte >= 65) & (byte <= 90), np.uint64(32), np.uint64(0))
        key = key << np.uint64(8) | byte
    return (mix(key) % np.uint64(ENDINGS)).astype(np.int64)


def _sequence(values: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """All texts one after the other, each followed by ``end``."""
    out = np.full(len(values) + len(bounds) - 1, end, dtype=values.dtype)
    out[np.arange(len(values)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))] = values
    return out


def leaves(words: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The leaf of each word: ``2 ** LEVELS`` and up, so that halving leads to the root, 1."""
    upper = mix(endings.astype(np.uint64) + np.uint64(1)) >> np.uint64(64 - ENDING_LEVELS)
    lower = mix(words + np.uint64(1)) >> np.uint64(64 - LEVELS + ENDING_LEVELS)
    return (np.uint64(1 << LEVELS) | upper << np.uint64(LEVELS - ENDING_LEVELS) | lower).astype(np.int64)


@dataclass(frozen=True)
class Tokens:
    """The words of some texts, each text followed by its end, with their leaves and features."""

    words: np.ndarray
    leaf: np.ndarray
    starts: np.ndarray
    """Each text's first token, and one more entry for the end."""
    features: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words, bounds = word_hashes(texts)
        words, endings = _sequence(words, bounds, END), _sequence(ending_keys(texts), bounds, ENDINGS)
        starts = bounds + np.arange(len(bounds))
        place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
        # Before a text stands its end.
        one, two = (np.where(place >= back, np.roll(words, back), END) for back in (1, 2))
        near, far = (np.where(place >= back, np.roll(endings, back), ENDINGS).astype(np.uint64) for back in (1, 2))
        features = [mix(one), mix(two + np.uint64(1)), mix(mix(one) + two), mix(near << np.uint64(32) | far)]
        return cls(words, leaves(words, endings), starts, features)


def choices(leaf: np.ndarray, features: list[np.ndarray], base: np.ndarray, weights: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Every choice on the way to the leaves, from the root down.

    Yields the places of the weights that take part, whether the way goes right (1 or 0),
    and the log-odds that the model gives to the right.
    """
    for level in range(LEVELS, 0, -1):
        node = leaf >> level
        below = (LEVELS - level) % ROW_LEVELS
        if not below:
            salt = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            hashed = (((f ^ salt) * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(64 - WEIGHT_BITS + ROW_LEVELS) for f in features)
            rows = [h.astype(np.int64) << ROW_LEVELS for h in hashed]
        within = node & ((1 << below) - 1) | 1 << below
        places = [row + within for row in rows]
        odds = base[node]
        for at in places:
            odds = odds + weights.take(at)
        yield places, ((leaf >> (level - 1)) & 1).astype(np.float32), np.clip(odds, -MOST_ODDS, MOST_ODDS)


def log_probabilities(leaf: np.ndarray, features: list[np.ndarray], base: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each leaf after its context."""
    out = np.ones(len(leaf))
    for first in range(0, len(leaf), TOKENS):
        part = slice(first, first + TOKENS)
        for _, right, odds in choices(leaf[part], [f[part] for f in features], base, weights):
            out[part] *= 1 + np.exp((1 - 2 * right) * odds)
    return -np.log(out)


def _tally(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if len(next(iter(rows.values()))):
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in rows.values()], list(rows))


def _word_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most_bytes=2 * STRETCH):
            words, first, n = np.unique(word_hashes(part["text"])[0], return_index=True, return_counts=True)
            yield from _tally({"word": words.view(np.int64), "leaf": leaves(words, ending_keys(part["text"])[first]), "n": n})
            end = np.array([END])
            yield from _tally({"word": end.view(np.int64), "leaf": leaves(end, np.array([ENDINGS])), "n": np.array([part.num_rows])})

    return texts.mapInArrow(run, "word long, leaf long, n long").groupBy("word").agg(F.min("leaf").alias("leaf"), F.sum("n").alias("n"))


def _gradients(texts: DataFrame, base: np.ndarray, weights: np.ndarray, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the log-likelihood for every weight, summed up in so many ``tables`` first."""
    shipped = texts.sparkSession.sparkContext.broadcast((base, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, weights = shipped.value
        total = np.zeros(WEIGHTS, dtype=np.complex128)
        for batch in slices(batches, most_bytes=STRETCH):
            tokens, sums = Tokens.of(batch["text"]), np.zeros(WEIGHTS, dtype=np.complex64)
            for first in range(0, len(tokens.leaf), TOKENS):
                part = slice(first, first + TOKENS)
                for places, right, odds in choices(tokens.leaf[part], [f[part] for f in tokens.features], base, weights):
                    p = 1 / (1 + np.exp(-odds))
                    # As the parts of one complex number, both derivatives are added in one step.
                    both = np.empty(len(p), dtype=np.complex64)
                    both.real, both.imag = right - p, p * (1 - p)
                    for at in places:
                        np.add.at(sums, at, both)
            total += sums
        blocks = np.stack([total.real, total.imag]).astype(np.float32).reshape(2, -1, BLOCK)
        seen = np.flatnonzero(blocks[1].any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array([blocks[:, b].tobytes() for b in seen], pa.binary())], ["block", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(r.as_buffer(), np.float32).astype(float) for r in rows["sums"])
        return pa.table({"block": rows["block"][:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    out = np.zeros((2, WEIGHTS // BLOCK, BLOCK), dtype=np.float32)
    parts = texts.coalesce(tables).mapInArrow(run, "block long, sums binary")
    summed = parts.groupBy("block").applyInArrow(add, "block long, sums binary").toArrow()
    for block, sums in zip(summed["block"].to_pylist(), summed["sums"], strict=True):
        out[:, block] = np.frombuffer(sums.as_buffer(), np.float32).reshape(2, BLOCK)
    return out[0].reshape(-1), out[1].reshape(-1)


def train(texts: DataFrame, base: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Fit the weights in ``rounds`` updates, each on its own part of the texts.

    A weight moves by its gradient over all the curvature it has met so far, shared among
    the features of a choice, so steps shrink as evidence grows.
    """
    weights, curve = np.zeros(WEIGHTS, dtype=np.float32), np.zeros(WEIGHTS, dtype=np.float32)
    # An update reads a share of every partition, so one table of sums serves several; more than cores are of no use.
    tables = min(texts.sparkSession.sparkContext.defaultParallelism, math.ceil(texts.rdd.getNumPartitions() / rounds) or 1)
    for r in range(rounds):
        slope, bend = _gradients(texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == r), base, weights, tables)
        curve += bend
        weights = weights + slope / (4 * curve + np.float32(CALM))
    return weights


@dataclass(frozen=True)
class Model:
    """All that scoring needs besides the counts of rarer words."""

    base: np.ndarray
    """Log-odds of going right at every inner place of the tree, by word counts alone."""
    weights: np.ndarray
    leaf_cost: np.ndarray
    """Log10 of what each leaf divides its word counts by."""
    head: np.ndarray
    head_counts: np.ndarray
    counts: DataFrame
    tokens: int
    words: int


def fit(texts: DataFrame, rounds: int = ROUNDS) -> Model:
    """Learn from every row's ``text``; null counts as empty."""
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = cut_lineage(_word_counts(texts))
    tokens, words = np.zeros(2 << LEVELS), np.zeros(2 << LEVELS)
    for r in counts.groupBy("leaf").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[r.leaf], words[r.leaf] = r.n, r.words
    cost = np.log10(tokens + words + 1)
    below = tokens.copy()
    for node in range((1 << LEVELS) - 1, 0, -1):
        below[node] = below[2 * node] + below[2 * node + 1]
    base = np.log((below[1::2] + 0.5) / (below[::2] + 0.5)).astype(np.float32)
    weights = train(texts, base, rounds)
    # The lowest count at which no more than HEAD words are left.
    sizes = sorted(((r.n, r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    kept = np.searchsorted(np.cumsum([size for _, size in sizes]), HEAD, side="right")
    least = sizes[kept - 1][0] if kept else float("inf")
    head = counts.where(F.col("n") >= F.lit(least)).select("word", "n").orderBy("word").toArrow()
    return Model(base, weights, cost, head["word"].to_numpy(), head["n"].to_numpy(), counts.where(F.col("n") < F.lit(least)), int(tokens.sum()), int(words.sum()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``id, n_tokens, n_known, base_score, score`` of every row; null counts as empty.

    Tokens are the words of a text and its end, ``n_known`` those seen in training.
    ``score`` is the model's log10 probability of the text, ``base_score`` that by word
    counts alone.
    """
    context = docs.sparkSession.sparkContext
    shipped = context.broadcast((model.base, model.weights, model.leaf_cost, model.head, model.head_counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, weights, leaf_cost, head, head_counts = shipped.value
        for part in slices(batches, most_bytes=STRETCH):
            tokens = Tokens.of(part["text"])
            words, starts = tokens.words.view(np.int64), tokens.starts
            value = log_probabilities(tokens.leaf, tokens.features, base, weights) / np.log(10) - leaf_cost[tokens.leaf]
            place = np.minimum(np.searchsorted(head, words), max(len(head) - 1, 0))
            known = head[place] == words if len(head) else np.zeros(len(words), dtype=bool)
            seen = np.where(known, np.log10(head_counts[place] + 1.0), 0.0) if len(head) else np.zeros(len(words))
            rare = [np.unique(words[a:b][~known[a:b]], return_counts=True) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            sums = [np.add.reduceat(v, starts[:-1]) for v in (value, seen, known.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(np.diff(starts), pa.int64()), *map(pa.array, sums), pa.array([w for w, _ in rare], pa.list_(pa.int64())), pa.array([n for _, n in rare], pa.list_(pa.int64()))],
                ["id", "n_tokens", "fit", "seen", "known", "rare", "times"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    scored = docs.select("id", "text").mapInArrow(run, f"id {kind}, n_tokens long, fit double, seen double, known long, rare array<long>, times array<long>")
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.times")
    more = rare.join(model.counts.select("word", "n"), "word").groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_seen"), F.sum("times").alias("more_known"))
    seen = F.col("seen") + F.coalesce("more_seen", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (seen - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.words + 1)))).alias("base_score"),
        (seen + F.col("fit")).alias("score"),
    )
