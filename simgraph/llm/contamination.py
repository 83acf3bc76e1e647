"""Benchmark contamination: a suffix automaton of the test items, run over training text.

All items form one generalised suffix automaton over word numbers.  Running a document
through it gives, at every word, the length of the longest item passage that ends there.
Once that length reaches the window, the last words are an occurrence of item text.
Only runs of words that occur in some item can match, so all else is skipped in bulk.

The automaton is shipped to every task, so its size is bounded: items are taken in
blocks of about ``BLOCK_WORDS`` words, and every document is held against every block.
Tasks build the automata and store them in the shared folder; from there the driver passes
them on packed, one at a time, and drops each once all documents were held against it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.llm.words import LETTERS_AND_DIGITS, slices, word_hashes, word_spans
from simgraph.sources.tables import cut_lineage

WINDOW = 13
BLOCK_WORDS = 200_000
"""Item words in one automaton, which takes about 1 kB for each of them."""


@dataclass
class ItemAutomaton:
    """Generalised suffix automaton of the items' word sequences, with the items of each window."""

    window: int
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: dict[tuple[int, int], set[str]] = field(default_factory=dict)
    short: tuple[int, ...] = ()

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, word: int) -> int:
        """The state reached from ``p`` by ``word``, made to stand for that passage and its endings only."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, p = self._state(self.length[last] + 1, {}, 0), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, word)
            last = new

    def mark(self, item: str | None, words: list[int]) -> None:
        """Note the windows of an item; call after all items were added."""
        size = min(self.window, len(words))
        for end, state, length in self.run(words):
            if end + 1 >= size and length >= size:
                names = self.items.setdefault((self.passage(state, size), size), set())
                if item is not None:
                    names.add(item)
        self.short = tuple(sorted({n for _, n in self.items}))

    def passage(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` words of what has been matched."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def run(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its index, the state, and the length of the longest item passage ending there."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield i, state, length

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Occurrences of item windows: first word, end, and the items that hold the window."""
        for i, state, length in self.run(words):
            for size in self.short:
                if size > length:
                    break
                if (found := self.items.get((self.passage(state, size), size))) is not None:
                    yield i + 1 - size, i + 1, found


def build(items: list[tuple[str, np.ndarray]], window: int) -> tuple[np.ndarray, ItemAutomaton]:
    """The sorted hashes of all item words, and the automaton over their positions in that list."""
    known = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, dtype=np.uint64)
    numbered = [(item, np.searchsorted(known, w).tolist()) for item, w in items if len(w)]
    automaton = ItemAutomaton(window)
    for _, words in numbered:
        automaton.add(words)
    for item, words in numbered:
        automaton.mark(item, words)
    return known, automaton


class _Packed:
    """A pickled value that is only unpacked by the tasks it is shipped to."""

    def __init__(self, data: bytes):
        self.data = data

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of items, and their number."""
    for part in slices(batches):
        words, bounds = word_hashes(part["text"], LETTERS_AND_DIGITS)
        packed = pa.array([words[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays([part["item_id"], packed, pa.array(np.diff(bounds), pa.int64())], ["item_id", "words", "n"])


def _automaton(items: pa.Table) -> pa.Table:
    """Build and pack the automaton of one block."""
    block = [(i, np.frombuffer(w, np.uint64)) for i, w in zip(items["item_id"].to_pylist(), items["words"].to_pylist(), strict=True)]
    return pa.table({"automaton": pa.array([pickle.dumps(build(block, items["window"][0].as_py()), pickle.HIGHEST_PROTOCOL)], pa.binary())})


def _automata(items: DataFrame, window: int, most_words: int) -> DataFrame:
    """One packed automaton for each block of items, by the running count of their words."""
    hashed = cut_lineage(items.mapInArrow(_hashed, "item_id string, words binary, n long").where("n > 0"))
    sizes = dict(hashed.groupBy(F.spark_partition_id()).agg(F.sum("n")).collect())
    before, total = {}, 0
    for partition, n in sorted(sizes.items()):
        before[partition], total = total, total + n

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = before.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            n = batch["n"].to_numpy()
            first = done + np.cumsum(n) - n
            done += int(n.sum())
            yield pa.RecordBatch.from_arrays([batch["item_id"], batch["words"], pa.array(first // most_words, pa.int64())], ["item_id", "words", "block"])

    blocks = hashed.mapInArrow(numbered, "item_id string, words binary, block long").withColumn("window", F.lit(window))
    return cut_lineage(blocks.repartition(total // most_words + 1, "block").groupBy("block").applyInArrow(_automaton, "automaton binary"))


def _spans(found: np.ndarray) -> list[list[int]]:
    """Runs of true values as [first, end]."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
    return edges.reshape(-1, 2).tolist()


def _merge(spans: str) -> F.Column:
    """Join overlapping and touching stretches of a sorted list."""
    return F.expr(f"""
        aggregate(array_sort({spans}), cast(array() as array<array<bigint>>), (done, s) ->
            if(size(done) > 0 and element_at(done, -1)[1] >= s[0],
               concat(slice(done, 1, size(done) - 1), array(array(element_at(done, -1)[0], greatest(element_at(done, -1)[1], s[1]), element_at(done, -1)[2], greatest(element_at(done, -1)[3], s[3])))),
               concat(done, array(s))))""")


def item_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where each document repeats benchmark items: ``id, n_words, spans, items``.

    ``docs`` has ``id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Words are
    runs of letters, digits and non-ASCII characters with A-Z lower-cased.  A document
    word is matched when it lies in an occurrence of ``window`` consecutive words of an
    item; an item with fewer words is one window.  ``spans`` lists the matched stretches
    as [first word, end, first byte, end byte], ``items`` the ids of the items found.
    Null and empty texts have no words.  Items without an id match but are not listed.
    Each row of ``docs`` gives one row.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    automata = _automata(items, window, block_words)
    context, n_blocks = docs.sparkSession.sparkContext, automata.count()
    if n_blocks < 2:
        return _against(docs, context.broadcast(_Packed(automata.first().automaton) if n_blocks else build([], window)))
    numbered = cut_lineage(docs.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text"))
    found = []
    for row in automata.toLocalIterator():
        shipped = context.broadcast(_Packed(row.automaton))
        matches = _against(numbered, shipped)
        found.append(cut_lineage(matches.where(F.size("spans") > 0) if found else matches))  # the first block keeps every document
        shipped.destroy()
    parts = reduce(DataFrame.union, found)
    merged = parts.groupBy("id").agg(F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return merged.select("id.id", "n_words", _merge("spans").alias("spans"), "items")


def _against(docs: DataFrame, shipped: Broadcast) -> DataFrame:
    """Matches of the documents with the items of one block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, automaton = shipped.value
        for part in slices(batches):
            hashes, bounds = word_hashes(part["text"], LETTERS_AND_DIGITS)
            hit = np.zeros(len(hashes), dtype=bool)
            names: list[set[str]] = [set() for _ in range(part.num_rows)]
            for row, first, words in _known_runs(hashes, bounds, known, automaton.short):
                for x, y, found in automaton.matches(words):
                    hit[first + x : first + y] = True
                    names[row] |= found
            spans: list[list[list[int]]] = [[] for _ in names]
            for row in np.unique(np.searchsorted(bounds, np.flatnonzero(hit), side="right") - 1).tolist():
                _, starts, ends, _ = word_spans(part["text"].slice(row, 1), LETTERS_AND_DIGITS)
                spans[row] = [[a, b, int(starts[a]), int(ends[b - 1])] for a, b in _runs(hit[bounds[row] : bounds[row + 1]])]
            columns = [part["id"], pa.array(np.diff(bounds), pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array([sorted(n) for n in names], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "spans", "items"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, spans array<array<long>>, items array<string>")


def _runs(found: np.ndarray) -> list[list[int]]:
    """Stretches of true values as [first, end]."""
    return np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))).reshape(-1, 2).tolist()


def _known_runs(hashes: np.ndarray, bounds: np.ndarray, known: np.ndarray, sizes: tuple[int, ...]) -> Iterator[tuple[int, int, list[int]]]:
    """Runs of words that all occur in items and are long enough for a match: row, first word, word numbers."""
    if not sizes:
        return
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    inside = np.concatenate([[False], known[at] == hashes, [False]])
    edge = np.zeros(len(hashes) + 1, dtype=bool)
    edge[bounds] = True
    first = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    enough = end - first >= sizes[0]
    rows = np.searchsorted(bounds, first[enough], side="right") - 1
    for row, a, b in zip(rows.tolist(), first[enough].tolist(), end[enough].tolist(), strict=True):
        yield row, a, at[a:b].tolist()


def without_matches(text: F.Column, spans: F.Column) -> F.Column:
    """The text with the matched stretches taken out, each leaving what stood around it."""
    raw, size = F.encode(text, "UTF-8"), F.size(spans)
    gaps = F.transform(
        F.sequence(F.lit(0), size),
        lambda i: F.decode(raw.substr((F.when(i == 0, 0).otherwise(F.get(spans, i - 1)[3]) + 1).cast("int"), (F.when(i == size, F.length(raw)).otherwise(F.get(spans, i)[2]) - F.when(i == 0, 0).otherwise(F.get(spans, i - 1)[3])).cast("int")), "UTF-8"),
    )
    return F.array_join(gaps, "")


def judged(matches: DataFrame, percent: int = 5) -> DataFrame:
    """Add ``n_hit`` (matched words) and ``contaminated``: some are matched, and they make up ``percent`` of all words."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return matches.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
