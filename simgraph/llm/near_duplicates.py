"""Near-duplicate documents: minhash signatures, a Hamming join over them, exact confirmation.

1. Every document becomes a set of word shingles, hashed to 64 bits.  Documents with
   equal sets are one class from here on, so thousands of copies cost as much as one.
2. A class gets a signature of ``CHUNKS * CHUNK`` minhash values cut to 16 bits.  Two
   sets of similarity J agree at each place with probability J.
3. Multi-index join: the signature is split into chunks.  When two signatures differ at
   no more than ``2 * CHUNKS - 1`` places, some chunk has at most one difference
   (pigeonhole).  So each chunk is indexed once for each place that may differ, and every
   such pair meets under a key.
4. Only links between classes that are not connected yet matter for the groups.  Each
   class is first compared with the best-connected class that it shares most keys with.
   Connected classes then drop out, and what still meets across two groups is compared
   within the keys: each pair under its first common key only, large keys in blocks.
   Every link is confirmed on the full shingle sets, and only links leave a task.

For a similarity of exactly 0.8, a pair lies outside the guaranteed distance with a
probability of about 1e-4, and meets under no key at all with one of about 1e-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.llm.words import mix, slices, word_hashes
from simgraph.operators.components import connected_components
from simgraph.sources.tables import cut_lineage

CHUNKS = 14
CHUNK = 5
FARTHEST = 30
"""Signature distance beyond which a pair is not confirmed; 4.8 standard deviations above the mean at 0.8."""
BLOCK = 4096
"""Classes of one key that are compared with each other in one go.

Larger keys are split, and each class is copied once for every block that it must meet.
"""

_RNG = np.random.Generator(np.random.PCG64(7))
_FACTORS = _RNG.integers(0, 2**63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RNG.integers(0, 2**64, CHUNKS * CHUNK, dtype=np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``width`` words, hashed and sorted.

    A text with fewer words has one shingle, the whole sequence; without words it has none.
    """
    words, bounds = word_hashes(texts)
    rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for i in range(width):
        rolled = mix(rolled + words[i : i + len(rolled)])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for w in words[a:b]:
                whole = mix(whole + w)
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minhash signature of a non-empty set, 16 bits for each place."""
    least = np.full(len(_FACTORS), 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[None, i : i + 4096] * _FACTORS[:, None] + _ADD[:, None]).min(axis=1), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """All keys of each signature, one for every place: its chunk without that place.

    The lowest 7 bits of a key tell the place.
    """
    keys = []
    for place in range(CHUNKS * CHUNK):
        start = place - place % CHUNK
        key = np.full(len(signatures), place, dtype=np.uint64)
        for other in range(start, start + CHUNK):
            if other != place:
                key = mix(key * np.uint64(31) + signatures[:, other])
        keys.append(key & ~np.uint64(127) | np.uint64(place))
    return np.stack(keys, axis=1)


def first_common_key(differ: np.ndarray) -> np.ndarray:
    """The place of the first key that two signatures share, from where they differ (one row for each pair)."""
    chunks = differ.reshape(len(differ), CHUNKS, CHUNK)
    chunk = (chunks.sum(axis=2) <= 1).argmax(axis=1)
    return chunk * CHUNK + chunks[np.arange(len(chunks)), chunk].argmax(axis=1)


def _fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """id, text_hash, n_shingles, the set's identity (two hashes) and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for s in shingle_sets(part["text"], width):
                sums = (int(s.sum()) if len(s) else 0, int(mix(s ^ np.uint64(0x5BD1E995)).sum()) if len(s) else 0)
                rows.append((len(s), *np.array(sums, dtype=np.uint64).view(np.int64).tolist(), signature(s).tobytes() if len(s) else None))
            n, a, b, sig = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([part["id"], part["text_hash"], pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sig, pa.binary())], ["id", "text_hash", "n_shingles", "set_a", "set_b", "signature"])

    return docs.mapInArrow(run, "id long, text_hash long, n_shingles long, set_a long, set_b long, signature binary")


def _keys(classes: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 5000):
                part = batch.slice(i, 5000)
                keys = chunk_keys(np.frombuffer(b"".join(part["signature"].to_pylist()), dtype=np.uint16).reshape(part.num_rows, -1))
                ids = np.repeat(part["id"].to_numpy(zero_copy_only=False), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "id"])

    return classes.select("id", "signature").mapInArrow(run, "key long, id long")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs ``a, b`` whose full sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    with_both = with_a.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    return with_both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _sets(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """The full shingle set of each class, from its first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part["id"], pa.array([s.tobytes() for s in shingle_sets(part["text"], width)], pa.binary())], ["id", "shingles"])

    first = classes.select(F.col("id").alias("class"), "first.id", "first.text_hash")
    # Repeated rows go by the keys of the join, so that texts are shuffled once.
    texts = docs.dropDuplicates(["id", "text_hash"]).join(first, ["id", "text_hash"]).select(F.col("class").alias("id"), "text")
    return texts.mapInArrow(run, "id long, shingles binary")


def _by_cell(rows: DataFrame, check: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Bring the rows of each cell together and hand whole cells to ``check``, with where each begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            cell = np.stack([held[c].to_numpy() for c in ("key", "row", "col")])
            cuts = np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1
            if len(cuts):
                yield from check(held.slice(0, cuts[-1]), np.concatenate([[0], cuts]))
                held = held.slice(cuts[-1])
        if held is not None and held.num_rows:
            yield from check(held, np.array([0, held.num_rows]))

    return rows.repartition("key", "row", "col").sortWithinPartitions("key", "row", "col").mapInArrow(run, schema)


def _near(table: pa.Table, cuts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each row the later ones of its cell that it must be compared with.

    These are in another group, have a near signature, and share no earlier key.
    """
    sig = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint16).reshape(table.num_rows, -1)
    key, component, own, row, col = (table[c].to_numpy() for c in ("key", "component", "own", "row", "col"))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        for i in range(a, b):
            others = np.arange(i + 1, b) if row[i] == col[i] else a + np.flatnonzero(own[a:b] == col[i]) if own[i] == row[i] else np.zeros(0, np.int64)
            others = others[component[others] != component[i]]
            differ = sig[others] != sig[i]
            near = differ.sum(axis=1) <= FARTHEST
            others, differ = others[near], differ[near]
            if len(others) and len(others := others[first_common_key(differ) == key[i] & 127]):
                yield i, others


def _across(members: DataFrame, groups: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes that share a key and lie in different groups."""
    grouped = members.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n")).where("lo <> hi")
    cells = (
        grouped.join(mixed.select("key", F.expr(f"cast(ceil(n / {BLOCK}) as int)").alias("blocks")), "key")
        .withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("key", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"), "own", "id", "component")
        .join(classes.select("id", "signature"), "id")
    )
    columns = ["id", "key", "row", "col", "own", "component", "signature"]

    def involved(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(table.num_rows, dtype=bool)
        for i, others in _near(table, cuts):
            wanted[i] = wanted[others] = True
        yield from table.select(columns).filter(pa.array(wanted)).to_batches()

    def confirmed(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        full = [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in table["shingles"]]
        size, ids = np.array([len(v) for v in full]), table["id"].to_numpy()
        links = []
        for i, others in _near(table, cuts):
            values = np.concatenate([full[j] for j in others])
            found = full[i][np.minimum(np.searchsorted(full[i], values), size[i] - 1)] == values
            shared = np.add.reduceat(found, np.concatenate([[0], np.cumsum(size[others])[:-1]]), dtype=np.int64)
            links += [(ids[i], ids[j]) for j in others[100 * shared >= percent * (size[i] + size[others] - shared)]]
        yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    rows = _by_cell(cells.select(columns), involved, "id long, key long, row int, col int, own int, component long, signature binary")
    return _by_cell(rows.join(sets, "id"), confirmed, "a long, b long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles share ``percent`` of their union.

    Words are runs without ASCII white space, with A-Z lower-cased.  Returns one row for
    each row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, the document itself included) and ``kept`` (it is that smallest
    one), and ``text_hash``, the xxhash64 of the text.  Documents without words are linked with
    nothing.  A row without an id is in no group and kept.  Rows that repeat an id are each
    returned and judged by their own text; if several texts of the smallest id are in one
    group, that with the smallest hash is kept.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    prints = cut_lineage(_fingerprints(docs, width))
    identity = ["set_a", "set_b", "n_shingles"]
    classes = prints.where("n_shingles > 0 and id is not null").groupBy(*identity).agg(F.min(F.struct("id", "text_hash")).alias("first"), F.min("signature").alias("signature"))
    classes = cut_lineage(classes.withColumn("id", F.monotonically_increasing_id()))

    keys = _keys(classes)
    members = cut_lineage(keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))
    sets = cut_lineage(_sets(docs, classes.join(members.select("id").distinct(), "id", "left_semi"), width))

    degree = members.groupBy("id").agg(F.sum("n").alias("degree"))
    hubs = members.join(degree, "id").groupBy("key").agg(F.max(F.struct("degree", -F.col("id"))).alias("hub")).select("key", (-F.col("hub.col2")).alias("hub"))
    nearest = members.join(hubs, "key").where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("n")).groupBy("id").agg(F.max_by("hub", F.struct("n", -F.col("hub"))).alias("hub"))
    links = cut_lineage(_confirm(nearest.select(F.col("hub").alias("a"), F.col("id").alias("b")), sets, percent))
    rest = _across(members.select("key", "id"), connected_components(links), classes, sets, percent)
    groups = connected_components(links.union(rest))

    of_class = classes.join(groups, "id", "left").select(*identity, "first", F.coalesce("component", "id").alias("component"))
    leaders = of_class.groupBy("component").agg(F.min("first").alias("leader"))
    return prints.join(of_class.join(leaders, "component").select(*identity, "leader"), identity, "left").select(
        F.col("id").alias(id),
        "n_shingles",
        F.coalesce("leader.id", "id").alias("component_id"),
        F.coalesce((F.col("id") == F.col("leader.id")) & (F.col("text_hash") == F.col("leader.text_hash")), F.lit(True)).alias("kept"),
        "text_hash",
    )
