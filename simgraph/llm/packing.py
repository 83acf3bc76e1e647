"""Pack documents into training sequences of one length, most of them whole.

The lengths of all documents form a histogram of a few dozen steps.  Recipes, combinations
of up to four lengths that fill a sequence, are laid against it: non-negative least squares
tells how often to repeat each.  Rounded down, the recipes say where the first documents of
each length go.  What is left is packed greedily: those documents are cut to fill the gaps
that rounding lengths to steps has left, and then sequences of their own.  The last few tokens
make sequences of powers of two, so nothing is padded.

The driver sees the histogram only.  Documents find their places by running sums in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simgraph.llm.words import slices
from simgraph.sources.tables import cut_lineage, latest_table, write_table

LENGTH = 4096
STEPS = 64
"""Steps of the histogram; a document counts with its length rounded up to a step."""
DEPTH = 4
"""Most documents in one recipe."""


def encode_with_end(docs: DataFrame, tokenizer: Broadcast, end: int) -> DataFrame:
    """Token ids of every text with an end id behind: ``row, id, token_ids``.

    ``docs`` has ``id`` and ``text``; null counts as empty.  ``tokenizer`` has ``encode``,
    from text to little-endian unsigned 32-bit integers.
    """
    stop = end.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids = [tokenizer.value.encode(t) + stop for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["row"], part["id"], pa.array(ids, pa.binary())], ["row", "id", "token_ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    return rows.mapInArrow(run, f"row long, id {docs.schema['id'].dataType.simpleString()}, token_ids binary")


def recipes(steps: int = STEPS, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """All ways to fill a sequence of ``steps`` steps with up to ``depth`` lengths, longest first."""

    def fill(left: int, most: int, depth: int) -> Iterator[tuple[int, ...]]:
        if not left:
            yield ()
        elif depth:
            for first in range(min(left, most), (left - 1) // depth, -1):
                yield from ((first, *rest) for rest in fill(left - first, first, depth - 1))

    return list(fill(steps, steps, depth))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` nearest to ``b``, by an active set that grows one column at a time."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    least = 1e-9 * max(float(np.abs(b).max(initial=0.0)), 1.0)
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=-np.inf) <= least:
            break
        used[gain.argmax()] = True
        while True:
            goal = np.zeros_like(x)
            goal[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            falling = used & (goal <= 0)
            if not falling.any():
                break
            x += np.min(x[falling] / np.maximum(x[falling] - goal[falling], least * 1e-9)) * (goal - x)
            used &= (x > least) & ~(falling & (x <= least))
            x[~used] = 0
        x = goal
    return x


@dataclass
class Plan:
    """Where the first documents of every length step go."""

    sequences: int = 0
    places: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    """Step, first and last rank within it, the sequence of the first, and the place in these sequences."""


def plan(counts: dict[int, int], tokens: int, length: int = LENGTH, steps: int = STEPS, depth: int = DEPTH) -> Plan:
    """Solve how often each recipe is used, round down, and hand out the documents of each step in turn.

    ``counts`` has the number of documents by step.  Recipes take no more sequences than
    ``tokens`` can fill to the last place, so that what is left always closes their gaps.
    """
    ways = recipes(steps, depth)
    amounts = np.zeros((steps + 1, len(ways)))
    for i, way in enumerate(ways):
        np.add.at(amounts[:, i], list(way), 1)
    wanted = np.array([counts.get(s, 0) for s in range(steps + 1)], dtype=float)
    solved = non_negative_least_squares(amounts, wanted)
    solved *= min(1.0, tokens // length / max(solved.sum(), 1.0))
    out, taken = Plan(), dict.fromkeys(range(steps + 1), 0)
    for i in np.argsort(-solved, kind="stable"):
        way = ways[i]
        times = min([int(solved[i]), *((counts.get(s, 0) - taken[s]) // way.count(s) for s in set(way))])
        if times > 0:
            for place, s in enumerate(way):
                out.places.append((s, taken[s], taken[s] + times - 1, out.sequences, place))
                taken[s] += times
            out.sequences += times
    return out


def with_running_sum(rows: DataFrame, block: Column, order: str, value: str, *by: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that ``order`` puts before this one.

    ``block`` cuts that order into ranges, which are summed apart; only their totals, one
    row for each range, are ever brought together.  ``by`` starts a sum for each key.
    """
    rows = rows.withColumn("_block", block)
    total = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*by, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(*by, "_block").agg(F.sum(value).alias("_sum")).withColumn("_earlier", F.coalesce(F.sum("_sum").over(total), F.lit(0))).drop("_sum")
    summed = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(earlier, [*by, "_block"]).withColumn("before", F.col("_earlier") + F.col("_within")).drop("_block", "_earlier", "_within")


def _overlaps(pieces: DataFrame, holes: DataFrame, cell: int) -> DataFrame:
    """Lay pieces (``row, start, length, before``) into holes (``sequence_id, offset, size, hole``) along one line."""
    def cells(first: str, size: str) -> Column:
        return F.explode(F.sequence(F.expr(f"{first} div {cell}"), F.expr(f"({first} + {size} - 1) div {cell}")))

    low, high = F.greatest("before", "hole"), F.least(F.col("before") + F.col("length"), F.col("hole") + F.col("size"))
    met = pieces.withColumn("cell", cells("before", "length")).join(holes.withColumn("cell", cells("hole", "size")), "cell")
    met = met.withColumn("low", low).withColumn("high", high).where(f"low < high and low div {cell} = cell")
    return met.select("row", (F.col("start") + F.col("low") - F.col("before")).alias("start"), (F.col("high") - F.col("low")).alias("length"), "sequence_id", (F.col("offset") + F.col("low") - F.col("hole")).alias("offset"))


def place(rows: DataFrame, length: int = LENGTH, steps: int = STEPS, depth: int = DEPTH) -> DataFrame:
    """Cut documents of ``tokens`` tokens and give every piece its place: ``row, start, length, sequence_id, offset``.

    ``rows`` has ``row`` and ``tokens``, at least 1.  A document fills as many sequences of
    its own as it can; the rest of it is packed with others.
    """
    spark, step, block = rows.sparkSession, length // steps, F.expr("row div 8589934592")
    rows = rows.select("row", (F.col("tokens") - F.col("tokens") % length).alias("start"), (F.col("tokens") % length).alias("length"))
    rests = rows.where("length > 0").withColumn("step", F.expr(f"cast((length + {step - 1}) div {step} as int)")).withColumn("one", F.lit(1))
    found = rests.groupBy("step").agg(F.count("*").alias("n"), F.sum("length").alias("tokens")).collect()
    tokens = sum(r["tokens"] for r in found)
    chosen = plan({r["step"]: r["n"] for r in found}, tokens, length, steps, depth)

    places = spark.createDataFrame(chosen.places, "step int, first long, last long, sequence long, place int")
    ranked = with_running_sum(rests, block, "row", "one", "step")
    placed = ranked.join(F.broadcast(places), (ranked["step"] == places["step"]) & F.col("before").between(F.col("first"), F.col("last")), "left")
    placed = cut_lineage(placed.select("row", "start", "length", (F.col("sequence") + F.col("before") - F.col("first")).alias("sequence_id"), "place"))

    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.where("sequence_id is not null").withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    gaps = whole.groupBy("sequence_id").agg(F.sum("length").alias("offset")).withColumn("size", length - F.col("offset")).where("size > 0")
    gaps = with_running_sum(gaps, F.expr("sequence_id div 1048576"), "sequence_id", "size").withColumnRenamed("before", "hole")

    loose = with_running_sum(placed.where("sequence_id is null").select("row", "start", "length"), block, "row", "length")
    left, closed = tokens - chosen.sequences * length, (loose.agg(F.sum("length")).first()[0] or 0) - (tokens - chosen.sequences * length)
    more = spark.range(left // length).select((F.col("id") + chosen.sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(length).cast("long").alias("size"), (F.col("id") * length + closed).alias("hole"))
    used, ends = chosen.sequences + left // length, []
    for bit in reversed(range((left % length).bit_length())):
        if left % length >> bit & 1:
            ends.append((used + len(ends), 0, 1 << bit, closed + left - left % (2 << bit)))
    last = spark.createDataFrame(ends, "sequence_id long, offset long, size long, hole long")
    cut = _overlaps(loose, gaps.select("sequence_id", "offset", "size", "hole").union(more).union(last), length)

    long = with_running_sum(rows.where("start > 0").withColumn("full", F.expr(f"start div {length}")), block, "row", "full")
    alone = long.select("row", "before", F.explode(F.expr("sequence(0L, full - 1)")).alias("i")).select(
        "row", (F.col("i") * length).alias("start"), F.lit(length).cast("long").alias("length"), (F.col("before") + F.col("i") + used + len(ends)).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return whole.select(alone.columns).union(cut).union(alone)


def pack(docs: DataFrame, tokenizer: Broadcast, end: int, folder: str, length: int = LENGTH) -> DataFrame:
    """Encode all documents and pack them: ``id, start, length, token_ids, tokens, sequence_id, offset``.

    One row for each piece of a document: ``start`` is its place there, ``offset`` that in
    its sequence, and ``tokens`` counts the whole document, end id included.  A document
    without text is its end id.  Ids may be null or repeat.  The encoded documents are kept in ``folder``.
    """
    write_table(encode_with_end(docs, tokenizer, end), folder, "encoded")
    encoded = latest_table(docs.sparkSession, folder, "encoded").withColumn("tokens", F.expr("cast(length(token_ids) div 4 as long)"))
    pieces = cut_lineage(place(encoded.select("row", "tokens"), length))
    ids = F.expr("substring(token_ids, cast(start * 4 + 1 as int), cast(length * 4 as int))")
    return encoded.join(pieces, "row").select("id", "start", "length", ids.alias("token_ids"), "tokens", "sequence_id", "offset")
