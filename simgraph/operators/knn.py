"""Exact k-nearest-neighbour search by cosine distance, for a table of queries.

Score is the cosine distance ``1 - a.b/(|a||b|)`` in double precision, clamped to
[0, 2], and null when either norm is zero.  Ranks run from 1 by score ascending, nulls
last, ties by id ascending.

Plan.  Scoring is queries x candidates x dimension work, so it runs as NumPy matrix
products inside Spark tasks, and only each block's top k rows per query leave a task;
the pairs themselves are never materialised as rows.  Two strategies:

- *broadcast*: when the query block's size is below ``max_broadcast_bytes`` it is
  broadcast to a ``mapInArrow`` over the candidate scan, so candidate vectors are read
  once and never shuffled.
- *blocked*: otherwise queries and candidates are both split into hash blocks and every
  (query block, candidate block) pair meets once in a ``cogroup``; no side is ever held
  whole by one task or by the driver.

Where a table is searched for its own rows, every two blocks meet only once: one matrix
product serves both directions (:func:`nearest_others`, :func:`close_pairs`).

Either way a window over (query, score, id) merges the per-block candidates.  The
per-block selection uses single-precision matrix products with a bound on their error,
then rescores the survivors exactly (correctly rounded dot products), so results do not
depend on how rows were blocked and exact copies of a vector tie exactly.

Per-query options travel with the query rows: ``k``, a JSON ``filter`` document that a
candidate's metadata must contain, an ``exclude_id`` (the anchor of a by-id search) and
``probe`` cells for approximate search over a cell index.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from simgraph.functions.jsondoc import document_contains

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_BLOCK_ROWS = 30_000
QUERY_TILE, CANDIDATE_TILE = 2_000, 4_000
"""Queries and candidates that are scored in one matrix, about 100 MB of working memory."""
_ROWS = 128
"""Rows or pairs that are scored exactly in one step."""
_OUT = -2.0
"""Stands in a matrix of cosines where a pair has none or is not wanted."""


def _exact_norm(v: np.ndarray) -> float:
    return math.sqrt(math.fsum((v * v).tolist()))


def _exact_sums(terms: np.ndarray) -> np.ndarray:
    """The correctly rounded sum of each row, as ``math.fsum`` gives it.

    Terms are cut into two parts of few enough bits that each part adds up without any
    rounding, and a tiny rest.  Rows whose rounding the rest could turn go to ``math.fsum``.
    """
    bits = (terms.shape[1] + 2).bit_length()
    scale = np.ldexp(1.0, np.frexp(np.abs(terms).max(axis=1, initial=0.0))[1] + bits)[:, None]
    high = (terms + scale) - scale
    low = terms - high
    scale *= 2.0 ** (bits - 52)
    middle = (low + scale) - scale
    low -= middle
    a, b, rest = high.sum(axis=1), middle.sum(axis=1), low.sum(axis=1)
    total = a + b
    part = total - a
    rest += (a - (total - part)) + (b - part)
    doubt = np.abs(rest) * 2.0**-50 + np.abs(low).sum(axis=1) * terms.shape[1] * 2.0**-51
    out = total + rest
    for i in np.flatnonzero((total + (rest - doubt) != total + (rest + doubt)) | ~np.isfinite(out)):
        out[i] = math.fsum(terms[i].tolist())
    return out


def _list_matrix(arr: pa.Array, dim: int, dtype: type | None = np.float64) -> tuple[np.ndarray, np.ndarray]:
    """(matrix of rows with length ``dim``, boolean mask of those rows); without ``dtype`` numbers stay as stored."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim)), np.zeros(0, dtype=bool)
    lens = arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ok = lens == dim
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    flat = flat.astype(dtype or flat.dtype, copy=False)
    starts = np.concatenate([[0], np.cumsum(lens)[:-1]])
    if ok.all():
        return flat.reshape(n, dim), ok
    mat = np.full((n, dim), np.nan, dtype=flat.dtype)
    for i in np.nonzero(ok)[0]:
        mat[i] = flat[starts[i] : starts[i] + dim]
    return mat, ok


def _norms(mat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of each row, and whether a cosine with it exists."""
    norm = np.empty(len(mat))
    with np.errstate(all="ignore"):
        for start in range(0, len(mat), _ROWS):
            part = mat[start : start + _ROWS].astype(np.float64)
            norm[start : start + _ROWS] = np.sqrt(_exact_sums(part * part))
    return norm, np.isfinite(norm) & (norm > 0)


def _directions(mat: np.ndarray, norm: np.ndarray, scored: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        unit = (mat / norm[:, None]).astype(np.float32)
    unit[~scored] = 0
    return unit


def _slack(dim: int) -> float:
    """Twice the largest error of a cosine that comes from a product of single-precision directions."""
    return 2 * (dim + 8) * 2.0**-24


def _column(rows: pa.RecordBatch | pa.Table, name: str) -> pa.Array | pa.ChunkedArray:
    return rows.column(rows.schema.names.index(name))


class _Queries:
    """A block of queries held as NumPy arrays inside a task."""

    def __init__(self, table: pa.RecordBatch | pa.Table, id_type: str):
        def column(name: str) -> list:
            return _column(table, name).to_pylist() if name in table.schema.names else [None] * table.num_rows

        self.id_type = pa.int64() if id_type == "bigint" else pa.string()
        self.ids = column("query_id")
        vecs = _column(table, "query_vector")
        if isinstance(vecs, pa.ChunkedArray):
            vecs = vecs.combine_chunks()
        self.dim = int(vecs.value_lengths().to_numpy(zero_copy_only=False)[0]) if len(vecs) else 0
        self.mat, ok = _list_matrix(vecs, self.dim, None)
        if not ok.all():
            raise ValueError("query vectors must all have the same length")
        self.norm, self.scored = _norms(self.mat)
        self.k = np.array([k or 0 for k in column("k")], dtype=np.int64)
        self.filters = column("filter")
        self.exclude = column("exclude_id")
        self.asking = np.flatnonzero(self.k > 0)
        self.of_cell: dict[int, list[int]] | None = None
        if "probe" in table.schema.names:
            self.of_cell = {}
            for i, cells in enumerate(column("probe")):
                for cell in set(cells) if self.k[i] > 0 else ():
                    self.of_cell.setdefault(cell, []).append(i)

    def directions(self, rows: np.ndarray) -> np.ndarray:
        return _directions(self.mat[rows], self.norm[rows], self.scored[rows])


class _Candidates:
    """A tile of candidate rows with their norms."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, dim: int):
        self.ids = _column(rows, "id").to_pylist()
        self.mat, whole = _list_matrix(_column(rows, "embedding"), dim, None)
        self.norm, known = _norms(self.mat)
        self.scored = whole & known
        self._metadata = _column(rows, "metadata") if "metadata" in rows.schema.names else None
        self._matching: dict[str, np.ndarray] = {}

    @cached_property
    def places(self) -> dict[str, list[int]]:
        where: dict[str, list[int]] = {}
        for j, cid in enumerate(self.ids):
            where.setdefault(cid, []).append(j)
        return where

    @cached_property
    def documents(self) -> list[Any]:
        if self._metadata is None:
            raise ValueError("metadata filter given but candidates carry no metadata column")
        return [_parse_json(m) for m in self._metadata.to_pylist()]

    @cached_property
    def directions(self) -> np.ndarray:
        return _directions(self.mat, self.norm, self.scored)

    def cosines(self, q: _Queries, rows: np.ndarray) -> np.ndarray:
        """About the cosine of each of these queries with each candidate, :data:`_OUT` where there is none."""
        cosines = q.directions(rows) @ self.directions.T
        cosines[:, ~self.scored] = _OUT
        cosines[~q.scored[rows]] = _OUT
        return cosines

    def distances(self, q: _Queries, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The exact cosine distance of pairs of a query and a candidate that have one."""
        out = np.empty(len(rows))
        for start in range(0, len(rows), _ROWS):
            i, j = rows[start : start + _ROWS], places[start : start + _ROWS]
            dots = _exact_sums(q.mat[i].astype(np.float64) * self.mat[j])
            out[start : start + _ROWS] = 1.0 - dots / (q.norm[i] * self.norm[j])
        return np.clip(out, 0.0, 2.0, out=out)

    def refused(self, q: _Queries, i: int) -> np.ndarray | list[int]:
        """The candidates that a query may not return, by its filter and its excluded id."""
        own = self.places.get(q.exclude[i], []) if q.exclude[i] is not None else []
        if (text := q.filters[i]) is None:
            return own
        if text not in self._matching:
            wanted = json.loads(text)
            self._matching[text] = np.array([d is not None and document_contains(d, wanted) for d in self.documents], dtype=bool)
        refused = ~self._matching[text]
        refused[own] = True
        return np.flatnonzero(refused)


def _tiles(q: _Queries, rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, _Candidates]]:
    """Cut queries x candidates so that one matrix of scores stays small.

    When queries probe cells, the candidates of a cell meet only the queries that probe it.
    """
    for start in range(0, rows.num_rows, CANDIDATE_TILE):
        part = rows.slice(start, CANDIDATE_TILE)
        groups = [(part, q.asking)]
        if q.of_cell is not None:
            if "cell" not in part.schema.names:
                raise ValueError("probe cells given but candidates carry no cell column")
            cells = part.column(part.schema.names.index("cell"))
            groups = [(part.filter(pc.equal(cells, c)), np.array(q.of_cell[c])) for c in pc.unique(cells).to_pylist() if c in q.of_cell]
        for group, asking in groups:
            if len(asking):
                candidates = _Candidates(group, q.dim)
                for first in range(0, len(asking), QUERY_TILE):
                    yield asking[first : first + QUERY_TILE], candidates


def _places(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns in which ``mask`` is set, read in the order in which it lies in memory."""
    if mask.flags.c_contiguous:
        return np.divmod(np.flatnonzero(mask), mask.shape[1])
    columns, rows = np.divmod(np.flatnonzero(mask.T), mask.shape[0])
    return rows, columns


def _highest(cosines: np.ndarray, least: np.ndarray, k: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Where a row's ``k`` highest cosines can be, of those from ``least`` on."""
    least = np.maximum(least, (_OUT - 1) / 2).astype(np.float32)
    near = cosines >= least[:, None]
    many = np.flatnonzero(np.count_nonzero(near, axis=1) > k)
    if len(many):
        some, width = cosines[many], cosines.shape[1]
        most = int(min(k[many].max(), width))
        top = np.sort(np.partition(some, width - most, axis=1)[:, width - most :], axis=1)
        kth = top[np.arange(len(many)), most - np.minimum(k[many], most)]
        near[many] = some >= np.maximum(least[many], kth - np.float32(slack))[:, None]
    return _places(near)


class _TopK:
    """Running per-query top k over the candidate batches of one task."""

    def __init__(self, q: _Queries):
        self.q = q
        self.best: list[list[tuple]] = [[] for _ in q.ids]
        self.last = np.full(len(q.ids), np.inf)

    def add(self, batch: pa.RecordBatch | pa.Table) -> None:
        for rows, candidates in _tiles(self.q, batch):
            self.merge(rows, candidates, candidates.cosines(self.q, rows))

    def merge(self, rows: np.ndarray, c: _Candidates, cosines: np.ndarray) -> None:
        """Take in what is nearest to these queries; ``cosines`` may be changed."""
        # Cosines select what lies within their error of both this tile's k-th score and the
        # running one; only that is scored exactly.
        q, k, slack = self.q, self.q.k[rows], _slack(self.q.dim)
        for at, i in enumerate(rows.tolist()):
            if (q.exclude[i] is not None or q.filters[i] is not None) and len(refused := c.refused(q, i)):
                cosines[at, refused] = _OUT
        at, j = _highest(cosines, 1.0 - self.last[rows] - slack, k, slack)
        d = c.distances(q, rows[at], j)
        order = np.lexsort((d, at))
        at, j, d = at[order], j[order], d[order]
        kth = d[np.minimum(np.searchsorted(at, at) + k[at], np.searchsorted(at, at, "right")) - 1]
        close = d <= np.minimum(kth, self.last[rows[at]])
        found: dict[int, list[tuple]] = {}
        for x, y, s in zip(at[close].tolist(), j[close].tolist(), d[close].tolist(), strict=True):
            found.setdefault(x, []).append((False, s, c.ids[y]))
        lacking = self.last[rows] == np.inf
        if c.scored.all():
            lacking &= ~q.scored[rows]
        for x in found.keys() | set(np.flatnonzero(lacking).tolist()):
            i, most = int(rows[x]), int(k[x])
            merged = self.best[i] + found.get(x, [])
            if lacking[x] and sum(not r[0] for r in merged) < most:
                undefined = ~c.scored if q.scored[i] else np.ones(len(c.ids), dtype=bool)
                undefined[c.refused(q, i)] = False
                merged += [(True, 0.0, name) for name in sorted(c.ids[y] for y in np.flatnonzero(undefined))[:most]]
            self.best[i] = sorted(merged)[:most]
            if len(self.best[i]) == most and not self.best[i][-1][0]:
                self.last[i] = self.best[i][-1][1]

    def result(self) -> pa.RecordBatch:
        rows = [(self.q.ids[i], c, None if is_null else s, int(self.q.k[i])) for i, best in enumerate(self.best) for is_null, s, c in best]
        types = (self.q.id_type, pa.string(), pa.float64(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in enumerate(types)], names=["query_id", "id", "score", "k"])


def _parse_json(text: str | None) -> Any:
    """The document, or None for a missing or broken one (and for JSON null, which contains nothing)."""
    try:
        return json.loads(text) if text is not None else None
    except ValueError:
        return None


def _arrow_schema(id_type: str) -> pa.Schema:
    qtype = pa.int64() if id_type == "bigint" else pa.string()
    return pa.schema([("query_id", qtype), ("id", pa.string()), ("score", pa.float64()), ("k", pa.int32())])


def _output_schema(id_type: str) -> T.StructType:
    qt = T.LongType() if id_type == "bigint" else T.StringType()
    return T.StructType(
        [
            T.StructField("query_id", qt),
            T.StructField("id", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("k", T.IntegerType()),
        ]
    )


def _query_columns(queries: DataFrame) -> list[str]:
    base = ["query_id", "query_vector", "k"]
    return base + [c for c in ("filter", "exclude_id", "probe") if c in queries.columns]


def _candidate_columns(candidates: DataFrame, queries: DataFrame) -> list[str]:
    cols = ["id", "embedding"]
    if "filter" in queries.columns:
        cols.append("metadata")
    if "probe" in queries.columns:
        cols.append("cell")
    return cols


def _broadcast_pass(table: pa.Table, candidates: DataFrame, id_type: str) -> DataFrame:
    payload = candidates.sparkSession.sparkContext.broadcast(table)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = _TopK(_Queries(payload.value, id_type))
        for b in batches:
            top.add(b)
        yield top.result()

    return candidates.mapInArrow(score_partition, _output_schema(id_type))


def _bounded_collect(queries: DataFrame, max_bytes: int) -> pa.Table | None:
    """The whole query table when it fits in ``max_bytes`` as doubles, else None.

    At most one row more than the bound is ever read, so the check itself is bounded.
    """
    first = queries.select(F.size("query_vector").alias("d")).first()
    dim = max(first["d"] if first is not None else 1, 1)
    max_rows = min(max(1, max_bytes // (8 * dim)), 2**31 - 2)
    table = queries.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def _blocked_pass(queries: DataFrame, candidates: DataFrame, id_type: str, q_blocks: int, c_blocks: int) -> DataFrame:
    q = queries.withColumn("_qb", F.pmod(F.xxhash64("query_id"), F.lit(q_blocks)).cast("int")).withColumn(
        "_cb", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1)))
    )
    c = candidates.withColumn("_cb", F.pmod(F.xxhash64("id"), F.lit(c_blocks)).cast("int")).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))
    )

    def score_block(qt: pa.Table, ct: pa.Table) -> pa.Table:
        if qt.num_rows == 0 or ct.num_rows == 0:
            return _arrow_schema(id_type).empty_table()
        top = _TopK(_Queries(qt, id_type))
        top.add(ct)
        return pa.Table.from_batches([top.result()])

    return q.groupBy("_qb", "_cb").cogroup(c.groupBy("_qb", "_cb")).applyInArrow(score_block, _output_schema(id_type))


def rank_hits(hits: DataFrame) -> DataFrame:
    """Merge candidate rows (query_id, id, score, k) into ranked top-k rows."""
    w = Window.partitionBy("query_id").orderBy(F.col("score").asc_nulls_last(), F.col("id").asc())
    return (
        hits.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= F.col("k"))
        .select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")
    )


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    strategy: str = "auto",
    returning: Sequence[str] = (),
) -> DataFrame:
    """Top-k candidates per query by cosine distance.

    ``queries``: ``query_id`` (bigint or string), ``query_vector`` array<float>, ``k``
    int, and optionally ``filter`` (JSON text), ``exclude_id`` and ``probe``
    (array<int> of cells).  ``candidates``: ``id``, ``embedding``, plus ``metadata``
    when filters are used and ``cell`` when probes are used.

    Returns (query_id, rank, id, score) with ``min(k, eligible candidates)`` rows per
    query, and the candidates' columns named in ``returning``, such as ``metadata`` or
    ``embedding``.  ``strategy`` is 'auto', 'broadcast' (an error when the queries exceed
    ``max_broadcast_bytes``) or 'blocked'.
    """
    stored = candidates
    id_type = queries.schema["query_id"].dataType.simpleString()
    if id_type not in ("bigint", "string"):
        queries = queries.withColumn("query_id", F.col("query_id").cast("bigint"))
        id_type = "bigint"
    qcols = _query_columns(queries)
    queries = queries.select(*qcols).withColumn("k", F.col("k").cast("int"))
    candidates = candidates.select(*_candidate_columns(candidates, queries))
    table = None
    if strategy in ("auto", "broadcast"):
        table = _bounded_collect(queries, max_broadcast_bytes)
        if table is None and strategy == "broadcast":
            raise ValueError(f"the queries take more than {max_broadcast_bytes} bytes; use the blocked strategy")
        strategy = "broadcast" if table is not None else "blocked"
    if strategy == "broadcast":
        hits = _broadcast_pass(table, candidates, id_type)
    elif strategy == "blocked":
        nq = queries.count()
        nc = candidates.count()
        hits = _blocked_pass(
            queries, candidates, id_type, max(1, math.ceil(nq / block_rows)), max(1, math.ceil(nc / block_rows))
        )
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    ranked = rank_hits(hits)
    return ranked.join(stored.select("id", *returning), "id").select("query_id", "rank", "id", "score", *returning) if returning else ranked


def _within(q: _Queries, batch: pa.RecordBatch | pa.Table, max_distance: float) -> Iterator[pa.RecordBatch]:
    """The pairs within a distance, one record batch for each tile."""
    for rows, c in _tiles(q, batch):
        at, j = _places(c.cosines(q, rows) >= np.float32(max(1.0 - max_distance - _slack(q.dim), (_OUT - 1) / 2)))
        d = c.distances(q, rows[at], j)
        pairs = [(q.ids[i], c.ids[y], s) for i, y, s in zip(rows[at].tolist(), j.tolist(), d.tolist(), strict=True) if s <= max_distance]
        types = (q.id_type, pa.string(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array([p[n] for p in pairs], t) for n, t in enumerate(types)], names=["query_id", "id", "score"])


def within_distance(
    queries: DataFrame,
    candidates: DataFrame,
    max_distance: float,
    *,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """(query_id, id, score) for every candidate within ``max_distance`` of a query.

    Output-sensitive: pairs are scored inside tasks and only those within the distance
    become rows.  Zero vectors are within no distance of anything.  Uses the same two
    strategies as :func:`nearest`.
    """
    id_type = queries.schema["query_id"].dataType.simpleString()
    q = queries.select("query_id", "query_vector").withColumn("k", F.lit(1))
    c = candidates.select("id", "embedding")
    schema = T.StructType([f for f in _output_schema(id_type).fields if f.name != "k"])
    table = _bounded_collect(q, max_broadcast_bytes)
    if table is not None:
        payload = q.sparkSession.sparkContext.broadcast(table)

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = _Queries(payload.value, id_type)
            for b in batches:
                yield from _within(block, b, max_distance)

        return c.mapInArrow(score_partition, schema)
    q_blocks = max(1, math.ceil(q.count() / block_rows))
    c_blocks = max(1, math.ceil(c.count() / block_rows))
    qb = q.withColumn("_qb", F.pmod(F.xxhash64("query_id"), F.lit(q_blocks)).cast("int")).withColumn(
        "_cb", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1)))
    )
    cb = c.withColumn("_cb", F.pmod(F.xxhash64("id"), F.lit(c_blocks)).cast("int")).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))
    )

    def score_block(qt: pa.Table, ct: pa.Table) -> pa.Table:
        columns = pa.schema([f for f in _arrow_schema(id_type) if f.name != "k"])
        return pa.Table.from_batches(_within(_Queries(qt, id_type), ct, max_distance) if qt.num_rows else [], columns)

    return qb.groupBy("_qb", "_cb").cogroup(cb.groupBy("_qb", "_cb")).applyInArrow(score_block, schema)


def _meet_once(vectors: DataFrame, block_rows: int, rows: int, score: Callable[[pa.Table, pa.Table | None], pa.Table], schema: T.StructType) -> DataFrame:
    """``score`` for every two blocks of ``vectors`` once, and for each block alone (then without a second one).

    Rows of one id are in one block.  There are enough blocks to keep all cores busy.
    """
    blocks = max(math.ceil(rows / block_rows), math.ceil(math.sqrt(4 * vectors.sparkSession.sparkContext.defaultParallelism)))
    placed = vectors.select("id", "embedding", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("_own"))
    first = placed.select("id", "embedding", F.col("_own").alias("_a"), F.explode(F.sequence("_own", F.lit(blocks - 1))).alias("_b"))
    # Named anew, as a cogroup mixes up columns that both of its sides share.
    second = placed.where("_own > 0").select(F.col("id").alias("id"), F.col("embedding").alias("embedding"), F.explode(F.sequence(F.lit(0), F.col("_own") - 1)).alias("_a"), F.col("_own").alias("_b"))

    def meet(key: tuple, one: pa.Table, other: pa.Table) -> pa.Table:
        alone = key[0].as_py() == key[1].as_py()
        if one.num_rows == 0 or other.num_rows == 0 and not alone:
            return to_arrow_schema(schema).empty_table()
        return score(one, None if alone else other)

    return first.groupBy("_a", "_b").cogroup(second.groupBy("_a", "_b")).applyInArrow(meet, schema)


def _as_queries(rows: pa.RecordBatch, k: int, exclude: bool) -> _Queries:
    ids = _column(rows, "id")
    columns = {"query_id": ids, "query_vector": _column(rows, "embedding"), "k": pa.array([k] * len(ids), pa.int32())}
    return _Queries(pa.RecordBatch.from_pydict(columns | ({"exclude_id": ids} if exclude else {})), "string")


def nearest_others(vectors: DataFrame, k: int, *, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For every row of ``vectors`` (``id, embedding``) the ``k`` nearest rows of other ids, as :func:`nearest` gives them."""
    queries = vectors.select(F.col("id").alias("query_id"), F.col("embedding").alias("query_vector"), F.lit(k).alias("k"), F.col("id").alias("exclude_id"))
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("dim")).first()
    if size["rows"] * 8 * max(size["dim"] or 1, 1) <= max_broadcast_bytes:
        return nearest(queries, vectors, max_broadcast_bytes=max_broadcast_bytes)

    def score(one: pa.Table, other: pa.Table | None) -> pa.Table:
        if other is None:
            tops = [_TopK(_as_queries(part, k, True)) for part in one.to_batches(max_chunksize=QUERY_TILE)]
            for top in tops:
                top.add(one)
            return pa.Table.from_batches([top.result() for top in tops])
        tops = [_TopK(_as_queries(part, k, False)) for part in other.to_batches(max_chunksize=CANDIDATE_TILE)]
        there = [(_Candidates(part, top.q.dim), top) for part, top in zip(other.to_batches(max_chunksize=CANDIDATE_TILE), tops, strict=True)]
        done = []
        for part in one.to_batches(max_chunksize=QUERY_TILE):
            here = _TopK(_as_queries(part, k, False))
            mine = _Candidates(part, here.q.dim)
            for candidates, top in there:
                cosines = candidates.cosines(here.q, here.q.asking)
                here.merge(here.q.asking, candidates, cosines)
                top.merge(top.q.asking, mine, cosines.T)
            done.append(here.result())
        return pa.Table.from_batches(done + [top.result() for top in tops])

    return rank_hits(_meet_once(vectors, block_rows, size["rows"], score, _output_schema("string")))


def close_pairs(vectors: DataFrame, max_distance: float, *, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows of ``vectors`` (``id, embedding``) within ``max_distance`` of each other: ``a, b, score`` with ``a < b``."""
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("dim")).first()
    if size["rows"] * 8 * max(size["dim"] or 1, 1) <= max_broadcast_bytes:
        queries = vectors.select(F.col("id").alias("query_id"), F.col("embedding").alias("query_vector"))
        pairs = within_distance(queries, vectors, max_distance, max_broadcast_bytes=max_broadcast_bytes).where("query_id < id")
        return pairs.select(F.col("query_id").alias("a"), F.col("id").alias("b"), "score")
    schema = T.StructType([f for f in _output_schema("string").fields if f.name != "k"])

    def score(one: pa.Table, other: pa.Table | None) -> pa.Table:
        found = [pairs for part in one.to_batches(max_chunksize=QUERY_TILE) for pairs in _within(_as_queries(part, 1, False), one if other is None else other, max_distance)]
        pairs = pa.Table.from_batches(found)
        return pairs.filter(pc.less(pairs["query_id"], pairs["id"])) if other is None else pairs

    pairs = _meet_once(vectors, block_rows, size["rows"], score, schema)
    return pairs.select(F.least("query_id", "id").alias("a"), F.greatest("query_id", "id").alias("b"), "score")


def same_direction(vectors: DataFrame, max_distance: float) -> DataFrame:
    """Links between vectors within ``max_distance`` of each other: ``a, b``.

    Exact copies are linked to the smallest id among them, which stands for all, so that
    many copies of one vector do not make links with each other.
    """
    rows = vectors.where(F.exists("embedding", lambda x: x != 0)).select("id", "embedding", F.sha2(F.array_join("embedding", ","), 256).alias("_copy"))
    first = rows.groupBy("_copy").agg(F.min(F.struct("id", "embedding")).alias("first"))
    copies = rows.select("id", "_copy").join(first.select("_copy", F.col("first.id").alias("b")), "_copy").where("id <> b").select(F.col("id").alias("a"), "b")
    single = first.select("first.*")
    return close_pairs(single, max_distance).select("a", "b").union(copies)
