"""What free-form JSON metadata can be filtered by: every place and value, with its number of rows."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACET = "path array<string>, kind string, text string, number double"
HELD = 100_000
"""Different values that a task counts before it passes them on."""


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def _number(value: float) -> float:
    try:
        return float(value) + 0.0
    except OverflowError:
        return float("inf") if value > 0 else float("-inf")


def _scalar(value: Any) -> tuple[str, str | None, float | None]:
    if value is None:
        return "null", None, None
    if isinstance(value, bool):
        return "boolean", str(value).lower(), None
    if isinstance(value, str):
        # Half of a surrogate pair cannot be stored as text.
        return "string", value.encode("utf-8", "replace").decode(), None
    return "number", None, _number(value)


def scalar_values(text: str | None) -> set[tuple]:
    """``(path, kind, text, number)`` of every scalar in a JSON text; nothing for null or broken text.

    A path holds '.' and the key for each object on the way, and '[]' for each array.
    """
    try:
        rest = [((), json.loads(text, parse_constant=_not_json))] if text is not None else []
    except (ValueError, RecursionError):
        return set()
    found = set()
    while rest:
        path, value = rest.pop()
        if isinstance(value, dict):
            rest += [((*path, "." + key.encode("utf-8", "replace").decode()), v) for key, v in value.items()]
        elif isinstance(value, list):
            rest += [((*path, "[]"), v) for v in value]
        else:
            found.add((path, *_scalar(value)))
    return found


def facets(table: DataFrame) -> DataFrame:
    """``path, kind, text, number, vectors``: in how many rows of ``table`` its ``metadata`` holds each value.

    ``vectors`` is how many rows a filter with just this path and value keeps.  Strings
    compare exactly, numbers by value; of a key repeated within one object the last counts.
    Tasks count before the shuffle, so a value that most rows share costs no more than a rare one.
    """

    def batch(counts: Counter) -> pa.RecordBatch:
        path, kind, text, number = zip(*counts, strict=True) if counts else ((), (), (), ())
        columns = [pa.array([list(p) for p in path], pa.list_(pa.string())), pa.array(kind, pa.string()), pa.array(text, pa.string()), pa.array(number, pa.float64()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["path", "kind", "text", "number", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for rows in batches:
            for text in rows["metadata"]:
                counts.update(scalar_values(text.as_py()))
                if len(counts) >= HELD:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    counted = table.select("metadata").mapInArrow(run, FACET + ", vectors long")
    return counted.groupBy("path", "kind", "text", "number").agg(F.sum("vectors").alias("vectors"))
