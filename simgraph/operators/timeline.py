"""What was last known of a key at each moment of a log.

The rows of one key are cut into segments of the log.  Each segment is summed up by its last
value, so a key that holds a large share of a log is still worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_ROWS = 100_000
"""Rows of a log, of all keys, that make a segment."""


def segments(log: DataFrame, moment: Column, rows: int = SEGMENT_ROWS) -> Column:
    """Number the segments of a log by equal shares of its whole range of moments (integers)."""
    span = log.agg(F.min(moment).alias("first"), F.max(moment).alias("last"), F.count("*").alias("n")).first()
    width = max((span["last"] - span["first"]) // max(span["n"] // rows, 1) + 1, 1) if span["n"] and span["first"] is not None else 1
    return F.floor((moment - F.lit(span["first"] or 0)) / F.lit(width)).cast("long")


def carry(log: DataFrame, key: str, order: list[str], value: str, segment: Column, name: str, backwards: bool = False) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the same key in an earlier row, or the next one in a later row.

    ``segment`` has to rise with ``order``.  The row itself does not count.
    """
    def sort(column: str) -> Column:
        return F.desc(column) if backwards else F.asc(column)

    rows = log.withColumn("_segment", segment)
    inside = Window.partitionBy(key, "_segment").orderBy(*map(sort, order)).rowsBetween(Window.unboundedPreceding, -1)
    pick = F.min_by if backwards else F.max_by
    known = F.col(value).isNotNull()
    ends = rows.where(known).groupBy(key, "_segment").agg(pick(value, F.struct(*order)).alias("_end"))
    # A segment of a key takes the end of the nearest segment before it that knows a value.
    all_segments = rows.select(key, "_segment").distinct().join(ends, [key, "_segment"], "left")
    before = Window.partitionBy(key).orderBy(sort("_segment")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = all_segments.select(key, "_segment", F.last("_end", ignorenulls=True).over(before).alias("_earlier"))
    near = rows.withColumn("_near", F.last(value, ignorenulls=True).over(inside))
    joined = near.join(earlier, [key, "_segment"])
    return joined.select(*log.columns, F.coalesce("_near", "_earlier").alias(name))
