"""Keep one row per key, by an ordering, and set the other rows aside.

The winner per key is found with ``min(struct(order..., rest...))``, a hash aggregate
with map-side partial aggregation, so a key holding a large share of the rows never
lands whole in one task.  Exact copies are counted, not numbered, so the set-aside rows
come out as many times as they were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    key: list[str],
    order: list[str],
    reason: str = "repeat",
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept, rejected).

    Per ``key``, the row that sorts first by ``order`` (ascending, nulls first, then by
    the remaining columns) is kept once; every other row, including extra copies of the
    winner, goes to rejected with a ``reason`` column.  All columns must be orderable.
    """
    cols = df.columns
    rest = [c for c in cols if c not in key and c not in order]
    ranked = order + rest
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    winners = counted.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in ranked])).alias("_win"))
    joined = counted.join(winners, on=key, how="inner")
    is_win = F.struct(*[F.col(c) for c in ranked]).eqNullSafe(F.col("_win"))
    joined = joined.withColumn("_is_win", is_win)
    # Read from the winners alone, so that those who want only these rows shuffle them once.
    kept = df.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in ranked])).alias("_win")).select(*[c if c in key else F.col(f"_win.{c}") for c in cols])
    extra = F.when(F.col("_is_win"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    rejected = (
        joined.withColumn("_extra", extra.cast("int"))
        .filter(F.col("_extra") > 0)
        .withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_extra"))))
        .select(*cols)
        .withColumn("reason", F.lit(reason))
    )
    return kept, rejected


def distinct_copies(df: DataFrame, reason: str = "repeat") -> tuple[DataFrame, DataFrame]:
    """Split into (one row per distinct row, the extra copies)."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    kept = counted.select(*cols)
    rejected = (
        counted.filter(F.col("_copies") > 1)
        .withColumn("_one", F.explode(F.array_repeat(F.lit(1), (F.col("_copies") - 1).cast("int"))))
        .select(*cols)
        .withColumn("reason", F.lit(reason))
    )
    return kept, rejected
