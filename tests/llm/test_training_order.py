"""Shards in training order, read back and compared with the tokens that went in."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from simgraph.llm.training_order import materialise, read_slots
from simgraph.sources.tables import output_dir

SCHEMA = "token_ids binary, slot string, shard string"


@pytest.mark.parametrize(("end", "largest"), [(50_000, 50_000), (99_999, 99_999)])
def test_round_trip(spark, end, largest):
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 50_000, n) for n in [*rng.integers(1, 90, 200), 5000]]
    rows = [(bytearray(t.astype("<u4").tobytes()), "s", "s") for t in texts] + [(None, "s", "s"), (bytearray(), "s", "s")]
    folder = output_dir(spark, "order")
    sizes = {"length": 16, "shard_slots": 50}
    index = materialise(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, b"key", end, largest, **sizes).toPandas()
    slots = {r.slot: r.tokens for r in read_slots(spark, folder, largest, **sizes).collect()}
    assert sorted(index.slot) == sorted(slots) == list(range(len(slots))) and (index.offset == index.slot % 50 * (16 * (2 if largest < 2**16 else 4) + 1)).all()
    tokens = Counter(t for r in index.itertuples() for t in slots[r.slot][: r.n_tokens])
    assert tokens == Counter(np.concatenate(texts).tolist()) + Counter({end: len(texts)})
    resumed = {r.slot: r.tokens for r in read_slots(spark, folder, largest, first=73, **sizes).collect()}
    assert resumed == {s: t for s, t in slots.items() if s >= 73}


def test_a_second_run_in_one_folder_replaces_the_shards(spark):
    folder, sizes = output_dir(spark, "order"), {"length": 4, "shard_slots": 2}
    for text in ([1, 2, 3], [7, 8, 9, 10, 11]):
        materialise(spark.createDataFrame([(bytearray(np.array(text, "<u4").tobytes()), "s", "s")], SCHEMA), folder, b"key", 0, 50, **sizes)
        tokens = [t for r in read_slots(spark, folder, 50, **sizes).collect() for t in r.tokens]
        assert sorted(t for t in tokens if t) == text


def test_no_tokens(spark):
    assert materialise(spark.createDataFrame([], SCHEMA), output_dir(spark, "order"), b"key", 1, 1).collect() == []
