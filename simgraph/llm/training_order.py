"""Token sequences in a fixed, keyed training order, as shards of raw integers.

Token ids are packed into sequences of equal length, every sequence gets a number, and a
keyed permutation turns the number into its global slot: the place where training reads
it.  Each range of ``shard_slots`` slots is one file in a folder ``shard=<n>``.  A slot
takes ``stride`` bytes: its token ids as little-endian unsigned integers of 16 bits
(32 for vocabularies beyond 65,536 tokens) and a newline.  Slot ``s`` so begins at byte
``(s mod shard_slots) * stride`` of shard ``s div shard_slots``, and a reader needs only
that arithmetic to read in order or to resume after any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.llm.feistel import Permutation
from simgraph.sources.tables import latest_table, latest_version, new_version, write_table

LENGTH = 2048
"""Tokens in a sequence."""
SHARD_SLOTS = 4096
"""Sequences in a shard: 16 MiB at the default length."""
LEVEL = 3
"""Effort of the Zstandard compression of sequences on their way to a shard."""


def token_type(largest: int) -> str:
    """The NumPy type that shards use for ids up to ``largest``."""
    return "<u2" if largest < 2**16 else "<u4"


def pack(tokens: DataFrame, end_token: int, largest: int, length: int = LENGTH) -> DataFrame:
    """Fill sequences of ``length`` tokens: ``part, place, n_tokens, sequence``.

    ``tokens`` has ``token_ids`` (little-endian unsigned 32-bit integers up to
    ``largest``).  Texts follow each other, each with an end token; null and empty ones
    give nothing.  Each partition fills its own sequences, and its last one is filled up
    with end tokens, which ``n_tokens`` does not count.  No token is left out.
    """
    kind = np.dtype(token_type(largest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, size = 0, [], 0

        def rows(ids: np.ndarray, n_tokens: list[int]) -> pa.RecordBatch:
            places = pa.array(range(place, place + len(n_tokens)), pa.int64())
            return pa.RecordBatch.from_arrays([places, pa.array(n_tokens, pa.int32()), pa.array([s.tobytes() for s in ids.reshape(-1, length)], pa.binary())], ["place", "n_tokens", "sequence"])

        for batch in batches:
            for ids in batch["token_ids"].to_pylist():
                if ids:
                    held += np.frombuffer(ids, "<u4").astype(kind), np.array([end_token], kind)
                    size += len(ids) // 4 + 1
                if size >= 256 * length:
                    ids, full = np.concatenate(held), size // length
                    yield rows(ids[: full * length], [length] * full)
                    place, held, size = place + full, [ids[full * length :]], size % length
        if size:
            full, rest = divmod(size, length)
            filled = np.concatenate([*held, np.full(-size % length, end_token, kind)])
            yield rows(filled, [length] * full + [rest] * (rest > 0))

    return tokens.select("token_ids").mapInArrow(run, "place long, n_tokens int, sequence binary").select(F.spark_partition_id().alias("part"), "place", "n_tokens", "sequence")


def materialise(tokens: DataFrame, folder: str, key: bytes, end_token: int, largest: int, length: int = LENGTH, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """Write all tokens in keyed order to a new version under ``<folder>/shards``.

    Returns one row for each sequence: ``slot``, ``shard``, ``offset`` (bytes) and
    ``n_tokens``.  Packed sequences are stored first, so a lost executor cannot change
    numbers that were given already.  An empty table writes no shard.
    """
    spark = tokens.sparkSession
    write_table(pack(tokens, end_token, largest, length), folder, "packed")
    packed = latest_table(spark, folder, "packed")
    counts = packed.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").collect()  # one row for each partition
    first = dict(zip((r.part for r in counts), np.cumsum([0, *(r.n for r in counts)]).tolist(), strict=False))
    total = sum(r.n for r in counts)
    order, shards = Permutation(key, max(total, 1)), -(-total // shard_slots)
    stride = length * np.dtype(token_type(largest)).itemsize + 1

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=LEVEL)
        for batch in batches:
            number = np.array([first[p] for p in batch["part"].to_pylist()], dtype=np.int64) + batch["place"].to_numpy()
            column = batch.column(2)
            if pa.types.is_binary(column.type):  # sequences travel compressed
                column = pa.array([codec.compress(s.as_buffer(), asbytes=True) for s in column], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(order.many(number)), column], ["slot", batch.schema.names[2]])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["shard"], pa.array([codec.decompress(s.as_buffer(), stride - 1, asbytes=True) for s in batch["sequence"]], pa.binary())], ["shard", "sequence"])

    def placed(column: str, kind: str) -> DataFrame:
        return packed.select("part", "place", column).mapInArrow(slots, f"slot long, {column} {kind}").withColumn("shard", F.expr(f"slot div {shard_slots}"))

    if total:
        tasks = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ranges = placed("sequence", "binary").repartitionById(tasks, F.expr(f"cast(shard * {tasks} div {shards} as int)")).sortWithinPartitions("shard", "slot")
        # The text writer puts the bytes of a string out as they are, valid or not.
        records = ranges.select("shard", "sequence").mapInArrow(unpack, "shard long, sequence binary")
        records.select("shard", F.col("sequence").cast("string")).write.partitionBy("shard").option("lineSep", "\n").text(new_version(spark, folder, "shards"))
    return placed("n_tokens", "int").select("slot", "shard", F.expr(f"slot % {shard_slots} * {stride}").alias("offset"), "n_tokens")


def read_slots(spark: SparkSession, folder: str, largest: int, first: int = 0, length: int = LENGTH, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """All slots of the newest complete shards from ``first`` on, with their token ids; shards before it are not read."""
    kind = np.dtype(token_type(largest))
    stride = length * kind.itemsize + 1
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(latest_version(spark, folder, "shards")).where(F.col("shard") >= first // shard_slots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"], strict=True):
                rows = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, stride)
                start = shard * shard_slots
                ids = np.ascontiguousarray(rows[max(0, first - start) :, :-1]).view(kind).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(range(max(first, start), start + len(rows)), pa.int64()), pa.array(list(ids), pa.list_(pa.int32()))], ["slot", "tokens"])

    return files.select("shard", "content").mapInArrow(run, "slot long, tokens array<int>")
