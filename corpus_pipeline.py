"""Prepare a corpus for training: from the raw ``documents`` table to token ids.

Each stage reads what the one before it kept, as Parquet, and returns the columns of
``documents``; the last adds the token ids.  A stage takes (session, documents, folder of
all tables), so each can also be run on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.llm import bpe_codec, contamination, jobs, near_duplicates, pseudonyms, toxicity
from simgraph.sources.tables import latest_table, output_dir, read_table, write_table


def _carried(docs: DataFrame, *left_out: str) -> Column:
    """All columns of a row but some as one value, under neutral names that cannot clash."""
    return F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in left_out))


def _restored(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` from what was carried, except for those that changed."""
    return [changed[c].alias(c) if c in changed else F.col(f"id.c{i}").alias(c) for i, c in enumerate(docs.columns)]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below one half; rows without a text stay."""
    original = read_table(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    grammar = jobs.toxicity_grammar(original, spark, sf_dir)
    return toxicity.score(docs.select(_carried(docs).alias("id"), "text"), grammar).where("score < 0.5").select(*_restored(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles: that with the smallest id.

    Rows that repeat an id are judged by their own texts; of rows that repeat both, one stays.
    Rows without an id stay.
    """
    judged = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    copies = judged.where("not kept").select(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash")).distinct()
    rows = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), _carried(docs).alias("row"))
    left = rows.dropDuplicates(["id", "hash"]).join(copies, F.expr("id = copy_id and hash = copy_hash"), "left_anti")
    return left.select(F.col("row").alias("id")).select(*_restored(docs)).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which benchmark items make up a twentieth; the others stay as they are."""
    found = contamination.item_matches(docs.select(_carried(docs).alias("id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return contamination.judged(found).where("not contaminated").select(*_restored(docs))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data, and count the characters anew."""
    got = pseudonyms.pseudonymise(docs.select(_carried(docs, "text").alias("id"), "text"), jobs.pseudonym_key())
    return got.select(*_restored(docs, text=F.col("text"), n_chars=F.length("text").cast("long")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``; ``text`` is what the ids decode to."""
    pairs = spark.sparkContext.broadcast(jobs.vocabulary())
    coded = bpe_codec.decode(bpe_codec.encode(docs.select(_carried(docs, "text").alias("id"), "text"), pairs), pairs)
    return coded.select(*_restored(docs, text=F.col("text")), F.col("token_ids").alias("token_ids"), F.expr("cast(length(token_ids) div 4 as bigint)").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written to the shared folder first."""
    folder = output_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        write_table(stage(spark, docs, sf_dir), folder, name)
        docs = latest_table(spark, folder, name)
    return docs
