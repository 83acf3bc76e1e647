"""Embedding texts through a cache, and decoding raw embedding-service replies.

Texts are keyed by (model, SHA-256 of the UTF-8 text exactly as given).  Only keys
missing from the cache reach the embedder, once each: keys are made distinct with a
hash aggregate, embedded in Arrow batches by ``mapInPandas`` on the executors, and the
new embeddings are written (or checkpointed) once before both the answer and the grown
cache read them, so no key is embedded twice by two consumers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simgraph import DIM
from simgraph.functions.embedders import Embedder
from simgraph.functions.ids import content_hash
from simgraph.functions.vectors import is_valid_vector, vector_problem
from simgraph.sources.tables import all_versions, cut_lineage, write_table

CACHE_KEY = ["model", "content_hash"]
TEXTS_AT_ONCE = 256
"""Texts that the embedder gets in one call, so that a task holds few embeddings at a time."""


def valid_cache(cache: DataFrame, dim: int = DIM) -> DataFrame:
    """Cache entries that count: a valid embedding, one row per (model, content_hash)."""
    return cache.filter(is_valid_vector("embedding", dim)).dropDuplicates(CACHE_KEY)


def embed_keys(keys: DataFrame, embedder: Embedder) -> DataFrame:
    """(model, content_hash, content) -> (model, content_hash, embedding) via ``embedder``.

    The embedder is called with up to :data:`TEXTS_AT_ONCE` texts of one model.
    """
    schema = T.StructType(
        [
            T.StructField("model", T.StringType()),
            T.StructField("content_hash", T.StringType()),
            T.StructField("embedding", T.ArrayType(T.FloatType())),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            for model, group in pdf.groupby("model", sort=False):
                for start in range(0, len(group), TEXTS_AT_ONCE):
                    part = group.iloc[start : start + TEXTS_AT_ONCE]
                    vectors = embedder(model, part["content"].tolist())
                    out = [(model, h, None if v is None else [float(x) for x in v]) for h, v in zip(part["content_hash"], vectors)]
                    yield pd.DataFrame(out, columns=["model", "content_hash", "embedding"])

    return keys.select("model", "content_hash", "content").mapInPandas(run, schema)


def model_outputs(needed: DataFrame, embedder: Embedder, folder: str | None) -> DataFrame:
    """The embedder's output for every needed key, called once for each.

    With a ``folder``, outputs are kept there, invalid ones too.  A later run with the same
    folder reads them and adds those of new keys.
    """
    if folder is None:
        return cut_lineage(embed_keys(needed, embedder))
    spark = needed.sparkSession
    known = all_versions(spark, folder, "model_outputs")
    new = needed if known is None else needed.join(known.select(*CACHE_KEY), CACHE_KEY, "left_anti")
    if known is None or not new.isEmpty():
        write_table(embed_keys(new, embedder), folder, "model_outputs")
    return all_versions(spark, folder, "model_outputs").join(needed.select(*CACHE_KEY), CACHE_KEY, "left_semi")


@dataclass
class Embedded:
    """Result of embedding: answers, rejects, the grown cache and the new entries."""

    rows: DataFrame
    rejects: DataFrame
    cache: DataFrame
    new_entries: DataFrame


def embed_texts(
    texts: DataFrame,
    cache: DataFrame,
    embedder: Embedder,
    key: str = "text_id",
    text: str = "content",
    model: Column | str = "model",
    dim: int = DIM,
    folder: str | None = None,
) -> Embedded:
    """Embed each distinct ``key``'s text, using the cache where an entry counts.

    Rows with null text are rejected ('null content'), as are rows whose embedder output
    is not ``dim`` finite values ('invalid embedding: ...').  Empty text is embedded
    like any other.  The grown cache holds the counting entries plus one per new key.
    """
    m = F.col(model) if isinstance(model, str) else model
    rows = texts.dropDuplicates([key]).withColumn("model", m)
    null_rows = rows.filter(F.col(text).isNull()).withColumn("reason", F.lit("null content"))
    keyed = rows.filter(F.col(text).isNotNull()).withColumn("content_hash", content_hash(text))
    counting = valid_cache(cache, dim)
    needed = (
        keyed.groupBy(*CACHE_KEY)
        .agg(F.first(text).alias("content"))
        .join(counting.select(*CACHE_KEY), CACHE_KEY, "left_anti")
    )
    fresh = model_outputs(needed, embedder, folder)
    fresh = fresh.withColumn("reason", F.when(~is_valid_vector("embedding", dim), vector_problem("embedding", dim)))
    good = fresh.filter(F.col("reason").isNull()).drop("reason")
    bad = fresh.filter(F.col("reason").isNotNull()).select(*CACHE_KEY, F.concat(F.lit("invalid embedding: "), F.col("reason")).alias("reason"))
    table = counting.select(*CACHE_KEY, "embedding").unionByName(good)
    out = keyed.join(table, CACHE_KEY, "inner").select(key, "model", "content_hash", "embedding")
    rejects = keyed.join(bad, CACHE_KEY, "inner").unionByName(null_rows, allowMissingColumns=True)
    new_entries = good.withColumn("created_at", F.current_timestamp())
    grown = counting.select(*CACHE_KEY, "embedding", "created_at").unionByName(new_entries)
    return Embedded(out, rejects, grown, new_entries)


def _is_number_variant(v: Column) -> Column:
    k = F.schema_of_variant(v)
    return k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | k.startswith("DECIMAL")


def decode_responses(responses: DataFrame, dim: int = DIM, body: str = "body", status: str = "status") -> tuple[DataFrame, DataFrame]:
    """Raw service replies -> (accepted rows with ``embedding``, rejects with reason).

    Accepted when status is 200, the body parses as JSON, and the vector chosen by the
    first matching shape is ``dim`` finite JSON numbers: an object's ``embeddings[0]``,
    else its ``embedding``, else its ``data[0].embedding``; an array whose first element
    is an array gives that element, any other array is itself the vector.  There is no
    fallback to a later shape.
    """
    v = F.try_parse_json(F.col(body))
    kind = F.schema_of_variant(v)
    is_obj = kind.startswith("OBJECT")
    is_arr = kind.startswith("ARRAY")

    def has(key: str) -> Column:
        return F.try_variant_get(v, f"$.{key}", "variant").isNotNull()

    first = F.try_variant_get(v, "$[0]", "variant")
    chosen = (
        F.when(is_obj & has("embeddings"), F.try_variant_get(v, "$.embeddings[0]", "variant"))
        .when(is_obj & has("embedding"), F.try_variant_get(v, "$.embedding", "variant"))
        .when(is_obj & has("data"), F.try_variant_get(v, "$.data[0].embedding", "variant"))
        .when(is_arr & F.coalesce(F.schema_of_variant(first).startswith("ARRAY"), F.lit(False)), first)
        .when(is_arr, v)
    )
    tagged = responses.withColumn("_v", v).withColumn("_chosen", chosen)
    elems = F.try_variant_get(F.col("_chosen"), "$", "array<variant>")
    floats = F.transform(elems, lambda x: F.try_variant_get(x, "$", "double").cast("float"))
    all_numbers = F.forall(elems, lambda x: _is_number_variant(x))
    finite = F.forall(floats, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    reason = (
        F.when(F.col(status) != 200, F.lit("status not 200"))
        .when(F.col("_v").isNull(), F.lit("body is not JSON"))
        .when(F.col("_chosen").isNull() | elems.isNull(), F.lit("no vector in body"))
        .when(F.size(elems) != dim, F.lit("wrong dimension"))
        .when(~all_numbers, F.lit("non-numeric element"))
        .when(~finite, F.lit("non-finite element"))
    )
    tagged = tagged.withColumn("reason", reason).withColumn("embedding", floats)
    accepted = tagged.filter(F.col("reason").isNull()).drop("_v", "_chosen", "reason")
    rejects = tagged.filter(F.col("reason").isNotNull()).drop("_v", "_chosen", "embedding")
    return accepted, rejects
