"""Jobs over the corpus tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.llm import bpe_codec, contamination, main_text, maxent_lm, near_duplicates, packing, pseudonyms, token_alignment, token_counts, toxicity, training_order, whitening
from simgraph.llm.word_tokens import WordTokenizer
from simgraph.sources.tables import latest_table, output_dir, read_table, write_table

PSEUDONYM_KEY = "SIMGRAPH_PSEUDONYM_KEY"
"""Environment variable with the secret key of pseudonyms; whoever knows it can undo them."""
ORDER_KEY = b"epoch-1"
"""Another key gives another training order."""
TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
"""Id behind every packed document."""


def _documents(spark: SparkSession, root: str, id: str = "id") -> DataFrame:
    return read_table(spark, root, "documents").select(F.col("doc_id").alias(id), "text")


def pseudonym_key() -> bytes:
    """The secret from the environment, or a new one that nobody knows."""
    named = os.environ.get(PSEUDONYM_KEY)
    return named.encode() if named else secrets.token_bytes(32)


def vocabulary(path: str | None = None) -> bpe_codec.BytePairs:
    """The byte-level BPE vocabulary of a tokenizer file; by default the one in ``TOKENIZER_DIR``."""
    return bpe_codec.BytePairs.load(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced: doc_id, text, n_found."""
    got = pseudonyms.pseudonymise(_documents(spark, root), pseudonym_key())
    n_found = F.aggregate(F.map_values("found"), F.lit(0).cast("long"), lambda a, b: a + b)
    return got.select(F.col("id").alias("doc_id"), "text", n_found.alias("n_found"), "found")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, root, "doc_id"), width=2)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, root, "pages").select(F.struct("page_id", "url").alias("id"), "html")
    return main_text.extract_main_text(pages).select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_training_order(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tokenise all documents and write them as shards in training order: one row for each sequence."""
    pairs = vocabulary()
    tokens = bpe_codec.encode(_documents(spark, root), spark.sparkContext.broadcast(pairs))
    end = max(pairs.special.values())
    return training_order.materialise(tokens, output_dir(spark, "training_order", out), ORDER_KEY, end, max(end, max(pairs.ranks.values())))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and whether that contaminates it."""
    found = contamination.judged(contamination.item_matches(_documents(spark, root), read_table(spark, root, "benchmark")))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def toxicity_fold() -> F.Column:
    """A fifth of all documents, by their ids, that no grammar is learned from."""
    return F.crc32(F.col("id").cast("string")) % 5 == 0


def toxicity_grammar(docs: DataFrame, spark: SparkSession, root: str) -> toxicity.Grammar:
    """The grammar learned from the labelled documents outside the held-out fold."""
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), "toxic")
    return toxicity.fit(toxicity.labelled_sample(docs, labels.where(~toxicity_fold())))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document: doc_id, held_out, score, predicted."""
    docs = _documents(spark, root)
    scored = toxicity.score(docs, toxicity_grammar(docs, spark, root))
    return scored.select(F.col("id").alias("doc_id"), toxicity_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document under a model learned from all but a held-out seventh."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("id").cast("string")) % 7 == 2
    model = maxent_lm.fit(docs.where(~held_out))
    scored = maxent_lm.score(docs, model)
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_token_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document: doc_id, n_words, n_tokens."""
    scores = token_counts.zipf_scores(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    counted = token_counts.count_tokens(_documents(spark, root), token_counts.UnigramVocabulary(scores))
    return counted.select(F.col("id").alias("doc_id"), "n_words", "n_tokens")


def document_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and the decoded text."""
    pairs = spark.sparkContext.broadcast(vocabulary())
    coded = bpe_codec.decode(bpe_codec.encode(_documents(spark, root), pairs), pairs)
    return coded.select(
        F.col("id").alias("doc_id"),
        F.expr("cast(length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_alignment(spark: SparkSession, root: str, out: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document; the aligned ids are written as ``aligned``."""
    folder, files = output_dir(spark, "token_alignment", out), tokenizers or os.environ["TOKENIZER_DIR"]
    pair = spark.sparkContext.broadcast(token_alignment.TokenizerPair(os.path.join(files, TOKENIZER), os.path.join(files, PIECES)))
    write_table(token_alignment.align(_documents(spark, root), pair), folder, "aligned")
    aligned = latest_table(spark, folder, "aligned")
    scored = token_alignment.link_scores(aligned, token_alignment.link_counts(aligned))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return scored.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def document_packing(spark: SparkSession, root: str, out: str | None = None, path: str | None = None) -> DataFrame:
    """Where every piece of every document stands in training sequences of 4,096 tokens."""
    tokenizer = spark.sparkContext.broadcast(WordTokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], WORDS)))
    packed = packing.pack(_documents(spark, root), tokenizer, END_OF_DOCUMENT, output_dir(spark, "packing", out))
    return packed.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Every stored embedding without correlation between its components: one row for each component.

    ``deviation`` is null where it takes more than 64 bits.
    """
    vectors = whitening.usable(read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    fitted = whitening.fit(vectors)
    whitened = whitening.whiten(vectors, fitted)
    error = whitening.identity_error(whitened)
    rows = whitened.select("id", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.element_at(F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>"), F.col("place") + 1)
    return rows.select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
