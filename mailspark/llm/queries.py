"""The corpus operators applied to whole tables.

Each query reads the tables ``documents``, ``labels`` or ``embeddings`` below
a folder or any other location Spark can read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.llm import exact_duplicates as exact
from mailspark.llm import mixing, near_duplicates, neighbour_search, phrases, pieces, repeated_windows, repeats, secret_scan, surrogates, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(model_file: str | None = None) -> pieces.PieceModel:
    """The given SentencePiece model, by default the one in the folder TOKENIZER_DIR."""
    return pieces.load_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return pieces.encode_texts(_table(spark, folder, "documents"), piece_model(model_file), decode=True)


def documents_with_surrogates(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), key)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that occur elsewhere, all copies removed."""
    out = repeats.remove_repeats(_table(spark, folder, "documents"), keep_first=False)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return out.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw a fifth of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), length=4)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its equals."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes of every document."""
    out = mixing.mix_sources(_table(spark, folder, "documents"))
    return out.select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the known forms, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex", "random")]
    base = F.sha2(secret_scan.span_list("assign", "access", "hex").cast("binary"), 256)
    return found.select("doc_id", *counts[:3], base.alias("base_sha256"), secret_scan.span_list("assign", "access", "hex", "random").alias("spans"), counts[3])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbour_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without runs of 35 words that occur elsewhere."""
    out = repeated_windows.remove_repeated_windows(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))
