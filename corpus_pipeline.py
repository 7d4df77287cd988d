"""From raw documents to a mixed, deduplicated and tokenized training corpus.

Each stage takes the documents that the one before kept, and its result is
written and read again before the next.  ``run`` returns the last result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.llm import exact_duplicates, mixing, near_duplicates, pieces, toxicity
from mailspark.llm.queries import piece_model
from mailspark.sources import fs


def _only_kept(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``decide`` marks as kept.

    It sees a number of the row as ``doc_id``, in the order of the real ids,
    so rows that share an id, or have none, are told apart.
    """
    ordered = docs.orderBy("doc_id", F.xxhash64("text"))
    # All columns of a document stay in one, so that no name can clash.
    numbered = fs.written(ordered.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    kept = decide(numbered.select(F.col("row").alias("doc_id"), "doc.text")).where("kept").select(F.col("doc_id").alias("row"))
    return numbered.join(kept.hint("shuffle_hash"), "row", "left_semi").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the table ``labels`` doesn't find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return _only_kept(docs, exact_duplicates.exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return _only_kept(docs, near_duplicates.near_duplicates)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the target weights of their sources ask for.

    Copies are decided for a hash of id and text, so rows that share an id, or
    have none, are told apart; rows that agree in both get equal copies.
    """
    key = F.xxhash64("doc_id", "text")
    sizes = mixing.mix_sources(docs.select(key.alias("doc_id"), "source", "text"))
    copies = sizes.groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    # All columns of a document stay in one, so that no name can clash.
    taken = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc")).join(copies.hint("shuffle_hash"), "key")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, and the text they decode to."""
    return pieces.encode_texts(docs, piece_model(), decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = fs.written(stage(spark, docs, sf_dir), name)
    return docs
