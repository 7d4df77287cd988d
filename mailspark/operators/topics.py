"""Topic models: LDA fitting, topic descriptions, inference and labels.

Online fits use ``pyspark.ml.clustering.LDA``.  Expectation-maximization runs on
blocks of documents that stay where they are: each round sends the k x V topic
matrix out and adds up the blocks' new ones, so no document is shuffled.  Fits
depend on the order of documents, so the corpus is hash-partitioned on its key
and sorted within partitions before the fit.  Their number is a setting saved with
the model, so the same data gives the same model on any cluster.  Scoring goes through a ``LocalLDAModel``,
whose k x V matrix is broadcast; inference then runs per document on the
executors and never depends on which other documents are scored.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice
from typing import Any

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailspark.operators.text import TextFeatures
from mailspark.sources import fs

DEFAULT_SETTINGS: dict[str, Any] = {
    "k": 20,
    "max_iter": 50,
    # None is the EM default that belongs to k, 50 / k + 1.
    "doc_concentration": None,
    "topic_concentration": 1.1,
    "optimizer": "em",
    "seed": 42,
    "vocab_size": 50,
    "checkpoint_interval": 10,
    "partitions": 16,
}


@dataclass
class TopicModel:
    """A fitted LDA model with the text features and settings needed to score with it."""

    lda: LocalLDAModel
    features: TextFeatures
    settings: dict[str, Any] = field(default_factory=dict)
    stop_lists: list[str] = field(default_factory=list)

    @property
    def k(self) -> int:
        return int(self.settings["k"])

    @property
    def vocabulary(self) -> list[str]:
        return self.features.vocabulary


def _prepare_checkpoints(spark: SparkSession) -> None:
    fs.ensure_checkpoint_dir(spark)


def fixed_layout(corpus: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition on ``key`` into sorted partitions, as many on every cluster."""
    return corpus.repartition(partitions, key).sortWithinPartitions(key)


def fit_lda(
    corpus: DataFrame,
    k: int = 20,
    max_iter: int = 50,
    seed: int = 42,
    optimizer: str = "em",
    doc_concentration: float | None = None,
    topic_concentration: float | None = 1.1,
    key: str = "path",
    partitions: int = DEFAULT_SETTINGS["partitions"],
    features_col: str = "features",
    checkpoint_interval: int = 10,
):
    """Fit LDA on ``key, features`` rows; returns a ``pyspark.ml`` model.

    ``None`` priors leave the optimizer's defaults (for EM, 50/k + 1 and 1.1).
    Documents without any vocabulary term stay in the corpus.
    """
    _prepare_checkpoints(corpus.sparkSession)
    data = fixed_layout(corpus.select(key, features_col), key, partitions)
    if optimizer == "em":
        alpha = 50.0 / k + 1 if doc_concentration is None else float(doc_concentration)
        eta = 1.1 if topic_concentration is None else float(topic_concentration)
        return fit_em(data, k, max_iter, seed, alpha, eta, checkpoint_interval, features_col)
    lda = LDA(
        k=k,
        maxIter=max_iter,
        seed=seed,
        optimizer=optimizer,
        featuresCol=features_col,
        checkpointInterval=checkpoint_interval,
    )
    if doc_concentration is not None:
        lda.setDocConcentration([float(doc_concentration)] * k)
    if topic_concentration is not None:
        lda.setTopicConcentration(float(topic_concentration))
    return lda.fit(data)


BLOCK_DOCUMENTS = 4096


def _first_blocks(k: int, seed: int):
    """Rows of term counts to blocks: counts, documents by topic, and terms by topic.

    Every term of a document starts with random shares of the topics.
    """

    def blocks(partition: int, rows: Iterator) -> Iterator[tuple]:
        rng = np.random.default_rng([seed, partition])
        while len(counts := np.array([r[0] for r in islice(rows, BLOCK_DOCUMENTS)], dtype=np.float32)):
            doc, term = counts.nonzero()
            shares = rng.random((len(doc), k))
            shares *= (counts[doc, term] / shares.sum(axis=1))[:, None]
            by_doc, by_term = np.zeros((len(counts), k)), np.zeros((counts.shape[1], k))
            np.add.at(by_doc, doc, shares)
            np.add.at(by_term, term, shares)
            yield counts, by_doc, by_term

    return blocks


def _next_block(terms: np.ndarray, alpha: float, eta: float):
    """One round for a block, given all terms by topic.

    A term of a document belongs to a topic in proportion to
    (document's topic + alpha - 1) * (term's topic + eta - 1) / (topic's total + V * (eta - 1)).
    """
    weights = (terms + eta - 1) / (terms.sum(axis=0) + len(terms) * (eta - 1))

    def step(block: tuple) -> tuple:
        counts, by_doc, _ = block
        mixed = by_doc + (alpha - 1)
        scale = mixed @ weights.T
        scale = np.divide(counts, scale, out=np.zeros_like(scale), where=counts > 0)
        return counts, mixed * (scale @ weights), weights * (scale.T @ mixed)

    return step


def fit_em(vectors: DataFrame, k: int, max_iter: int, seed: int, alpha: float, eta: float, checkpoint_interval: int, features_col: str = "features") -> LocalLDAModel:
    """Fit LDA by expectation-maximization on the rows' term counts, in their present layout."""
    blocks = vectors.select(vector_to_array(features_col)).rdd.mapPartitionsWithIndex(_first_blocks(k, seed))
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def total(of) -> np.ndarray:
        return of.map(lambda block: block[2]).treeReduce(np.add)

    terms = total(blocks)
    for i in range(1, max_iter + 1):
        new = blocks.map(_next_block(terms, alpha, eta)).persist(StorageLevel.MEMORY_AND_DISK)
        if i % checkpoint_interval == 0:
            new.checkpoint()
        terms = total(new)
        blocks.unpersist()
        blocks = new
    blocks.unpersist()
    spark = vectors.sparkSession
    settings = {"k": k, "maxIter": max_iter, "seed": seed, "optimizer": "em", "featuresCol": features_col}
    return local_model(spark, terms, [alpha] * k, eta, 100.0, settings, fs.work_dir(spark, "fitted-model"))


def local_model(spark: SparkSession, terms: np.ndarray, doc_concentration: Sequence[float], topic_concentration: float, gamma_shape: float, params: dict[str, Any], path: str) -> LocalLDAModel:
    """Write a V x k topic matrix and its priors as a Spark ``LocalLDAModel`` at ``path`` and load it."""
    v, k = terms.shape
    row = (v, DenseMatrix(v, k, terms.ravel(order="F").tolist(), False), DenseVector(doc_concentration), float(topic_concentration), float(gamma_shape))
    fields = {"vocabSize": T.IntegerType(), "topicsMatrix": MatrixUDT(), "docConcentration": VectorUDT(), "topicConcentration": T.DoubleType(), "gammaShape": T.DoubleType()}
    metadata = {
        "class": "org.apache.spark.ml.clustering.LocalLDAModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"LDA_{uuid.uuid4().hex[:12]}",
        "paramMap": {"topicDistributionCol": "topicDistribution", **params},
        "defaultParamMap": {},
    }
    spark.createDataFrame([(json.dumps(metadata),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    schema = T.StructType([T.StructField(name, kind) for name, kind in fields.items()])
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{path}/data")
    return LocalLDAModel.load(path)


def to_local(model) -> LocalLDAModel:
    return model.toLocal() if hasattr(model, "toLocal") else model


def topic_matrix(spark: SparkSession, model) -> DataFrame:
    """``topic, term_id, weight`` from the model's V x k topic matrix.

    For EM fits a weight is the expected number of the term's occurrences
    assigned to the topic.  The matrix is k x V, bounded by the vocabulary.
    """
    m = model.topicsMatrix().toArray()
    rows = [(t, w, float(m[w, t])) for t in range(m.shape[1]) for w in range(m.shape[0])]
    return spark.createDataFrame(rows, "topic int, term_id int, weight double")


def describe_topics(model, n: int = 20) -> DataFrame:
    """``topic, rank, term_id, weight``: each topic's heaviest terms, weights normalized per topic."""
    d = model.describeTopics(n)
    z = d.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "tw"))
    return z.select(
        F.col("topic").cast("int").alias("topic"),
        F.col("rank").cast("int").alias("rank"),
        F.col("tw.termIndices").cast("int").alias("term_id"),
        F.col("tw.termWeights").alias("weight"),
    )


def topic_terms(model, vocabulary_df: DataFrame, n: int = 20) -> DataFrame:
    """``topic, rank, term, weight``: ``describe_topics`` with term ids looked up.

    The vocabulary is bounded by the fitted vocabulary size, so it is broadcast.
    """
    return (
        describe_topics(model, n)
        .join(F.broadcast(vocabulary_df.select("term_id", "term")), "term_id")
        .select("topic", "rank", "term", "weight")
    )


def mixtures(model: TopicModel | LocalLDAModel, vectors: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``mixture`` (array<double>): the topic mixture of each document.

    A document without vocabulary terms gets an all-zero mixture.
    """
    lda = model.lda if isinstance(model, TopicModel) else model
    lda = lda.copy({lda.featuresCol: features_col}) if features_col != "features" else lda
    scored = lda.transform(vectors)
    return scored.withColumn("mixture", vector_to_array(F.col("topicDistribution"))).drop("topicDistribution")


def mixture_rows(scored: DataFrame, key: str = "path") -> DataFrame:
    """``key, topic, probability``: one row per document and topic."""
    return scored.select(key, F.posexplode("mixture").alias("topic", "probability")).select(
        key, F.col("topic").cast("int").alias("topic"), "probability"
    )


def dominant_topic(scored: DataFrame) -> DataFrame:
    """Add ``topic`` and ``probability``: the largest mixture weight, ties to the lowest topic.

    Both are null for an all-zero mixture; such a document has no topic.
    """
    top = F.array_max("mixture")
    has = F.coalesce(top > 0, F.lit(False))
    return scored.withColumns(
        {
            "topic": F.when(has, (F.array_position("mixture", top) - 1).cast("int")),
            "probability": F.when(has, top),
        }
    )


def label_documents(scored: DataFrame, topic_words: DataFrame, n_terms: int = 5) -> DataFrame:
    """Add ``terms``: the ``n_terms`` heaviest terms of the dominant topic.

    ``topic_words`` holds ``topic, rank, term`` for the k topics (k x n rows),
    so it is broadcast to the scored documents.
    """
    per_topic = (
        topic_words.where(F.col("rank") < n_terms)
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("rt"))
        .select("topic", F.transform("rt", lambda x: x["term"]).alias("terms"))
    )
    return dominant_topic(scored).join(F.broadcast(per_topic), "topic", "left")


def log_perplexity(model: TopicModel, vectors: DataFrame) -> float:
    return float(model.lda.logPerplexity(vectors))
