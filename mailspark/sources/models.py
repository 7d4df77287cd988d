"""Saving and loading topic models with everything needed to score with them.

Layout of a saved model folder::

    lda/          the LocalLDAModel (Spark ML format: metadata and topic matrix)
    topics/       topic, term_id, weight - the topic-term matrix as a table
    vocabulary/   term_id, term, term_count
    stop_words/   word
    settings/     one JSON row: k, iterations, priors, optimizer, seed, ...

Scoring must use the vocabulary the model was trained with; a model without
its vocabulary cannot map term ids to words and is refused.
"""

from __future__ import annotations

import json

from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.operators.text import TextFeatures
from mailspark.operators.topics import TopicModel, topic_matrix
from mailspark.sources import fs


class UnusableModelError(ValueError):
    """A stored model lacks what scoring needs (vocabulary, weights or priors)."""


def save_topic_model(model: TopicModel, path: str, overwrite: bool = False) -> None:
    """Write the model, its topic matrix, vocabulary, stop list and settings.

    Saving to an existing location fails unless ``overwrite`` is set.
    """
    spark = SparkSession.getActiveSession()
    path = path.rstrip("/")
    if fs.exists(spark, path) and not overwrite:
        raise FileExistsError(f"a model already exists at {path}")
    mode = "overwrite" if overwrite else "errorifexists"
    writer = model.lda.write()
    (writer.overwrite() if overwrite else writer).save(f"{path}/lda")
    topic_matrix(spark, model.lda).write.mode(mode).parquet(f"{path}/topics")
    model.features.vocabulary_frame(spark).write.mode(mode).parquet(f"{path}/vocabulary")
    spark.createDataFrame([(w,) for w in model.features.stop_words], "word string").write.mode(mode).parquet(
        f"{path}/stop_words"
    )
    settings = dict(model.settings)
    settings["stop_lists"] = list(model.stop_lists)
    spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "settings string").write.mode(mode).text(
        f"{path}/settings"
    )


def read_settings(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(f"{path.rstrip('/')}/settings").collect()
    return json.loads(rows[0].value)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/vocabulary")


def load_topic_model(spark: SparkSession, path: str) -> TopicModel:
    """Load a saved model; refuse one saved without its vocabulary."""
    path = path.rstrip("/")
    if not fs.exists(spark, f"{path}/vocabulary"):
        raise UnusableModelError(f"model at {path} was saved without its vocabulary")
    settings = read_settings(spark, path)
    vocab = read_vocabulary(spark, path).orderBy("term_id").collect()
    if len(vocab) != int(settings.get("vocab_size", len(vocab))) or not vocab:
        raise UnusableModelError(f"model at {path} has an incomplete vocabulary")
    stop = [r.word for r in spark.read.parquet(f"{path}/stop_words").collect()]
    lda = LocalLDAModel.load(f"{path}/lda")
    features = TextFeatures([r.term for r in vocab], stop, [r.term_count for r in vocab])
    return TopicModel(lda, features, settings, list(settings.get("stop_lists", [])))


def saved_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return read_vocabulary(spark, path).select(
        F.col("term_id").cast("int"), "term", F.col("term_count").cast("long")
    )


def save_text_features(features: TextFeatures, path: str, overwrite: bool = False) -> None:
    """Store a fitted stop list and vocabulary so the same features can be applied later."""
    spark = SparkSession.getActiveSession()
    mode = "overwrite" if overwrite else "errorifexists"
    features.vocabulary_frame(spark).write.mode(mode).parquet(f"{path.rstrip('/')}/vocabulary")
    spark.createDataFrame([(w,) for w in features.stop_words], "word string").write.mode(mode).parquet(
        f"{path.rstrip('/')}/stop_words"
    )


def load_text_features(spark: SparkSession, path: str) -> TextFeatures:
    vocab = read_vocabulary(spark, path).orderBy("term_id").collect()
    stop = [r.word for r in spark.read.parquet(f"{path.rstrip('/')}/stop_words").collect()]
    return TextFeatures([r.term for r in vocab], stop, [r.term_count for r in vocab])
