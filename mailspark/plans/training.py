"""Training and scoring flows: documents in, a saved model or labels out."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.functions.stopwords import ENGLISH_STOP_WORDS
from mailspark.operators import topics as T
from mailspark.operators.text import TextFeatures, build_vocabulary, count_vectorize, remove_stop_words, tokenize
from mailspark.operators.topic_report import report_topics
from mailspark.sources import fs
from mailspark.sources.models import UnusableModelError, load_topic_model, save_topic_model

TOPIC_COUNTS = (5, 10, 20, 40)


def _settings(given: dict[str, Any] | None) -> dict[str, Any]:
    s = {**T.DEFAULT_SETTINGS, **(given or {})}
    if s["optimizer"] == "em" and s["doc_concentration"] is None:
        s["doc_concentration"] = 50.0 / int(s["k"]) + 1.0
    return s


def fit_features(docs: DataFrame, vocab_size: int, stop_words: list[str] | None = None, key: str = "path") -> tuple[TextFeatures, DataFrame]:
    """Fit text features on ``key, text`` documents.

    Returns them and the documents' vectors (``key, features``), which are
    persisted for reuse; callers release them with ``unpersist``.
    """
    words = list(ENGLISH_STOP_WORDS if stop_words is None else stop_words)
    tokens = remove_stop_words(tokenize(docs.select(key, "text"), "text"), words).select(key, "tokens")
    tokens = tokens.persist(StorageLevel.MEMORY_AND_DISK)
    vocab = build_vocabulary(tokens, vocab_size).collect()
    features = TextFeatures([r.term for r in vocab], words, [int(r.term_count) for r in vocab])
    vectors = count_vectorize(tokens, features.vocabulary).select(key, "features")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    vectors.count()
    tokens.unpersist()
    return features, vectors


def fit_on_vectors(features: TextFeatures, vectors: DataFrame, settings: dict[str, Any] | None = None, stop_lists: list[str] | None = None, key: str = "path") -> T.TopicModel:
    """Fit LDA on ``key, features`` vectors that ``features`` made."""
    s = _settings(settings)
    fitted = T.fit_lda(
        vectors,
        k=int(s["k"]),
        max_iter=int(s["max_iter"]),
        seed=int(s["seed"]),
        optimizer=s["optimizer"],
        doc_concentration=s.get("doc_concentration"),
        topic_concentration=s.get("topic_concentration"),
        key=key,
        partitions=int(s["partitions"]),
        checkpoint_interval=int(s.get("checkpoint_interval", 10)),
    )
    s["vocab_size"] = len(features.vocabulary)
    model = T.TopicModel(T.to_local(fitted), features, s, list(stop_lists or ["english"]))
    model.fitted = fitted  # the optimizer's own model (distributed for EM)
    return model


def fit_topic_model(
    docs: DataFrame,
    settings: dict[str, Any] | None = None,
    stop_words: list[str] | None = None,
    stop_lists: list[str] | None = None,
    key: str = "path",
) -> tuple[T.TopicModel, DataFrame]:
    """Fit text features and LDA on ``key, text`` documents.

    Returns the model and the training vectors (``key, features``), which are
    persisted for reuse; callers release them with ``unpersist``.
    """
    features, vectors = fit_features(docs, int(_settings(settings)["vocab_size"]), stop_words, key)
    return fit_on_vectors(features, vectors, settings, stop_lists, key), vectors


def vectors_for(model: T.TopicModel, docs: DataFrame, key: str = "path") -> DataFrame:
    """``key, features`` of new documents under the model's frozen features."""
    return model.features.transform(docs.select(key, "text")).select(key, "features")


def topic_words(model: T.TopicModel, n: int = 20) -> DataFrame:
    spark = SparkSession.getActiveSession()
    return T.topic_terms(model.lda, model.features.vocabulary_frame(spark), n)


def train_topic_model(
    docs: DataFrame,
    model_path: str | None = None,
    settings: dict[str, Any] | None = None,
    overwrite: bool = False,
) -> tuple[T.TopicModel, DataFrame]:
    """Fit, optionally save, and report ``topic, rank, term, weight`` (20 terms per topic)."""
    model, vectors = fit_topic_model(docs, settings)
    vectors.unpersist()
    if model_path:
        save_topic_model(model, model_path, overwrite=overwrite)
    return model, topic_words(model, 20)


def score_documents(model: T.TopicModel, docs: DataFrame, key: str = "path") -> DataFrame:
    """``key, mixture`` for each document; the vocabulary is never refit."""
    return T.mixtures(model, vectors_for(model, docs, key)).select(key, "mixture")


def label_with_model(model: T.TopicModel, docs: DataFrame, key: str = "path", extra: tuple[str, ...] = ()) -> DataFrame:
    """``key, *extra, topic, probability, terms`` for each document."""
    scored = T.mixtures(model, model.features.transform(docs.select(key, *extra, "text"))).select(key, *extra, "mixture")
    labelled = T.label_documents(scored, topic_words(model, 20), 5)
    return labelled.select(key, *extra, "topic", "probability", "terms")


def load_model_for_scoring(spark: SparkSession, model_path: str) -> T.TopicModel:
    model = load_topic_model(spark, model_path)
    if not model.vocabulary:
        raise UnusableModelError("model has no vocabulary")
    return model


def perplexity(model: T.TopicModel, docs: DataFrame) -> tuple[int, int, float]:
    """How many documents and tokens there are, and the model's log-perplexity on them."""
    return vector_perplexity(model, vectors_for(model, docs))


def vector_perplexity(model: T.TopicModel, vectors: DataFrame) -> tuple[int, int, float]:
    """As ``perplexity``, for documents that the model's features have already turned into vectors."""
    counted = vectors.select(F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, x: a + x).alias("n"))
    row = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("tokens")).first()
    return int(row.documents), int(row.tokens or 0), T.log_perplexity(model, vectors)


def compare_topic_counts(docs: DataFrame, held_out: DataFrame, ks: Sequence[int] = TOPIC_COUNTS) -> tuple[DataFrame, T.TopicModel]:
    """Fit a model for each number of topics and compare them on held-out documents.

    Returns ``k, tokens, log_perplexity, best`` and the model with the least
    log-perplexity, of equals the one with fewer topics.  Held-out documents
    take no part in vocabulary or training.
    """
    if not ks:
        raise ValueError("no number of topics to compare")
    # The number of topics changes neither vocabulary nor vectors, so all fits share them.
    features, vectors = fit_features(docs, int(T.DEFAULT_SETTINGS["vocab_size"]))
    held = fs.written(features.transform(held_out.select("path", "text")).select("path", "features"), "holdout-vectors")
    rows, best = [], None
    for k in sorted(set(ks)):
        model = fit_on_vectors(features, vectors, {"k": k})
        _, tokens, value = vector_perplexity(model, held)
        rows.append((k, tokens, value))
        if best is None or value < best[0]:
            best = value, model
    vectors.unpersist()
    kept = best[1]
    rows = [(*row, row[0] == kept.k) for row in rows]
    return docs.sparkSession.createDataFrame(rows, "k int, tokens long, log_perplexity double, best boolean"), kept


def tune_topic_model(docs: DataFrame, held_out: DataFrame, model_path: str, comparison_path: str, ks: Sequence[int] = TOPIC_COUNTS) -> DataFrame:
    """Choose the number of topics on held-out documents and save that model.

    The comparison of all candidates is written as a table, the best model with
    its vocabulary, stop list, number of topics and prior.  Either location
    must be new.  Returns ``k, doc_concentration`` with the model's topic words.
    """
    spark = docs.sparkSession
    for path in (model_path, comparison_path):
        if fs.exists(spark, path):
            raise FileExistsError(path)
    comparison, model = compare_topic_counts(docs, held_out, ks)
    comparison.coalesce(1).write.parquet(comparison_path)
    save_topic_model(model, model_path)
    prior = F.lit(float(model.settings["doc_concentration"])).alias("doc_concentration")
    return topic_words(model, 20).select(F.lit(model.k).alias("k"), prior, "topic", "rank", "term", "weight")


def describe_model(model: T.TopicModel, docs: DataFrame) -> DataFrame:
    """A reader's report of a model's topics over ``path, message_id, text`` documents."""
    scored = T.mixtures(model, model.features.transform(docs.select("path", "message_id", "text")))
    # Counts, examples and coherence each read the scored documents.
    scored = fs.written(scored.select("path", "message_id", "tokens", "mixture"), "scored-documents")
    return report_topics(scored, topic_words(model, 20))
