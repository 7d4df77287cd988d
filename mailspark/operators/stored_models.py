"""Topic models stored as tables: ``lda_models`` (settings) and ``model_weights``
(one row per model, topic and term).

These operators inspect and compare stored models with joins and
aggregations keyed by ``model_id``; a stored model that passes validation is
turned into a Spark ``LocalLDAModel`` for scoring.
"""

from __future__ import annotations

import json
import time

from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailspark.sources.models import UnusableModelError


MAX_STORED_MODELS = 10_000
# Vocabulary terms over all models that may be shipped to every executor.
MAX_BROADCAST_TERMS = 2_000_000


def model_vocabularies(models: DataFrame) -> DataFrame:
    """``model_id, vocabulary``, marked for broadcast only when its size is within bounds.

    Beyond ``MAX_STORED_MODELS`` models or ``MAX_BROADCAST_TERMS`` terms the
    list is joined with a shuffle instead.
    """
    vocab = models.select("model_id", "vocabulary")
    size = vocab.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("vocabulary")).alias("terms")).first()
    small = size["n"] <= MAX_STORED_MODELS and (size["terms"] or 0) <= MAX_BROADCAST_TERMS
    return F.broadcast(vocab) if small else vocab


def normalized_weights(weights: DataFrame) -> DataFrame:
    """Add ``share``: each weight over its topic's total weight."""
    totals = weights.groupBy("model_id", "topic").agg(F.sum("weight").alias("_total"))
    return weights.join(totals, ["model_id", "topic"]).withColumn("share", F.col("weight") / F.col("_total")).drop("_total")


def describe_stored_topics(weights: DataFrame, n: int = 20) -> DataFrame:
    """``model_id, topic, rank, term_id, weight``: heaviest terms per topic, normalized."""
    w = Window.partitionBy("model_id", "topic").orderBy(F.desc("share"), F.asc("term_id"))
    ranked = normalized_weights(weights).withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n)
    return ranked.withColumn("rank", (F.col("_n") - 1).cast("int")).select(
        "model_id", F.col("topic").cast("int"), "rank", F.col("term_id").cast("int"), F.col("share").alias("weight")
    )


def stored_topic_terms(weights: DataFrame, models: DataFrame, n: int = 20) -> DataFrame:
    """``describe_stored_topics`` plus ``term`` from the model's own vocabulary (null if absent)."""
    d = describe_stored_topics(weights, n)
    return d.join(model_vocabularies(models), "model_id", "left").select(
        "model_id", "topic", "rank", "term_id", F.try_element_at("vocabulary", F.col("term_id") + 1).alias("term"), "weight"
    )


def term_home_topics(weights: DataFrame, models: DataFrame) -> DataFrame:
    """``model_id, term_id, term, topic, share``: the topic where each term weighs most."""
    best = normalized_weights(weights).groupBy("model_id", "term_id").agg(
        F.max(F.struct(F.col("share"), (-F.col("topic")).alias("neg_topic"))).alias("b")
    )
    return best.join(model_vocabularies(models), "model_id", "left").select(
        "model_id",
        F.col("term_id").cast("int"),
        F.try_element_at("vocabulary", F.col("term_id") + 1).alias("term"),
        (-F.col("b.neg_topic")).cast("int").alias("topic"),
        F.col("b.share").alias("share"),
    )


def topic_vectors(weights: DataFrame) -> DataFrame:
    """``model_id, topic, vec``: normalized weights ordered by term id."""
    return (
        normalized_weights(weights)
        .groupBy("model_id", "topic")
        .agg(F.array_sort(F.collect_list(F.struct("term_id", "share"))).alias("ts"))
        .select("model_id", "topic", F.transform("ts", lambda x: x["share"]).alias("vec"))
    )


def topic_similarity(weights: DataFrame) -> DataFrame:
    """``model_id, topic_a, topic_b, cosine`` for each pair of topics of a model (k(k-1)/2 rows)."""
    v = topic_vectors(weights)
    a = v.select("model_id", F.col("topic").alias("topic_a"), F.col("vec").alias("va"))
    b = v.select("model_id", F.col("topic").alias("topic_b"), F.col("vec").alias("vb"))

    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda acc, z: acc + z)

    pairs = a.join(b, "model_id").where(F.col("topic_a") < F.col("topic_b"))
    cosine = dot(F.col("va"), F.col("vb")) / (F.sqrt(dot(F.col("va"), F.col("va"))) * F.sqrt(dot(F.col("vb"), F.col("vb"))))
    return pairs.select("model_id", F.col("topic_a").cast("int"), F.col("topic_b").cast("int"), cosine.alias("cosine"))


def topic_alignment(weights: DataFrame, models: DataFrame, top: int = 10) -> DataFrame:
    """``model_a, topic_a, model_b, topic_b, jaccard``: best match of each topic in every other model.

    Overlaps come from an equi-join on shared top words, so topic pairs with
    nothing in common are never formed; a topic with no overlap in a model
    maps to that model's lowest topic with Jaccard 0.  Only models with a
    vocabulary take part.
    """
    with_vocab = models.where(F.col("vocabulary").isNotNull()).select("model_id", "vocabulary")
    n_models = with_vocab.count()
    if n_models > MAX_STORED_MODELS:
        raise ValueError(f"{n_models} stored models; alignment broadcasts the model list and allows {MAX_STORED_MODELS}")
    w = Window.partitionBy("model_id", "topic").orderBy(F.desc("weight"), F.asc("term_id"))
    tops = (
        weights.join(F.broadcast(with_vocab), "model_id")
        .withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= top)
        .groupBy("model_id", "topic")
        .agg(F.array_distinct(F.collect_list(F.try_element_at("vocabulary", F.col("term_id") + 1))).alias("words"))
        .withColumn("n", F.size("words"))
    )
    wa = tops.select(F.col("model_id").alias("model_a"), F.col("topic").alias("topic_a"), F.col("n").alias("na"), F.explode("words").alias("word"))
    wb = tops.select(F.col("model_id").alias("model_b"), F.col("topic").alias("topic_b"), F.col("n").alias("nb"), F.explode("words").alias("word"))
    overlap = (
        wa.join(wb, "word")
        .where(F.col("model_a") != F.col("model_b"))
        .groupBy("model_a", "topic_a", "model_b", "topic_b", "na", "nb")
        .agg(F.count(F.lit(1)).alias("inter"))
        .withColumn("jaccard", F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter")))
    )
    best = overlap.groupBy("model_a", "topic_a", "model_b").agg(
        F.max(F.struct(F.col("jaccard"), (-F.col("topic_b")).alias("neg"))).alias("b")
    )
    lowest = tops.groupBy(F.col("model_id").alias("model_b")).agg(F.min("topic").alias("low"))
    rows = tops.select(F.col("model_id").alias("model_a"), F.col("topic").alias("topic_a")).join(
        F.broadcast(lowest), F.col("model_a") != F.col("model_b")
    )
    out = rows.join(best, ["model_a", "topic_a", "model_b"], "left")
    return out.select(
        "model_a",
        F.col("topic_a").cast("int"),
        "model_b",
        F.coalesce(-F.col("b.neg"), F.col("low")).cast("int").alias("topic_b"),
        F.coalesce(F.col("b.jaccard"), F.lit(0.0)).alias("jaccard"),
    )


def model_iteration_stats(models: DataFrame) -> DataFrame:
    """``model_id, iterations, total_s, mean_s, median_s, min_s, max_s, slowest_iteration``."""
    t = F.col("iteration_times")
    n = F.size(t)
    s = F.array_sort(t)
    total = F.aggregate(t, F.lit(0.0), lambda a, x: a + x)
    mid = F.floor(n / 2).cast("int")
    median = F.when(n % 2 == 1, F.get(s, mid)).otherwise((F.get(s, mid - 1) + F.get(s, mid)) / 2)
    has = n > 0
    return models.select(
        "model_id",
        n.cast("int").alias("iterations"),
        F.when(has, total).alias("total_s"),
        F.when(has, total / n).alias("mean_s"),
        F.when(has, median).alias("median_s"),
        F.when(has, F.array_min(t)).alias("min_s"),
        F.when(has, F.array_max(t)).alias("max_s"),
        F.when(has, F.array_position(t, F.array_max(t)).cast("int")).alias("slowest_iteration"),
    )


def validate_models(models: DataFrame, weights: DataFrame) -> DataFrame:
    """``model_id, k, vocab_size, cells, complete, has_vocabulary, priors_ok, usable``."""
    m = models.select("model_id", "k", "vocab_size", "vocabulary", "doc_concentration")
    shape = m.select("model_id", "k", "vocab_size")
    if shape.count() <= MAX_STORED_MODELS:
        shape = F.broadcast(shape)
    joined = weights.join(shape, "model_id")
    in_range = (F.col("topic") >= 0) & (F.col("topic") < F.col("k")) & (F.col("term_id") >= 0) & (F.col("term_id") < F.col("vocab_size"))
    per_model = joined.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(~in_range, 1)).alias("_outside"),
        F.countDistinct(F.when(in_range, F.struct("topic", "term_id"))).alias("_distinct"),
    )
    out = m.join(per_model, "model_id", "left")
    cells = F.coalesce(F.col("cells"), F.lit(0))
    expected = F.col("k").cast("long") * F.col("vocab_size").cast("long")
    complete = (cells == expected) & (F.coalesce(F.col("_outside"), F.lit(0)) == 0) & (F.coalesce(F.col("_distinct"), F.lit(0)) == expected)
    has_vocab = F.coalesce(F.col("vocabulary").isNotNull() & (F.size("vocabulary") == F.col("vocab_size")), F.lit(False))
    priors = F.coalesce(F.size("doc_concentration") == F.col("k"), F.lit(False))
    return out.select(
        "model_id",
        "k",
        "vocab_size",
        cells.cast("long").alias("cells"),
        complete.alias("complete"),
        has_vocab.alias("has_vocabulary"),
        priors.alias("priors_ok"),
        (complete & has_vocab & priors).alias("usable"),
    )


def default_model_id(models: DataFrame, k: int = 20) -> int:
    rows = models.where((F.col("k") == k) & F.col("vocabulary").isNotNull()).orderBy("model_id").select("model_id").limit(1).collect()
    if not rows:
        raise UnusableModelError(f"no stored model with k = {k} and a vocabulary")
    return int(rows[0].model_id)


def materialize_stored_model(
    spark: SparkSession, models: DataFrame, weights: DataFrame, model_id: int, path: str
) -> tuple[LocalLDAModel, dict]:
    """Validate a stored model and write it as a Spark ``LocalLDAModel`` at ``path``.

    The k x V matrix is bounded by the model's own size, which is checked
    before it is collected.  Returns the loaded model and its settings row.
    """
    check = validate_models(models.where(F.col("model_id") == model_id), weights.where(F.col("model_id") == model_id)).collect()
    if not check:
        raise UnusableModelError(f"no stored model {model_id}")
    if not check[0].usable:
        raise UnusableModelError(f"stored model {model_id} is not usable: {check[0].asDict()}")
    row = models.where(F.col("model_id") == model_id).first().asDict()
    k, v = int(row["k"]), int(row["vocab_size"])
    cells = weights.where(F.col("model_id") == model_id).select("topic", "term_id", "weight").collect()
    values = [0.0] * (k * v)
    for c in cells:
        values[int(c.topic) * v + int(c.term_id)] = float(c.weight)
    data = spark.createDataFrame(
        [(v, DenseMatrix(v, k, values, False), DenseVector(row["doc_concentration"]), float(row["topic_concentration"]), float(row["gamma_shape"]))],
        T.StructType(
            [
                T.StructField("vocabSize", T.IntegerType()),
                T.StructField("topicsMatrix", MatrixUDT()),
                T.StructField("docConcentration", VectorUDT()),
                T.StructField("topicConcentration", T.DoubleType()),
                T.StructField("gammaShape", T.DoubleType()),
            ]
        ),
    )
    params = {"k": k, "optimizer": row["optimizer"], "featuresCol": "features", "topicDistributionCol": "topicDistribution"}
    if row.get("seed") is not None:
        params["seed"] = int(row["seed"])
    metadata = {
        "class": "org.apache.spark.ml.clustering.LocalLDAModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"LDA_stored_{model_id}",
        "paramMap": params,
        "defaultParamMap": {},
    }
    spark.createDataFrame([(json.dumps(metadata),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    data.coalesce(1).write.parquet(f"{path}/data")
    return LocalLDAModel.load(path), row


# Reference SQL (DuckDB) for the stored-model queries, used by the tests.
_NORMALIZED_WEIGHTS_SQL = """
  SELECT model_id, topic, term_id, weight / sum(weight) OVER (PARTITION BY model_id, topic) AS share
  FROM model_weights
"""

DESCRIBE_STORED_TOPICS_SQL = f"""
WITH n AS ({_NORMALIZED_WEIGHTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY model_id, topic ORDER BY share DESC, term_id) - 1 AS rank FROM n)
SELECT model_id, CAST(topic AS INTEGER) AS topic, CAST(rank AS INTEGER) AS rank, CAST(term_id AS INTEGER) AS term_id,
       share AS weight
FROM r WHERE rank < 20
"""

STORED_TOPIC_TERMS_SQL = f"""
WITH d AS ({DESCRIBE_STORED_TOPICS_SQL})
SELECT d.model_id, d.topic, d.rank, d.term_id, m.vocabulary[d.term_id + 1] AS term, d.weight
FROM d LEFT JOIN lda_models m USING (model_id)
"""

TERM_HOME_TOPICS_SQL = f"""
WITH n AS ({_NORMALIZED_WEIGHTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY model_id, term_id ORDER BY share DESC, topic) AS rn FROM n)
SELECT r.model_id, CAST(r.term_id AS INTEGER) AS term_id, m.vocabulary[r.term_id + 1] AS term,
       CAST(r.topic AS INTEGER) AS topic, r.share
FROM r LEFT JOIN lda_models m USING (model_id) WHERE rn = 1
"""

TOPIC_SIMILARITY_SQL = f"""
WITH n AS ({_NORMALIZED_WEIGHTS_SQL}),
norms AS (SELECT model_id, topic, sqrt(sum(share * share)) AS nrm FROM n GROUP BY model_id, topic),
dots AS (
  SELECT a.model_id, a.topic AS topic_a, b.topic AS topic_b, sum(a.share * b.share) AS dot
  FROM n a JOIN n b ON a.model_id = b.model_id AND a.term_id = b.term_id AND a.topic < b.topic
  GROUP BY a.model_id, a.topic, b.topic)
SELECT d.model_id, CAST(topic_a AS INTEGER) AS topic_a, CAST(topic_b AS INTEGER) AS topic_b,
       dot / (na.nrm * nb.nrm) AS cosine
FROM dots d
JOIN norms na ON na.model_id = d.model_id AND na.topic = d.topic_a
JOIN norms nb ON nb.model_id = d.model_id AND nb.topic = d.topic_b
"""

MODEL_ITERATION_STATS_SQL = """
SELECT model_id,
       CAST(len(iteration_times) AS INTEGER) AS iterations,
       CASE WHEN len(iteration_times) > 0 THEN list_sum(iteration_times) END AS total_s,
       CASE WHEN len(iteration_times) > 0 THEN list_avg(iteration_times) END AS mean_s,
       CASE WHEN len(iteration_times) > 0 THEN list_aggregate(iteration_times, 'median') END AS median_s,
       CASE WHEN len(iteration_times) > 0 THEN list_min(iteration_times) END AS min_s,
       CASE WHEN len(iteration_times) > 0 THEN list_max(iteration_times) END AS max_s,
       CASE WHEN len(iteration_times) > 0
            THEN CAST(list_position(iteration_times, list_max(iteration_times)) AS INTEGER) END AS slowest_iteration
FROM lda_models
"""

VALIDATE_MODELS_SQL = """
WITH c AS (
  SELECT w.model_id, count(*) AS cells,
         count(*) FILTER (WHERE NOT (w.topic >= 0 AND w.topic < m.k AND w.term_id >= 0 AND w.term_id < m.vocab_size)) AS outside,
         count(DISTINCT (w.topic, w.term_id)) FILTER (WHERE w.topic >= 0 AND w.topic < m.k AND w.term_id >= 0 AND w.term_id < m.vocab_size) AS inside
  FROM model_weights w JOIN lda_models m USING (model_id) GROUP BY w.model_id),
f AS (
  SELECT m.model_id, m.k, m.vocab_size, coalesce(c.cells, 0) AS cells,
         coalesce(c.cells, 0) = m.k * m.vocab_size AND coalesce(c.outside, 0) = 0
           AND coalesce(c.inside, 0) = m.k * m.vocab_size AS complete,
         coalesce(m.vocabulary IS NOT NULL AND len(m.vocabulary) = m.vocab_size, false) AS has_vocabulary,
         coalesce(len(m.doc_concentration) = m.k, false) AS priors_ok
  FROM lda_models m LEFT JOIN c USING (model_id))
SELECT model_id, k, vocab_size, cells, complete, has_vocabulary, priors_ok,
       complete AND has_vocabulary AND priors_ok AS usable
FROM f
"""
