"""Whether a saved topic model still fits newly arriving mail."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailspark.functions.dates import utc_month
from mailspark.operators.topics import TopicModel, mixtures


def mean_mixture(k: int) -> Column:
    """The mean of each topic's share over the documents that have a topic; null without any."""
    has = F.array_max("mixture") > 0
    means = F.array(*(F.avg(F.when(has, F.get("mixture", F.lit(i)))) for i in range(k)))
    return F.when(F.count_if(has) > 0, means)


def divergence(p: Column, q: Column) -> Column:
    """The Jensen-Shannon divergence of two distributions in bits, from 0 to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, t: s + t)))


def monthly_fit(model: TopicModel, training: DataFrame, arriving: DataFrame) -> DataFrame:
    """``month, documents, coverage, unlabelled, topic_shift``: one row per month of sending.

    ``training`` has ``text``, ``arriving`` also ``sent_at``; mail without it has
    the month null.  ``coverage`` is the share of words, stop words aside,
    that the vocabulary knows, ``unlabelled`` the share of messages without any
    such word, and ``topic_shift`` the divergence of the month's mean topic
    mixture from that of the training mail.  The model is applied as it was
    saved.  ``coverage`` is null for a month without words, ``topic_shift`` for
    one without a message that has a topic.
    """
    usual = mixtures(model, model.features.transform(training.select("text"))).agg(mean_mixture(model.k).alias("m")).first().m
    scored = mixtures(model, model.features.transform(arriving.select("text", utc_month(F.col("sent_at")).alias("month"))))
    known = F.aggregate(vector_to_array("features"), F.lit(0.0), lambda s, n: s + n)
    # One aggregation by month; only a few numbers per topic are shuffled.
    months = scored.withColumn("known", known).groupBy("month").agg(
        F.count(F.lit(1)).alias("documents"),
        F.try_divide(F.sum("known"), F.sum(F.size("tokens"))).alias("coverage"),
        F.avg((F.col("known") == 0).cast("int")).alias("unlabelled"),
        mean_mixture(model.k).alias("mean"),
    )
    expected = F.lit(usual).cast("array<double>") if usual else F.lit(None).cast("array<double>")
    return months.select("month", "documents", "coverage", "unlabelled", divergence(F.col("mean"), expected).alias("topic_shift"))
