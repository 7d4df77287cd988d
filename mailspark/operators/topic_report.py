"""A description of each topic for a reader: terms, coverage, typical messages, coherence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailspark.operators.topics import dominant_topic
from mailspark.sources import fs


def term_pair_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``topic, a, b, documents``: how many documents hold both of two terms of a topic.

    ``docs`` has ``tokens`` and ``terms`` has ``topic, rank, term``.  ``a`` comes
    before ``b`` in the topic, or is the same term.  Pairs that never meet have
    no row.  Every topic has few terms, so its pairs are broadcast, and counts
    combine before the shuffle.  Documents keep only these terms before they are
    taken apart: each term carries the others along, which for whole texts
    would be the square of their length.
    """
    later = terms.select("topic", F.col("rank").alias("later"), F.col("term").alias("b"))
    pairs = terms.join(later, "topic").where("later >= rank").groupBy(F.col("term").alias("a")).agg(F.collect_list(F.struct("topic", "b")).alias("pairs"))
    wanted = terms.agg(F.collect_set("term").alias("wanted"))
    held = docs.crossJoin(F.broadcast(wanted)).select(F.array_intersect("tokens", "wanted").alias("held")).select("held", F.explode("held").alias("a"))
    met = held.join(F.broadcast(pairs), "a").select("a", F.explode(F.filter("pairs", lambda p: F.array_contains("held", p["b"]))).alias("p"))
    return met.groupBy("p.topic", "a", "p.b").agg(F.count(F.lit(1)).alias("documents"))


def topic_coherence(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``topic, coherence``: the mean of ln((D(a, b) + 1) / D(a)) over the pairs of a topic's terms.

    ``D`` counts documents.  It nears 0 when terms keep company and falls as
    they avoid each other.
    """
    # Few rows that take a pass over all documents, and are needed twice.
    counts = fs.written(term_pair_counts(docs, terms), "term-pairs")
    alone = counts.where("a = b").select("topic", "a", F.col("documents").alias("alone"))
    later = terms.select("topic", F.col("rank").alias("later"), F.col("term").alias("b"))
    pairs = terms.withColumnRenamed("term", "a").join(later, "topic").where("later > rank")
    known = pairs.join(counts, ["topic", "a", "b"], "left").join(alone, ["topic", "a"])
    return known.groupBy("topic").agg(F.avg(F.log((F.coalesce("documents", F.lit(0)) + 1) / F.col("alone"))).alias("coherence"))


def typical_documents(scored: DataFrame, n: int = 3) -> DataFrame:
    """``topic, examples``: the paths of the ``n`` documents with the most of each topic.

    Copies with one ``message_id`` count once, under their smallest path, and
    documents without a topic don't count.  Ties go to the smaller path.
    """
    message = F.struct("message_id", F.when(F.col("message_id").isNull(), F.col("path")).alias("own"))
    one = scored.where(F.array_max("mixture") > 0).groupBy(message.alias("message")).agg(F.min("path").alias("path"), F.min_by("mixture", "path").alias("mixture"))
    shares = one.select("path", F.posexplode("mixture").alias("topic", "share"))
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("share"), "path"))
    best = shares.withColumn("place", place).where(F.col("place") <= n)
    return best.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "path"))), lambda e: e["path"]).alias("examples"))


def report_topics(scored: DataFrame, topic_words: DataFrame, n_terms: int = 10, n_examples: int = 3) -> DataFrame:
    """``topic, terms, documents, examples, coherence``: one row per topic of ``topic_words``.

    ``scored`` has ``path, message_id, tokens, mixture`` of the documents to
    describe the topics by.  A topic that leads in no document has a count of 0.
    """
    terms = topic_words.where(F.col("rank") < n_terms).select("topic", "rank", "term")
    named = terms.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda e: e["term"]).alias("terms"))
    led = dominant_topic(scored).where("topic is not null").groupBy("topic").agg(F.count(F.lit(1)).alias("documents"))
    out = named
    for part in (led, typical_documents(scored, n_examples), topic_coherence(scored, terms)):
        out = out.join(part, "topic", "left")
    return out.select("topic", "terms", F.coalesce("documents", F.lit(0)).alias("documents"), F.coalesce("examples", F.array().cast("array<string>")).alias("examples"), "coherence")
