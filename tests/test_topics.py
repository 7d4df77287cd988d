import math

import numpy as np
from pyspark.sql import functions as F

from mailspark.operators import topics as T
from mailspark.operators.text import TextFeatures, count_vectorize
from mailspark.plans import queries as Q
from mailspark.plans import training
from mailspark.sources import models


def test_planted_topics_are_recovered(spark):
    # Made-up documents: even ids about energy, odd ids about law.
    rows = [
        (f"d{i:02d}", " ".join(["gas oil power pipeline"] * 25) if i % 2 == 0 else " ".join(["court judge law contract"] * 25))
        for i in range(40)
    ]
    docs = spark.createDataFrame(rows, "path string, text string").coalesce(1)
    model, vectors = training.fit_topic_model(docs, {"k": 2, "vocab_size": 8, "partitions": 1})
    words = training.topic_words(model, 4).collect()
    sets = {}
    for r in words:
        sets.setdefault(r.topic, set()).add(r.term)
    assert sorted(map(sorted, sets.values())) == [sorted("court judge law contract".split()), sorted("gas oil power pipeline".split())]
    labelled = T.dominant_topic(T.mixtures(model, vectors)).collect()
    assert min(r.probability for r in labelled) > 0.8
    vectors.unpersist()


def test_em_fit_keeps_every_token(spark, sf0001, tmp_dir):
    matrix = Q.fit_lda_em(spark, sf0001)
    vocab = {r.term_id: r.term_count for r in Q.build_vocabulary(spark, sf0001).collect()}
    sums = {r.term_id: r.s for r in matrix.groupBy("term_id").agg(F.sum("weight").alias("s")).collect()}
    assert set(sums) == set(vocab)
    for t, c in vocab.items():
        assert abs(sums[t] - c) <= 1e-6 * c
    assert matrix.where("weight < 0").count() == 0
    assert matrix.select("topic").distinct().count() == 20


def test_topic_words_laws(spark, sf0001):
    rows = Q.train_topic_model(spark, sf0001).collect()
    assert len(rows) == 400
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    for rs in by_topic.values():
        rs.sort(key=lambda r: r.rank)
        ws = [r.weight for r in rs]
        assert all(0 < w < 1 for w in ws) and ws == sorted(ws, reverse=True) and sum(ws) <= 1 + 1e-9
        assert len({r.term for r in rs}) == 20


def test_mixtures_and_labels(spark, sf0001):
    mix = Q.infer_topics(spark, sf0001).groupBy("path").agg(F.sum("probability").alias("s"), F.count("*").alias("n"), F.min("probability").alias("lo"))
    for r in mix.collect():
        assert r.n == 20 and r.lo >= 0 and (abs(r.s - 1) < 1e-9 or r.s == 0)
    labels = {r.path: r for r in Q.label_documents(spark, sf0001).collect()}
    zero = {r.path for r in mix.collect() if r.s == 0}
    for p, r in labels.items():
        if p in zero:
            assert r.topic is None and r.probability is None and r.terms is None
        else:
            assert r.probability >= 0.05 and len(r.terms) == 5
    # Scoring one document alone gives the same mixture as scoring it with the others.
    model = Q.trained_model(spark, sf0001)
    docs = Q._holdout_docs(spark, sf0001)
    one = docs.limit(1)
    alone = {r.path: r.mixture for r in training.score_documents(model, one).collect()}
    together = {r.path: r.mixture for r in training.score_documents(model, docs).collect()}
    for p, m in alone.items():
        assert max(abs(a - b) for a, b in zip(m, together[p])) < 1e-12


def test_save_refuses_overwrite_and_round_trips(spark, sf0001, tmp_dir):
    model = Q.trained_model(spark, sf0001)
    path = f"{tmp_dir}/m"
    models.save_topic_model(model, path)
    try:
        models.save_topic_model(model, path)
        raise AssertionError("overwrite was not refused")
    except FileExistsError:
        pass
    a = models.load_topic_model(spark, path)
    b = models.load_topic_model(spark, path)
    assert a.vocabulary == model.vocabulary and a.settings["k"] == 20
    docs = Q._holdout_docs(spark, sf0001)
    ma = {r.path: r.mixture for r in training.score_documents(a, docs).collect()}
    mb = {r.path: r.mixture for r in training.score_documents(b, docs).collect()}
    assert ma == mb


def test_model_without_vocabulary_is_refused(spark, sf0001, tmp_dir):
    import pytest

    from mailspark.operators.stored_models import materialize_stored_model
    from mailspark.sources.models import UnusableModelError

    m = spark.read.parquet(f"{sf0001}/lda_models.parquet")
    w = spark.read.parquet(f"{sf0001}/model_weights.parquet")
    no_vocab = m.where("vocabulary is null").first().model_id
    with pytest.raises(UnusableModelError):
        materialize_stored_model(spark, m, w, no_vocab, f"{tmp_dir}/x")
    got = Q.score_with_saved_model(spark, sf0001).groupBy("path").agg(F.sum("probability").alias("s")).collect()
    assert got and all(abs(r.s - 1) < 1e-9 or r.s == 0 for r in got)


def test_holdout_perplexity_is_finite(spark, sf0001):
    r = Q.holdout_perplexity(spark, sf0001).first()
    assert r.documents > 0 and r.tokens > 0 and math.isfinite(r.log_perplexity) and r.log_perplexity > 0


def test_a_round_of_the_fit_follows_the_formula():
    """Each word of a made-up block is shared out by itself, as the formula says."""
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 3, (6, 5)).astype("float32")
    block = next(T._first_blocks(4, 42)(0, iter([(c,) for c in counts])))
    assert np.allclose(block[1].sum(axis=1), counts.sum(axis=1)) and np.allclose(block[2].sum(axis=1), counts.sum(axis=0))
    alpha, eta, terms = 3.5, 1.1, block[2] + rng.random((5, 4))
    by_doc, by_term = np.zeros((6, 4)), np.zeros((5, 4))
    for d in range(6):
        for w in range(5):
            p = [(block[1][d, t] + alpha - 1) * (terms[w, t] + eta - 1) / (terms[:, t].sum() + 5 * (eta - 1)) for t in range(4)]
            by_doc[d] += counts[d, w] * np.array(p) / sum(p)
            by_term[w] += counts[d, w] * np.array(p) / sum(p)
    _, docs_now, terms_now = T._next_block(terms, alpha, eta)(block)
    assert np.allclose(docs_now, by_doc) and np.allclose(terms_now, by_term)


def test_a_fit_loses_no_word_and_repeats_itself(spark):
    """Made-up documents of three words."""
    docs = spark.createDataFrame([(f"d{i}", ["red", "blue", "green"][i % 3 :] * 2) for i in range(60)], "path string, tokens array<string>")
    vectors = count_vectorize(docs, ["red", "blue", "green"])
    model = T.fit_lda(vectors, k=2, max_iter=12, partitions=2)
    again = T.fit_lda(vectors, k=2, max_iter=12, partitions=2)
    matrix = model.topicsMatrix().toArray()
    assert np.allclose(matrix.sum(axis=1), [40, 80, 120]) and np.array_equal(matrix, again.topicsMatrix().toArray())


def test_mailbox_mixtures_are_means_and_score_each_message_once(spark, sf0001, capsys):
    got = Q.topic_mixture_by_mailbox(spark, sf0001)
    boxes = {}
    for r in Q._training_mixtures(spark, sf0001, keep=("user_name",)).select("user_name", "mixture").collect():
        if max(r.mixture) > 0:
            boxes.setdefault(r.user_name, []).append(r.mixture)
    want = {(u, t): (len(m), mean) for u, m in boxes.items() for t, mean in enumerate(np.mean(m, axis=0))}
    rows = {(r.user_name, r.topic): (r.documents, r.mean_probability) for r in got.collect()}
    assert rows.keys() == want.keys()
    assert all(rows[k][0] == n and math.isclose(rows[k][1], mean, rel_tol=1e-9) for k, (n, mean) in want.items())
    capsys.readouterr()
    got.explain(extended=True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "UDF(" in plan and "array_max(UDF(" not in plan
