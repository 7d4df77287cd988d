import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mailspark.operators import neighbors
from mailspark.operators.neighbors import nearest_by_cosine
from mailspark.plans import queries as Q


def _brute(queries, corpus, k):
    """All pairs in plain Python: cosine of each query with each corpus row."""

    def unit(v):
        n = math.sqrt(sum(x * x for x in v))
        return None if n == 0 else [x / n for x in v]

    corpus_units = [(key, unit(v)) for key, v in corpus]
    out = {}
    for qk, qv in queries:
        qu = unit(qv)
        if qu is None:
            continue
        scored = [(min(1.0, max(0.0, sum(a * b for a, b in zip(qu, cu)))), ck) for ck, cu in corpus_units if cu is not None]
        scored.sort(key=lambda t: (-t[0], t[1]))
        out[qk] = scored[:k]
    return out


def _check(spark, queries, corpus, k, **kw):
    schema = "path string, mixture array<double>"
    got = nearest_by_cosine(spark.createDataFrame(queries, schema), spark.createDataFrame(corpus, schema), k=k, **kw).collect()
    expected = _brute(queries, corpus, k)
    by_query = {}
    for r in got:
        by_query.setdefault(r.key, []).append(r)
    assert set(by_query) == {q for q, v in expected.items() if v}
    for qk, rows in by_query.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(len(rows)))
        want = expected[qk]
        assert len(rows) == len(want)
        for r, (sim, ck) in zip(rows, want):
            assert abs(r.similarity - sim) < 1e-9
        # Paths must agree except where similarities tie to rounding.
        for r, (sim, ck) in zip(rows, want):
            if r.similar_key != ck:
                alt = [s for s, c in want if c == r.similar_key]
                assert alt and abs(alt[0] - sim) < 1e-9
        assert all(0.0 <= r.similarity <= 1.0 for r in rows)
        assert all(a.similarity >= b.similarity for a, b in zip(rows, rows[1:]))


def test_small_cases_with_copies_zeros_and_ties(spark):
    # Made-up mixtures: copies of one vector under several keys, a zero vector,
    # a scaled copy (same direction) and a query with no match better than others.
    corpus = [
        ("t05", [0.5, 0.5, 0.0]),
        ("t01", [0.5, 0.5, 0.0]),
        ("t03", [0.5, 0.5, 0.0]),
        ("t02", [1.0, 1.0, 0.0]),
        ("t04", [0.0, 0.0, 0.0]),
        ("t06", [0.0, 0.0, 1.0]),
        ("t07", [0.2, 0.3, 0.5]),
        ("t00", [0.5, 0.5, 0.0]),
        ("t08", [0.5, 0.5, 0.0]),
        ("t09", [0.9, 0.05, 0.05]),
    ]
    queries = [
        ("h1", [0.5, 0.5, 0.0]),
        ("h2", [0.0, 0.0, 0.0]),
        ("h3", [0.1, 0.1, 0.8]),
        ("h4", [1.0, 0.0, 0.0]),
    ]
    _check(spark, queries, corpus, 5)
    _check(spark, queries, corpus, 5, max_cells=1)
    _check(spark, queries, corpus, 3, max_cells=4)


def test_fewer_corpus_rows_than_k(spark):
    corpus = [("a", [1.0, 0.0]), ("b", [0.3, 0.7]), ("z", [0.0, 0.0])]
    _check(spark, [("q", [0.5, 0.5])], corpus, 5)


def test_empty_corpus(spark):
    schema = "path string, mixture array<double>"
    out = nearest_by_cosine(spark.createDataFrame([("q", [1.0])], schema), spark.createDataFrame([("z", [0.0])], schema))
    assert out.count() == 0


@pytest.mark.parametrize("alpha", [0.05, 1.0])
def test_random_mixtures_match_brute_force(spark, alpha):
    # Made-up Dirichlet mixtures: sparse ones (alpha 0.05) cluster near corners,
    # flat ones spread out, and a block of copies forms one hot vector.
    rng = np.random.default_rng(3)
    train = rng.dirichlet([alpha] * 20, size=600)
    hot = train[0]
    corpus = [(f"t{i:04d}", list(map(float, v))) for i, v in enumerate(train)]
    corpus += [(f"c{i:04d}", list(map(float, hot))) for i in range(150)]
    held = rng.dirichlet([alpha] * 20, size=60)
    queries = [(f"h{i:03d}", list(map(float, v))) for i, v in enumerate(held)] + [("hot", list(map(float, hot)))]
    _check(spark, queries, corpus, 5)


def test_plan_has_no_cartesian_product(spark):
    rng = np.random.default_rng(5)
    schema = "path string, mixture array<double>"
    corpus = spark.createDataFrame([(f"t{i}", list(map(float, v))) for i, v in enumerate(rng.dirichlet([0.1] * 5, 200))], schema)
    queries = spark.createDataFrame([(f"h{i}", list(map(float, v))) for i, v in enumerate(rng.dirichlet([0.1] * 5, 20))], schema)
    plan = nearest_by_cosine(queries, corpus)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_similar_messages_matches_brute_force(spark, sf0001):
    got = Q.similar_messages(spark, sf0001)
    assert got.columns == ["path", "rank", "similar_path", "similarity"]
    model = Q.trained_model(spark, sf0001)
    from mailspark.plans import training

    held = [(r.path, list(r.mixture)) for r in training.score_documents(model, Q._holdout_docs(spark, sf0001)).collect()]
    train = [(r.path, list(r.mixture)) for r in Q._training_mixtures(spark, sf0001).select("path", "mixture").collect()]
    expected = _brute(held, train, 5)
    rows = got.orderBy("path", "rank").collect()
    by_path = {}
    for r in rows:
        by_path.setdefault(r.path, []).append(r)
    assert set(by_path) == {p for p, v in expected.items() if v}
    for p, rs in by_path.items():
        assert [r.rank for r in rs] == list(range(len(expected[p])))
        for r, (sim, ck) in zip(rs, expected[p]):
            assert abs(r.similarity - sim) < 1e-9
    assert got.where(F.col("similarity") > 1).count() == 0


def test_few_cells_find_nearly_all(spark):
    """Clustered made-up mixtures: five rows each, never better than the exact ones, nine in ten as good."""
    rng = np.random.default_rng(5)
    peaks = rng.dirichlet([0.3] * 20, 40)
    rows = [(f"c{i}", [float(x) for x in rng.dirichlet(peaks[i % 40] * 60 + 0.1)]) for i in range(2000)]
    schema = "path string, mixture array<double>"
    corpus, queries = spark.createDataFrame(rows[200:], schema), spark.createDataFrame(rows[:200], schema)
    exact = {(r.key, r.rank): r.similarity for r in nearest_by_cosine(queries, corpus).collect()}
    found = nearest_by_cosine(queries, corpus, probes=8).collect()
    assert {(r.key, r.rank) for r in found} == set(exact)
    assert all(r.similarity <= exact[r.key, r.rank] + 1e-9 for r in found)
    assert sum(r.similarity >= exact[r.key, 4] - 1e-9 for r in found) >= 0.9 * len(found)
    # One cell may hold fewer than five members; then more are searched.
    assert len(nearest_by_cosine(queries, corpus.limit(40), probes=1).collect()) == 1000


def test_vectors_in_a_narrow_cone_are_searched_in_few_cells_and_blocks(spark, monkeypatch):
    """Made-up mixtures that lie close together, so that a cell's radius rules out nearly no other cell."""
    rng = np.random.default_rng(8)
    centres = rng.dirichlet([10.0] * 20, 60)
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    visits = neighbors._visits(centres, np.full(60, 0.3), np.full(60, 9), 5)
    found = pd.concat(visits(iter([pd.DataFrame({"key": ["a", "b"], "u": list(centres[:2])})])))
    assert found.groupby("key").size().tolist() == [16, 16]
    monkeypatch.setattr(neighbors, "_BLOCK_MEMBERS", 50)
    monkeypatch.setattr(neighbors, "_BLOCK_QUERIES", 30)
    rows = [(f"r{i:03d}", [float(x) for x in v]) for i, v in enumerate(rng.dirichlet([10.0] * 20, 700))]
    _check(spark, rows[:70], rows[70:], 5)
    _check(spark, rows[:70], rows[70:], 5, max_cells=3)


def test_vectors_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def vector(i):
        made.add(1)
        return [1.0, float(i)]

    ids = spark.range(40)
    queries, corpus = (x.select(F.col("id").cast("string").alias("path"), vector("id").alias("mixture")) for x in (ids.where("id < 10"), ids))
    assert nearest_by_cosine(queries, corpus, k=2).count() == 20
    assert made.value == 50
