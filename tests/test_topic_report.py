"""Topic reports, and the choice of the number of topics."""

import math
from collections import defaultdict

import pytest

from mailspark.functions.stopwords import ENGLISH_STOP_WORDS
from mailspark.operators import topic_report
from mailspark.plans import tables, training
from mailspark.plans import queries as Q
from mailspark.sources import models
from tests import brute


def test_report_of_scored_documents(spark):
    # Made-up documents: b and c are copies of one message, and e has no vocabulary term.
    rows = [
        ("a", "m1", ["gas", "oil", "gas"], [0.75, 0.25]), ("c", "m2", ["gas", "law"], [0.5, 0.5]), ("b", "m2", ["gas", "law"], [0.5, 0.5]),
        ("d", None, ["law", "court"], [0.25, 0.75]), ("e", None, ["other"], [0.0, 0.0]), ("f", None, ["law"], [0.25, 0.75]),
    ]
    scored = spark.createDataFrame(rows, "path string, message_id string, tokens array<string>, mixture array<double>")
    terms = [["gas", "oil", "law"], ["law", "court", "gas"], ["oil", "court"]]
    words = spark.createDataFrame([(t, i, w) for t, ws in enumerate(terms) for i, w in enumerate(ws)], "topic int, rank int, term string")
    got = {r.topic: r for r in topic_report.report_topics(scored, words).collect()}
    assert {t: r.terms for t, r in got.items()} == dict(enumerate(terms))
    # Equal shares lead to the lower topic.
    assert [got[t].documents for t in range(3)] == [3, 2, 0]
    assert [got[t].examples for t in range(3)] == [["a", "b", "d"], ["d", "f", "b"], []]
    for t, ws in enumerate(terms):
        held = [set(r[2]) for r in rows]
        pairs = [(a, b) for i, a in enumerate(ws) for b in ws[i + 1 :]]
        expected = sum(math.log((sum({a, b} <= h for h in held) + 1) / sum(a in h for h in held)) for a, b in pairs) / len(pairs)
        assert got[t].coherence == pytest.approx(expected)


def test_term_pairs_of_long_documents(spark):
    # Made-up documents of 40,000 different words, three of which belong to the topic.  Were every
    # word to carry all others along, this would take billions of steps.
    rows = [([f"word{i}" for i in range(40000)] + ["gas", "oil", "gas", "law"],)] * 8 + [(["gas"],), ([],)]
    terms = spark.createDataFrame([(0, 0, "gas"), (0, 1, "oil"), (0, 2, "court")], "topic int, rank int, term string")
    counts = topic_report.term_pair_counts(spark.createDataFrame(rows, "tokens array<string>"), terms)
    assert {(r.a, r.b): r.documents for r in counts.collect()} == {("gas", "gas"): 9, ("gas", "oil"): 8, ("oil", "oil"): 8}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" in plan[plan.index("Generate explode") :]


def test_topic_report_of_the_archive(spark, sf0001):
    report = {r.topic: r for r in Q.topic_report(spark, sf0001).collect()}
    labels = [r for r in Q.label_training_mail(spark, sf0001).collect() if r.topic is not None]
    assert sorted(report) == list(range(20)) and sum(r.documents for r in report.values()) == len(labels)
    words = {}
    for r in Q.train_topic_model(spark, sf0001).orderBy("topic", "rank").collect():
        words.setdefault(r.topic, []).append(r.term)
    held = [set(r.tokens) for r in Q.remove_stop_words(spark, sf0001).collect()]
    for topic, r in report.items():
        assert r.terms == words[topic][:10] and len(set(r.examples)) == 3
        pairs = [(a, b) for i, a in enumerate(r.terms) for b in r.terms[i + 1 :]]
        assert r.coherence == pytest.approx(sum(math.log((sum({a, b} <= h for h in held) + 1) / sum(a in h for h in held)) for a, b in pairs) / 45)


def _shift(p, q):
    return sum(a * math.log2(2 * a / (a + b)) / 2 for x, y in ((p, q), (q, p)) for a, b in zip(x, y) if a)


def test_model_fit_by_month(spark, odd_dir):
    got = {r.month: r for r in Q.check_model_fit(spark, odd_dir).collect()}
    labels = {r.path: r for r in Q.score_holdout_mail(spark, odd_dir).collect()}
    sent = {r.path: r for r in tables.dated_emails(spark, odd_dir, name="holdout_files").select("path", "body", "sent_at").collect()}
    vocabulary, stop = set(Q.trained_model(spark, odd_dir).vocabulary), {w.lower() for w in ENGLISH_STOP_WORDS}
    mixtures, months = defaultdict(dict), defaultdict(list)
    for r in Q.infer_topics(spark, odd_dir).collect():
        mixtures[r.path][r.topic] = r.probability
    means = [r.mixture for r in Q._training_mixtures(spark, odd_dir).select("mixture").collect() if max(r.mixture) > 0]
    usual = [sum(m[t] for m in means) / len(means) for t in range(20)]
    for path, r in sent.items():
        months[r.sent_at and f"{r.sent_at:%Y-%m}"].append(path)
    assert got.keys() == months.keys() and set(sent) == set(labels)
    for month, paths in months.items():
        words = [[t for t in brute.tokenize(sent[p].body) if t not in stop] for p in paths]
        known, total = sum(t in vocabulary for ws in words for t in ws), sum(map(len, words))
        r = got[month]
        assert r.documents == len(paths) and r.coverage == (pytest.approx(known / total) if total else None)
        assert r.unlabelled == pytest.approx(sum(labels[p].topic is None for p in paths) / len(paths))
        mixed = [mixtures[p] for p in paths if labels[p].topic is not None]
        assert r.topic_shift == (pytest.approx(_shift([sum(m[t] for m in mixed) / len(mixed) for t in range(20)], usual), abs=1e-9) if mixed else None)


def test_tuning_saves_the_best_model(spark, sf0001, tmp_path):
    docs, held = tables.documents(spark, sf0001), tables.documents(spark, sf0001, "holdout_files")
    where = str(tmp_path / "model"), str(tmp_path / "comparison")
    rows = training.tune_topic_model(docs, held, *where, ks=(3, 5)).collect()
    compared = {r.k: r for r in spark.read.parquet(where[1]).collect()}
    best = min(compared.values(), key=lambda r: (r.log_perplexity, r.k)).k
    assert sorted(compared) == [3, 5] and [k for k, r in compared.items() if r.best] == [best]
    assert {(r.k, r.doc_concentration) for r in rows} == {(best, 50 / best + 1)}
    assert sorted((r.topic, r["rank"]) for r in rows) == [(t, i) for t in range(best) for i in range(20)]
    saved = models.load_topic_model(spark, where[0])
    assert saved.k == best and saved.settings["doc_concentration"] == 50 / best + 1
    vocabulary = {r.term for r in Q.build_vocabulary(spark, sf0001).collect()}
    assert set(saved.vocabulary) == vocabulary and {r.term for r in rows} <= vocabulary
    with pytest.raises(FileExistsError):
        training.tune_topic_model(docs, held, *where, ks=(3,))


def test_fits_with_other_topic_counts_share_their_vectors(spark, monkeypatch):
    # Made-up documents about two subjects.
    rows = [(f"d{i:02d}", ("gas oil power pipeline " if i % 2 else "court judge law contract ") * 9) for i in range(24)]
    docs, calls = spark.createDataFrame(rows, "path string, text string"), []
    monkeypatch.setitem(training.T.DEFAULT_SETTINGS, "max_iter", 3)
    monkeypatch.setitem(training.T.DEFAULT_SETTINGS, "partitions", 2)
    build = training.build_vocabulary
    monkeypatch.setattr(training, "build_vocabulary", lambda *args: calls.append(1) or build(*args))
    compared, kept = training.compare_topic_counts(docs, docs, ks=(2, 3))
    assert len(calls) == 1
    got = {r.k: r for r in compared.collect()}
    for k in (2, 3):
        alone, _ = training.train_topic_model(docs, settings={"k": k})
        _, tokens, value = training.perplexity(alone, docs)
        assert got[k].tokens == tokens == 24 * 36 and got[k].log_perplexity == pytest.approx(value, rel=1e-9)


def _write_tree(root, messages):
    for i, (subject, body) in enumerate(messages):
        folder = root / "maildir" / f"user{i % 3}" / "inbox"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{i}.").write_bytes(f"Message-ID: <{i}@mail.example>\r\nSubject: {subject}\r\n\r\n{body}\r\n".encode())
    return str(root / "maildir")
