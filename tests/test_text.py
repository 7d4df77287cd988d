from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from mailspark.functions.stopwords import ENGLISH_STOP_WORDS
from mailspark.operators import sketches, text
from mailspark.plans import queries as Q
from tests import brute


def _training_docs(d):
    rows = duckdb.sql(f"select path, modified, length, content from '{d}/mail_files.parquet'").fetchall()
    docs = {}
    for r in brute.current(rows):
        if r[2] == 0 or brute.hidden(r[0]):
            continue
        p = brute.parse(r[0], bytes(r[3]))
        if p["parse_ok"]:
            docs[r[0]] = p
    return docs


def _stopped(docs):
    stop = set(ENGLISH_STOP_WORDS)
    return {p: [t for t in brute.tokenize(r["body"]) if t not in stop] for p, r in docs.items()}


def test_tokens_and_vocabulary_match_plain_python(spark, sf001):
    docs = _training_docs(sf001)
    toks = _stopped(docs)
    got = {r.path: r.tokens for r in Q.remove_stop_words(spark, sf001).collect()}
    assert got == toks
    raw = {r.path: r.tokens for r in Q.tokenize_bodies(spark, sf001).collect()}
    for p, r in docs.items():
        assert " ".join(raw[p]) == " ".join(r["body"].lower().split()) or raw[p] == brute.tokenize(r["body"])
    totals = Counter(t for ts in toks.values() for t in ts)
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:50]
    vocab = Q.build_vocabulary(spark, sf001).orderBy("term_id").collect()
    assert [(r.term, r.term_count) for r in vocab] == ranked
    assert [r.term_id for r in vocab] == list(range(50))
    terms = [t for t, _ in ranked]
    counts = {(r.path, r.term_id): r.term_count for r in Q.count_vectorize(spark, sf001).collect()}
    want = {}
    for p, ts in toks.items():
        for t, c in Counter(ts).items():
            if t in terms:
                want[(p, terms.index(t))] = c
    assert counts == want
    empty = {r.path: r.token_count for r in Q.empty_vector_messages(spark, sf001).collect()}
    assert empty == {p: len(ts) for p, ts in toks.items() if not set(ts) & set(terms)}
    tdf = {r.term: (r.doc_count, r.term_count) for r in Q.term_document_frequency(spark, sf001).collect()}
    df_counts = Counter(t for ts in toks.values() for t in set(ts))
    assert tdf == {t: (df_counts[t], totals[t]) for t in totals}


def test_vocabulary_by_folder(spark, odd_dir):
    docs = _training_docs(odd_dir)
    toks = _stopped(docs)
    per = {}
    for p, ts in toks.items():
        per.setdefault(docs[p]["folder"], Counter()).update(ts)
    want = set()
    for f, c in per.items():
        for i, (t, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]):
            want.add((f, i, t, n))
    got = {tuple(r) for r in Q.vocabulary_by_folder(spark, odd_dir).collect()}
    assert got == want


def test_small_vectorization_cases(spark):
    # Made-up documents with a known vocabulary.
    rows = [(0, "The Gas gas price,"), (1, "gas and power"), (2, "power price"), (3, "the and of"), (4, ""), (5, None)]
    docs = text.remove_stop_words(text.tokenize(spark.createDataFrame(rows, "doc_id long, text string")))
    vocab = text.build_vocabulary(docs, 3).orderBy("term_id").collect()
    assert [(r.term, r.term_count) for r in vocab] == [("gas", 3), ("power", 2), ("price", 1)]
    vec = text.count_vectorize(docs, [r.term for r in vocab]).orderBy("doc_id").collect()
    assert [list(r.features.toArray()) for r in vec] == [[2, 0, 0], [1, 1, 0], [0, 1, 1], [0, 0, 0], [0, 0, 0], [0, 0, 0]]
    rows2 = [(0, "a b c d"), (1, "a b e g"), (2, "f e a c")]
    docs2 = text.remove_stop_words(text.tokenize(spark.createDataFrame(rows2, "doc_id long, text string")))
    vocab2 = [r.term for r in text.build_vocabulary(docs2, 10).orderBy("term_id").collect()]
    assert vocab2 == ["b", "c", "e", "d", "f", "g"]


def test_listed_stop_words(spark, sf001):
    words = text.stop_words_from_table(spark.read.parquet(f"{sf001}/stop_words.parquet"), ["english", "mail"])
    assert "please" in words and "thanks" in words and "regards" in words and "" not in words
    assert all(w == w.strip().lower() for w in words)
    got = {r.path: r.tokens for r in Q.remove_listed_stop_words(spark, sf001).collect()}
    stop = set(words)
    for p, r in _training_docs(sf001).items():
        assert got[p] == [t for t in brute.tokenize(r["body"]) if t not in stop]


def test_approx_top_terms_within_bounds(spark, sf001):
    toks = _stopped(_training_docs(sf001))
    totals = Counter(t for ts in toks.values() for t in ts)
    c50 = sorted(totals.values(), reverse=True)[49]
    got = Q.approx_top_terms(spark, sf001).collect()
    for r in got:
        assert abs(r.occurrences - totals[r.term]) <= 0.01 * totals[r.term]
    listed = {r.term for r in got}
    assert all(t in listed for t, n in totals.items() if n > 1.01 * c50)
    # A tiny capacity forces the bounded summary to drop counters.
    small = sketches.approx_top_terms(Q._training_tokens(spark, sf001), 5, capacity=200).collect()
    n = sum(totals.values())
    for r in small:
        assert totals[r.term] - n / 201 * 8 <= r.occurrences <= totals[r.term]


def test_message_keywords(spark, sf0001):
    import math
    from collections import Counter, defaultdict

    docs = {r.path: Counter(r.tokens) for r in Q.remove_stop_words(spark, sf0001).collect()}
    spread = Counter(t for c in docs.values() for t in c)
    got = defaultdict(list)
    for r in Q.message_keywords(spark, sf0001).orderBy("path", "rank").collect():
        got[r.path].append((r.term, r.weight))
    for path, counts in docs.items():
        weights = {t: n * math.log((len(docs) + 1) / (spread[t] + 1)) for t, n in counts.items()}
        best = sorted(weights.values(), reverse=True)[:5]
        assert len(got[path]) == len(best)
        assert all(abs(w - b) < 2e-6 and abs(w - weights[t]) < 2e-6 for (t, w), b in zip(got[path], best))


def test_summaries_of_top_terms_add_many_batches_at_once(monkeypatch):
    """Made-up batches of terms; a large summary must not be copied for each of them."""
    batches = [pd.DataFrame({"term": [f"t{(i * j) % 97}" for j in range(50)]}) for i in range(100)]
    calls = []
    for owner, name in ((pd.Series, "add"), (pd, "concat")):
        real = getattr(owner, name)
        monkeypatch.setattr(owner, name, lambda *args, _real=real, **kwargs: calls.append(1) or _real(*args, **kwargs))
    got = next(sketches._misra_gries(1000)(iter(batches)))
    assert len(calls) <= 10
    assert dict(zip(got["term"], got["occurrences"])) == Counter(t for b in batches for t in b["term"])
