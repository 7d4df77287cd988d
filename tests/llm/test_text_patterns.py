"""Repeated runs of words, and phrases, against plain Python on small made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailspark.llm.phrases import double_array, mine_phrases, walk
from mailspark.llm.repeated_windows import levels, remove_repeated_windows

DOCS = "doc_id long, text string, lang string, row_key string, single int, n double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: shared passages, periods, copies, blanks, nulls, repeated and missing ids, clashing columns."""
    shared, long = _words(1, 50), _words(2, 40_000)
    some = [
        shared, _words(3, 20) + " " + shared + " " + _words(4, 30), shared.upper(), shared.replace(" ", "\t\n "), "a b " * 60, "c " * 36, "d " * 35, "e " * 34,
        long, "x " + long[: len(long) // 2], long[: len(long) // 2] + " y", None, "", " \t", "é\U0001f600 漢字, one. Two", _words(5, 34), _words(5, 35), _words(5, 36),
    ]
    rows = [(i if i % 5 else None, t, ("en", "de", None)[i % 3], "k", 1, 0.5) for i, t in enumerate(some)]
    rows += [(2, _words(6, 40), "en", "k", 1, 0.5)] * 2 + [(2, _words(7, 40), "en", "k", 1, 0.5), (None, _words(8, 40), "und", "k", 1, 0.5)]
    return spark.createDataFrame(rows, DOCS)


def test_levels_double():
    assert levels(35) == [18, 35] and levels(200) == [25, 50, 100, 200] and levels(3) == [3]


@pytest.mark.parametrize("length", [35, 70, 5])
def test_repeated_windows(texts, length):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in texts.collect()]
    seen = Counter(tuple(w[i : i + length]) for _, w in rows for i in range(len(w) - length + 1))
    expected = []
    for doc_id, words in rows:
        gone = np.zeros(len(words), dtype=bool)
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i : i + length])] > 1:
                gone[i : i + length] = True
        expected.append((doc_id, len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g)))
    got = [tuple(r) for r in remove_repeated_windows(texts, length).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_nothing_repeats(spark, texts):
    assert remove_repeated_windows(texts.limit(0)).count() == 0
    one = spark.createDataFrame([(1, _words(9, 100, 10**6))], "doc_id long, text string")
    assert remove_repeated_windows(one).first()["n_removed"] == 0


def _expected_phrases(rows, min_count, top):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items() if len(p) == 2 and len(q) == 3):
                continue
            score, cut = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("min_count", "top"), [(10, 2000), (2, 7)])
def test_phrases(spark, texts, min_count, top):
    rows = [(r.lang, r.text) for r in texts.collect()]
    # Made-up prose with few words, so that many phrases are frequent.
    rows += [("fr", _words(i, 300, 12).replace("w3", "w3,").replace("w5", "É.e")) for i in range(4)]
    got = mine_phrases(spark.createDataFrame(rows, "lang string, text string"), min_count=min_count, top=top)
    assert sorted(tuple(r) for r in got.collect()) == _expected_phrases(rows, min_count, top)


def test_phrases_of_an_empty_table(texts):
    assert mine_phrases(texts.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    from mailspark.llm.phrases import _with_score

    a, left, right = 3 * 10**12 + 1, 5 * 10**12 + 3, 4 * 10**12 + 7
    words = spark.createDataFrame([(1, left), (2, right)], "w1 long, n long")
    pairs = spark.createDataFrame([(1, 2, a)], "w1 long, w2 long, n long")
    assert _with_score(pairs, [words, pairs], 2).first()["score"] == 10**6 * a * a // (left * right)


def test_trie_walks_to_its_phrases():
    rng = np.random.default_rng(0)
    words = rng.integers(1, 2**63, 60).astype(np.uint64)
    phrases = words[rng.integers(0, 50, (500, 3))]
    trie, text = double_array(phrases), words[rng.integers(0, 60, 20_000)]
    known = dict(zip(map(tuple, trie["phrases"].tolist()), trie["final"].tolist()))
    assert walk(trie, text).tolist() == [known.get(tuple(text[i : i + 3].tolist()), 0) for i in range(len(text) - 2)]
    assert not walk(double_array(phrases[:0]), text).any() and len(walk(trie, text[:1])) == 0
