"""A toxicity classifier that does not hold neutral mentions of groups against a text.

A logistic model over words and word beginnings, which catch inflected and
compound forms, is fitted to labelled texts.  For every labelled
text that mentions an identity, a counterfactual twin swaps the mention for
another of its kind, and the fit pays for each change of score between the
two.  Identity words so end up with like weights, and the words that insult
carry the decision.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Identity words by kind; a swap replaces one with the next of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrant", "refugee", "foreigner", "native"),
    ("disabled", "blind", "deaf", "autistic"),
)
# Labelled texts that a model is fitted to at most, in hashed order of their ids.
MAX_LABELLED = 10_000
MAX_WORDS = 4096
# Chi-squared value from which a word counts as telling (one in a thousand by chance).
MIN_EVIDENCE = 10.8

# Lengths of the word beginnings that count as features, written ``stem*``.
STEMS = range(3, 8)

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[str, float]


def words_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text."""
    return set(_WORD.findall((text or "").lower()))


def features_of(text: str | None) -> set[str]:
    """The words of a text, and each longer word's beginnings."""
    return _features(words_of(text))


def _features(words: set[str]) -> set[str]:
    return words | {w[:k] + "*" for w in words for k in STEMS if len(w) > k}


def swap_changes(words: set[str], identity=IDENTITY_TERMS) -> list[list[str]]:
    """What features each identity swap takes from a text (``-feature``) and adds to it (``+feature``).

    Each identity word is replaced by the next of its kind that the text lacks.
    """
    out, before = [], None
    for kind in identity:
        for i, term in enumerate(kind):
            other = next((t for t in kind[i + 1 :] + kind[:i] if t not in words), None)
            if term in words and other:
                before = before or _features(words)
                after = _features(words - {term} | {other})
                out.append(sorted({"-" + f for f in before - after} | {"+" + f for f in after - before}))
    return out


def fit_classifier(texts: list[set[str]], toxic: np.ndarray, words: list[str], identity=IDENTITY_TERMS, fairness: float = 10.0, ridge: float = 1e-3, steps: int = 600, changes: list[list[str]] | None = None) -> ToxicityModel:
    """Fit word weights to labelled word sets, penalising changes under identity swaps.

    Minimises log-loss + ridge * |w|^2 + fairness * mean squared change of the
    logit over counterfactual pairs, by accelerated gradient steps.  ``changes``
    are the pairs' differences (see ``swap_changes``), by default those of ``texts``.
    """
    column = {w: i for i, w in enumerate(words)}
    if changes is None:
        changes = [c for text in texts for c in swap_changes({w for w in text if not w.endswith("*")}, identity)]
    rows, cols = [], []
    for i, text in enumerate(texts):
        for w in text & column.keys():
            rows.append(i)
            cols.append(column[w])
    rows, cols = np.array(rows, dtype=np.int64), np.array(cols, dtype=np.int64)
    moved = [(i, column[f[1:]], 1.0 if f[0] == "+" else -1.0) for i, change in enumerate(changes) for f in change if f[1:] in column]
    pair, feature, sign = (np.array([m[j] for m in moved], dtype=kind) for j, kind in enumerate((np.int64, np.int64, float)))
    n, k, y = max(1, len(texts)), len(words), toxic.astype(float)
    w = np.zeros(k)
    bias = float(np.log((y.sum() + 0.5) / (n - y.sum() + 0.5)))
    busiest = np.bincount(rows, minlength=1).max() if len(rows) else 0
    pull = fairness / max(1, len(changes))
    steepest = 2 * pull * np.bincount(pair).max() * np.bincount(feature).max() if len(pair) else 0
    rate = 1.0 / (0.25 * (busiest + 1) + ridge + steepest)
    ahead, ahead_bias, old, old_bias = w.copy(), bias, w, bias
    for step in range(1, steps + 1):
        z = ahead_bias + np.bincount(rows, ahead[cols], minlength=len(texts))
        miss = 1 / (1 + np.exp(-z)) - y
        slope = np.bincount(cols, miss[rows], minlength=k) / n + ridge * ahead
        if len(pair):
            change = np.bincount(pair, sign * ahead[feature])
            slope += 2 * pull * np.bincount(feature, sign * change[pair], minlength=k)
        w, bias = ahead - rate * slope, ahead_bias - rate * miss.sum() / n
        push = (step - 1) / (step + 2)
        ahead, ahead_bias = w + push * (w - old), bias + push * (bias - old_bias)
        old, old_bias = w, bias
    return ToxicityModel(float(bias), {t: float(w[i]) for t, i in column.items()})


def fit_toxicity(docs: DataFrame, labels: DataFrame, identity=IDENTITY_TERMS, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the classifier to the texts that ``labels`` (``doc_id, toxic``) marks.

    At most ``max_labelled`` rows are used, a bounded sample.  Executors cut
    the texts into words; only the telling words and the changes by
    identity swaps reach the driver.
    Rows without a label are ignored, and without any label every text scores
    the same.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [words_of(t) for t in batch["text"].to_pylist()]
            words = pa.array([sorted(_features(t)) for t in texts], pa.list_(pa.string()))
            changes = pa.array([swap_changes(t, identity) for t in texts], pa.list_(pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], words, changes], names=["doc_id", "toxic", "words", "changes"])

    sets = texts.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(rows, "doc_id long, toxic int, words array<string>, changes array<array<string>>")
    sets = sets.checkpoint()
    n, bad = sets.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    seen = sets.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("m"))
    a, m = F.col("a").cast("double"), F.col("m").cast("double")
    # Chi-squared of the two-by-two table of word and label.
    evidence = n * (a * (n - bad - m + a) - (m - a) * (bad - a)) ** 2 / (m * (n - m) * bad * (n - bad)) if 0 < bad < n else F.lit(0.0)
    fixed = [t for kind in identity for t in kind]
    telling = seen.where(F.col("m") < n).withColumn("evidence", evidence).where((F.col("evidence") >= MIN_EVIDENCE) & (F.col("m") > 1))
    telling = [r.word for r in telling.orderBy(F.desc("evidence"), "word").limit(MAX_WORDS).collect()]
    words = sorted({*telling, *fixed})
    kept = sets.select("doc_id", "toxic", F.array_intersect("words", F.array(*map(F.lit, words))).alias("words"), "changes").orderBy("doc_id").collect()
    return fit_classifier([set(r.words) for r in kept], np.array([r.toxic for r in kept]), words, identity, changes=[c for r in kept for c in r.changes])


def _scorer(model: ToxicityModel):
    """A function from texts to their chances of being toxic."""
    weights, bias = model.weights, model.bias
    heads = {w[:3] for w in weights}

    def logit(text: str | None) -> float:
        # Few words begin like any feature, and only those are looked up.
        near = [w for w in words_of(text) if w[:3] in heads]
        found = {f for w in near for f in (w, *(w[:k] + "*" for k in STEMS if len(w) > k)) if f in weights}
        return bias + sum(weights[f] for f in sorted(found))

    return lambda texts: 1 / (1 + np.exp(-np.clip([logit(t) for t in texts.to_pylist()], -500, 500)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row: the chance, from 0 to 1, that the whole text is toxic.

    Null and empty texts get the score of a text without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(ToxicityModel(**shared.value))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score(batch["text"]), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(ToxicityModel(**shared.value))
        for batch in batches:
            yield batch.filter(pa.array(score(batch["text"]) < limit))

    return docs.mapInArrow(rows, docs.schema)
