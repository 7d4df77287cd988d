"""Text features: tokens, stop words, vocabularies and term-count vectors.

Tokenizing and stop-word removal are narrow array expressions.  Counting
terms over the corpus is a partial (map-side) aggregation followed by a
top-k, so hot terms such as 'de' are combined before the shuffle.  Only the
chosen vocabulary, bounded by its ``size``, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailspark.functions.stopwords import ENGLISH_STOP_WORDS
from mailspark.functions.text import normalize_word
from mailspark.functions.text import tokenize as tokenize_expr
from mailspark.sources import fs

DEFAULT_VOCAB_SIZE = 50


def tokenize(df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Lower-case tokens split at white space; punctuation stays attached."""
    return df.withColumn(out_col, tokenize_expr(F.col(text_col)))


def remove_stop_words(
    df: DataFrame,
    stop_words: Iterable[str] | None = None,
    in_col: str = "tokens",
    out_col: str = "tokens",
) -> DataFrame:
    """Drop stop words (compared ignoring case), keeping order and repeats.

    Uses Spark's ``StopWordsRemover``: a JVM hash-set lookup per token.
    """
    words = ENGLISH_STOP_WORDS if stop_words is None else tuple(stop_words)
    lowered = sorted({w.lower() for w in words})
    if not lowered:
        return df.withColumn(out_col, F.col(in_col)) if out_col != in_col else df
    tmp = "_stopped" if out_col == in_col else out_col
    remover = StopWordsRemover(inputCol=in_col, outputCol=tmp, stopWords=lowered, caseSensitive=False, locale="en_US")
    out = remover.transform(df)
    return out.drop(in_col).withColumnRenamed(tmp, out_col) if out_col == in_col else out


def stop_words_from_table(stop_table: DataFrame, lists: Sequence[str]) -> list[str]:
    """The union of the named lists, trimmed and lower-cased, blanks dropped.

    A stop list is a small reference table; it is collected once so that it
    can be inlined into the token filter.
    """
    words = (
        stop_table.where(F.col("list_name").isin(list(lists)))
        .select(normalize_word(F.col("word")).alias("w"))
        .where(F.col("w") != "")
        .distinct()
    )
    return sorted(r.w for r in words.collect())


def clean_stop_lists(stop_table: DataFrame) -> DataFrame:
    """``list_name, word, first_added``: one trimmed, lower-cased word per list."""
    return (
        stop_table.select("list_name", normalize_word(F.col("word")).alias("word"), "added_on")
        .where(F.col("word") != "")
        .groupBy("list_name", "word")
        .agg(F.min("added_on").alias("first_added"))
    )


def term_totals(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``term, term_count``: total occurrences of each term over all documents."""
    return docs.select(F.explode(tokens_col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))


def term_document_frequency(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``term, doc_count, term_count`` over all documents, one row each.

    A sorted document has its equal terms side by side, so the first of each
    run marks the document, and one aggregation by term counts both.
    """
    ordered = F.sort_array(F.col(tokens_col))
    terms = docs.select(ordered.alias("t")).select(F.posexplode("t").alias("at", "term"), "t")
    first = (F.col("at") == 0) | (F.get("t", F.col("at") - 1) != F.col("term"))
    return terms.select("term", first.cast("int").alias("first")).groupBy("term").agg(
        F.sum("first").alias("doc_count"), F.count(F.lit(1)).alias("term_count")
    )


def document_keywords(docs: DataFrame, n: int = 5, key: str = "path", tokens_col: str = "tokens") -> DataFrame:
    """``key, rank, term, weight``: the terms that best set each document apart.

    A term weighs its occurrences in the document times ln((N + 1) / (d + 1)),
    where d of all N documents contain it; ties go to the smaller term.
    """
    total = docs.count()
    counts = docs.select(key, F.explode(tokens_col).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))
    spread = term_document_frequency(docs, tokens_col).select("term", "doc_count")
    weight = F.round(F.col("n") * F.log((F.lit(total) + 1) / (F.col("doc_count") + 1)), 6)
    weighed = counts.join(spread, "term").select(key, "term", weight.alias("weight"))
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("weight"), F.asc("term")))
    ranked = weighed.withColumn("place", place).where(F.col("place") <= n)
    return ranked.select(key, (F.col("place") - 1).cast("int").alias("rank"), "term", "weight")


def build_vocabulary(docs: DataFrame, size: int = DEFAULT_VOCAB_SIZE, tokens_col: str = "tokens") -> DataFrame:
    """``term_id, term, term_count``: the ``size`` terms with most occurrences.

    Ties go to the smaller term in byte order; ``term_id`` is the 0-based rank.
    """
    top = term_totals(docs, tokens_col).orderBy(F.desc("term_count"), F.asc("term")).limit(size)
    rank = F.row_number().over(Window.orderBy(F.desc("term_count"), F.asc("term"))) - 1
    return top.select(rank.cast("int").alias("term_id"), "term", "term_count")


def vocabulary_phrases(docs: DataFrame, size: int = 50, stop_words: Iterable[str] | None = None, tokens_col: str = "tokens") -> DataFrame:
    """``rank, first, second, occurrences, score``: neighbouring words that belong together.

    The score is the log-likelihood ratio of a pair's two-by-two table against
    independence, for pairs that occur more often than chance gives.  Stop
    words make no pair and part the words around them.
    """
    dropped = F.array(*(F.lit(w.lower()) for w in sorted(ENGLISH_STOP_WORDS if stop_words is None else stop_words))).cast("array<string>")
    pairs = F.arrays_zip(F.col(tokens_col).alias("first"), F.slice(tokens_col, 2, 1 << 30).alias("second"))
    counts = docs.select(F.explode(pairs).alias("p")).where("p.second is not null").groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("k"))
    # Distinct pairs are far fewer than words, so stop words are looked up last.
    counts = counts.where(~F.array_contains(dropped, F.lower("first")) & ~F.array_contains(dropped, F.lower("second")))
    counts = fs.written(counts, "word-pairs")
    total = F.lit(counts.agg(F.coalesce(F.sum("k"), F.lit(0))).first()[0]).cast("double")
    rows, columns = (counts.groupBy(c).agg(F.sum("k").alias(n)) for c, n in (("first", "r"), ("second", "c")))
    k, r, c = F.col("k"), F.col("r"), F.col("c")
    cells = [(k, r, c), (r - k, r, total - c), (c - k, total - r, c), (total - r - c + k, total - r, total - c)]
    score = sum((F.when(o > 0, o * F.log(o * total / (a * b))).otherwise(0.0) for o, a, b in cells), F.lit(0.0)) * 2
    scored = counts.join(rows, "first").join(columns, "second").where(k * total > r * c).withColumn("score", F.round(score, 3))
    best = scored.orderBy(F.desc("score"), "first", "second").limit(size)
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "first", "second")) - 1
    return best.select(rank.cast("int").alias("rank"), "first", "second", k.alias("occurrences"), "score")


def top_terms_per_group(
    docs: DataFrame, group_col: str, n: int = 10, tokens_col: str = "tokens"
) -> DataFrame:
    """``group, rank, term, term_count``: the ``n`` most frequent terms of each group."""
    counts = (
        docs.select(group_col, F.explode(tokens_col).alias("term"))
        .groupBy(group_col, "term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )
    w = Window.partitionBy(group_col).orderBy(F.desc("term_count"), F.asc("term"))
    ranked = counts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n).withColumn("rank", (F.col("_n") - 1).cast("int"))
    return ranked.select(group_col, "rank", "term", "term_count")


def vectorizer(vocabulary: Sequence[str], tokens_col: str = "tokens", out_col: str = "features") -> CountVectorizerModel:
    """A count vectorizer over a fixed vocabulary; the term id is the position."""
    return CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol=tokens_col, outputCol=out_col)


def count_vectorize(
    docs: DataFrame, vocabulary: Sequence[str], tokens_col: str = "tokens", out_col: str = "features"
) -> DataFrame:
    """Add a sparse vector of raw term counts; terms outside the vocabulary are ignored."""
    return vectorizer(vocabulary, tokens_col, out_col).transform(docs)


def term_counts(vectors: DataFrame, key: str = "path", features_col: str = "features") -> DataFrame:
    """``key, term_id, term_count``: the non-zero entries of each count vector."""
    exploded = vectors.select(key, F.posexplode(vector_to_array(F.col(features_col))).alias("term_id", "c"))
    return exploded.where(F.col("c") > 0).select(
        key, F.col("term_id").cast("int").alias("term_id"), F.col("c").cast("long").alias("term_count")
    )


@dataclass
class TextFeatures:
    """A frozen tokenizer, stop list and vocabulary, applied unchanged to new mail."""

    vocabulary: list[str]
    stop_words: list[str] = field(default_factory=lambda: list(ENGLISH_STOP_WORDS))
    term_counts: list[int] = field(default_factory=list)

    def tokens(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        return remove_stop_words(tokenize(df, text_col), self.stop_words)

    def transform(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``tokens`` and ``features`` (term counts over the vocabulary)."""
        return count_vectorize(self.tokens(df, text_col), self.vocabulary)

    def vocabulary_frame(self, spark) -> DataFrame:
        rows = [
            (i, t, self.term_counts[i] if i < len(self.term_counts) else None) for i, t in enumerate(self.vocabulary)
        ]
        return spark.createDataFrame(rows, "term_id int, term string, term_count long")


def fit_text_features(
    docs: DataFrame,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    stop_words: Iterable[str] | None = None,
    text_col: str = "text",
) -> TextFeatures:
    """Fit the tokenizer, stop list and vocabulary on training documents."""
    words = list(ENGLISH_STOP_WORDS if stop_words is None else stop_words)
    tokens = remove_stop_words(tokenize(docs, text_col), words)
    vocab = build_vocabulary(tokens, vocab_size).collect()
    return TextFeatures([r.term for r in vocab], words, [r.term_count for r in vocab])


def empty_vector_documents(docs_with_tokens: DataFrame, vocabulary: Sequence[str], key_cols=("path", "message_id")) -> DataFrame:
    """Documents none of whose tokens is a vocabulary term, with their token count."""
    vocab = F.array(*[F.lit(t) for t in vocabulary])
    has_term = F.exists(F.col("tokens"), lambda t: F.array_contains(vocab, t))
    return docs_with_tokens.where(~has_term).select(*key_cols, F.size("tokens").cast("long").alias("token_count"))


# Reference SQL (DuckDB) for the cleaned stop lists.
CLEAN_STOP_LISTS_SQL = r"""
WITH n AS (
  SELECT list_name, lower(regexp_replace(word, '^[\s\x{00A0}\x{000B}]+|[\s\x{00A0}\x{000B}]+$', '', 'g')) AS word, added_on
  FROM stop_words)
SELECT list_name, word, min(added_on) AS first_added FROM n WHERE word <> '' GROUP BY list_name, word
"""
