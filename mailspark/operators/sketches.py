"""Approximate aggregates with bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group_col: str, value: F.Column, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per group; ``rsd`` is the relative standard deviation."""
    return df.groupBy(group_col).agg(F.approx_count_distinct(value, rsd).alias("estimate"))


def approx_quantiles(df: DataFrame, group_col: str, value: F.Column, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles per group; rank error at most n / ``accuracy``."""
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("q"),
    )


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Each estimate undercounts by at most (tokens in the partition) / (capacity + 1);
    a partition with no more distinct terms than ``capacity`` is counted exactly.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, waiting = pd.Series(dtype="int64"), []

        def added() -> pd.Series:
            merged = pd.concat([summary, *waiting])
            merged = merged.groupby(level=0).sum().astype("int64")
            if len(merged) > capacity:
                merged = merged - merged.nlargest(capacity + 1).iloc[-1]
                merged = merged[merged > 0]
            return merged

        for batch in batches:
            waiting.append(batch["term"].value_counts())
            # Adding to a large summary is slow, so many batches are added at once.
            if sum(map(len, waiting)) >= capacity:
                summary, waiting = added(), []
        if waiting:
            summary = added()
        if len(summary):
            yield pd.DataFrame({"term": summary.index.astype(str), "occurrences": summary.values.astype("int64")})

    return summarize


def approx_top_terms(docs: DataFrame, n: int = 50, tokens_col: str = "tokens", capacity: int = 100_000) -> DataFrame:
    """``rank, term, occurrences``: estimated top ``n`` terms in one pass.

    Every task keeps a bounded Misra-Gries summary of its tokens; the
    summaries (at most ``capacity`` rows per task) are merged by a Spark
    aggregation and the top ``n`` taken from the merged estimates.
    """
    terms = docs.select(F.explode(tokens_col).alias("term"))
    summaries = terms.mapInPandas(_misra_gries(capacity), "term string, occurrences long")
    merged = summaries.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))
    top = merged.orderBy(F.desc("occurrences"), F.asc("term")).limit(n)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("term"))) - 1
    return top.select(rank.cast("int").alias("rank"), "term", F.col("occurrences").cast("long"))
