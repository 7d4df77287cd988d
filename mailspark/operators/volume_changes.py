"""Days on which a sender's volume of mail changed suddenly and lastingly."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.functions.dates import utc_day
from mailspark.operators.analytics import message_identity, sender


def daily_volume(dated: DataFrame) -> DataFrame:
    """``sender, day, messages``: copies of a message count once, under their smallest path."""
    rows = dated.select(message_identity().alias("msg"), "path", sender().alias("sender"), utc_day(F.col("sent_at")).alias("day"))
    one = rows.groupBy("msg").agg(F.min_by(F.struct("sender", "day"), "path").alias("m")).select("m.*")
    return one.where("sender is not null and day is not null").groupBy("sender", "day").agg(F.count(F.lit(1)).alias("messages"))


def _find_changes(days: int, min_score: float):
    def changes(counts: np.ndarray) -> Iterator[tuple[int, float, float, float]]:
        """Split a period at its best day, then both parts, until no split scores enough."""
        before = np.concatenate(([0.0], np.cumsum(counts)))
        open_parts = [(0, days)]
        while open_parts:
            start, end = open_parts.pop()
            if end - start < 2 or before[end] == before[start]:
                continue
            x = np.arange(1, end - start, dtype=float)
            y = end - start - x
            a = before[start + 1 : end] - before[start]
            b = before[end] - before[start] - a
            parts = [n * np.log(np.where(n > 0, n, 1.0) / t) for n, t in ((a, x), (b, y))]
            score = np.round(parts[0] + parts[1] - (a + b) * np.log((a + b) / (x + y)), 6)
            best = int(score.argmax())
            if score[best] >= min_score:
                cut = start + 1 + best
                yield cut, a[best] / x[best], b[best] / y[best], score[best]
                open_parts += [(start, cut), (cut, end)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, offsets, messages in zip(batch["sender"], batch["offsets"], batch["messages"]):
                counts = np.zeros(days)
                counts[offsets] = messages
                out += [(name, *change) for change in changes(counts)]
            yield pd.DataFrame(out, columns=["sender", "offset", "before_per_day", "after_per_day", "score"])

    return run


def sender_volume_changes(dated: DataFrame, first_day: str, last_day: str, min_score: float = 6) -> DataFrame:
    """``sender, day, before_per_day, after_per_day, score``: lasting changes of a sender's daily mail.

    The period from ``first_day`` to ``last_day`` is split at the day that best
    tells two constant rates of mail from one, by log-likelihood ratio; the
    earliest of equals.  If that scores ``min_score`` or more, it is a change,
    and both parts are searched in the same way.  The rates are those of the
    two parts.  Messages without sender or time, or from outside the period,
    don't count.

    A sender's row holds one number for each day with mail, so its size is
    bounded by the period, however much they send.
    """
    first = date.fromisoformat(first_day)
    days = (date.fromisoformat(last_day) - first).days + 1
    offset = F.date_diff("day", F.lit(first))
    inside = daily_volume(dated).withColumn("offset", offset).where((F.col("offset") >= 0) & (F.col("offset") < days))
    per = inside.groupBy("sender").agg(F.collect_list(F.struct("offset", "messages")).alias("d")).select("sender", F.col("d.offset").alias("offsets"), F.col("d.messages").alias("messages"))
    found = per.mapInPandas(_find_changes(days, min_score), "sender string, offset int, before_per_day double, after_per_day double, score double")
    return found.select("sender", F.date_add(F.lit(first), F.col("offset")).alias("day"), "before_per_day", "after_per_day", "score")
