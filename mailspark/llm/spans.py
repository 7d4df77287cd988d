"""Where a pattern matches inside a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches: ``start, end`` in code points (end exclusive) and ``value``.

    ``value`` is the text of ``value_group``.  Matches and the text between
    them are cut out once, and their lengths add up to positions.
    """
    regex = F.lit(pattern)
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), 1, 1 << 30).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, regex, F.lit(value_group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), part["value"].alias("value"))
        return F.struct(end.cast("int").alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    found = F.aggregate(F.filter(parts, lambda p: p["whole"].isNotNull()), start, step)["found"]
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))
