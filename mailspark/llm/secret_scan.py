"""Secrets in texts: known forms by pattern, unknown ones by how random they look.

Two character Markov models are trained on labelled strings: random ones (the
secrets found by pattern, and digests of the row ids) and ordinary long words
and identifiers of the same texts.  A long token is a secret when the models'
log-likelihood ratio speaks clearly for random.  Everything runs as column
expressions and grouped counts; the texts are read once.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailspark.llm.spans import matches
from mailspark.sources import fs

# Kinds in the order that breaks ties: pattern, group of the value, least length of the value.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Shorter tokens can hardly reach the odds below.
TOKEN = r"[A-Za-z0-9+/_=-]{12,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Log-odds for random, in total and per character, from which a token is reported.
MIN_TOTAL, MIN_MEAN = 15.0, 0.5


def _at_least(n: int):
    return lambda span: F.length(span["value"]) >= n


def find_known(docs: DataFrame) -> DataFrame:
    """``doc_id, assign, access, hex, tokens``: spans of known secrets, and of other long tokens."""
    text = F.coalesce("text", F.lit(""))
    known = [F.filter(matches(F.col("t"), p, g), _at_least(n)).alias(kind) for kind, p, g, n in PATTERNS]
    rows = docs.select("doc_id", text.alias("t")).select("doc_id", *known, matches(F.col("t"), TOKEN).alias("tokens"))
    base = F.concat("assign", "access", "hex")
    clear = F.filter("tokens", lambda t: ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return rows.withColumn("tokens", clear)


def random_log_odds(labelled: DataFrame) -> list[float]:
    """Log-odds for random of every character pair, from ``value, random`` strings.

    Row by row of the pair table over ``ALPHABET``; other characters share a
    last place.  Counts start at one half in the mean, more for characters that
    are common after others, so rare first characters count too.
    """
    k = len(ALPHABET) + 1
    at = lambda c: F.when(F.instr(F.lit(ALPHABET), c) > 0, F.instr(F.lit(ALPHABET), c) - 1).otherwise(k - 1)
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, 2))
    pairs = labelled.where(F.length("value") > 1).select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count()
    counts = {True: [[0.5] * k for _ in range(k)], False: [[0.5] * k for _ in range(k)]}
    for r in pairs.groupBy("random", at(F.substring("pair", 1, 1)).alias("a"), at(F.substring("pair", 2, 1)).alias("b")).agg(F.sum("count").alias("n")).collect():
        counts[r.random][r.a][r.b] += r.n
    for rows in counts.values():
        ends = [sum(row[b] for row in rows) for b in range(k)]
        for a, row in enumerate(rows):
            # Ordinary words were chosen without digits, which says nothing of what follows one.
            if not (a < k - 1 and ALPHABET[a].isdigit()):
                rows[a] = [n - 0.5 + 0.5 * k * end / sum(ends) for n, end in zip(row, ends)]
    share = lambda row, b: math.log(row[b] / sum(row))
    return [share(counts[True][a], b) - share(counts[False][a], b) for a in range(k) for b in range(k)]


def _log_odds(value: Column, table: Column) -> Column:
    k = len(ALPHABET) + 1
    places = F.transform(F.split(value, ""), lambda c: F.coalesce(F.nullif(F.instr(F.lit(ALPHABET), c), F.lit(0)), F.lit(k)) - 1)
    pairs = F.zip_with(F.slice(places, 1, F.length(value) - 1), F.slice(places, 2, F.length(value) - 1), lambda a, b: F.get(table, a * k + b))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, assign, access, hex, random`` for every row: arrays of ``start, end, value``.

    Positions are code points of the whole text, ends exclusive.  ``random``
    holds tokens that only the Markov models report; they never overlap the
    others.  Null and empty texts have no spans, and only ``doc_id`` and
    ``text`` are read.
    """
    rows = fs.written(find_known(docs), "known-secrets")
    secrets = rows.select(F.explode(F.concat("assign", "access", "hex")).alias("s")).select("s.value")
    digests = rows.select(F.base64(F.unhex(F.sha2(F.col("doc_id").cast("string"), 256))).alias("value"))
    words = rows.select(F.explode("tokens").alias("s")).select("s.value").where(~F.col("value").rlike("[0-9]"))
    labelled = secrets.unionByName(digests).withColumn("random", F.lit(True)).unionByName(words.withColumn("random", F.lit(False)))
    table = F.from_json(F.lit(json.dumps(random_log_odds(labelled))), "array<double>")
    looks_random = lambda s: _log_odds(s["value"], table) >= F.greatest(F.lit(MIN_TOTAL), MIN_MEAN * F.length(s["value"]))
    return rows.select("doc_id", "assign", "access", "hex", F.filter("tokens", looks_random).alias("random"))


def span_list(*kinds: str) -> Column:
    """``kind:start:end`` of all spans of these columns, by start, then in the order given."""
    def labelled(n: int, kind: str):
        return lambda s: F.struct(s["start"], F.lit(n).alias("n"), F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("text"))

    keyed = F.concat(*(F.transform(kind, labelled(n, kind)) for n, kind in enumerate(kinds)))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: s["text"]), ",")
