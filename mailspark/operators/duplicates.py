"""Duplicate detection: repeated Message-IDs, byte-identical files, near-copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailspark.sources import fs


def dedupe_by_message_id(parsed: DataFrame) -> DataFrame:
    """``path, message_id, copies``: one row per Message-ID (smallest path), and
    one row per message without an id.  ``min`` and ``count`` combine map-side,
    so a Message-ID copied into many folders does not skew the shuffle."""
    with_id = (
        parsed.where(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("copies"))
    )
    without = parsed.where(F.col("message_id").isNull()).select("path", "message_id", F.lit(1).cast("long").alias("copies"))
    return with_id.select("path", "message_id", "copies").unionByName(without)


def exact_duplicate_files(current: DataFrame) -> DataFrame:
    """``first_path, paths, files, length`` for groups of two or more identical files.

    Files are grouped by length and SHA-256 of their bytes, so only a digest
    and the path cross the shuffle, never the content.
    """
    keyed = current.where(F.col("length") > 0).select("path", "length", F.sha2(F.col("content"), 256).alias("digest"))
    groups = (
        keyed.groupBy("length", "digest")
        .agg(F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("files") >= 2)
    )
    return groups.select(F.get("paths", 0).alias("first_path"), "paths", "files", "length")


# Longs of the bitmap in which a set marks its tokens; far larger sets fill it, and then it rules nothing out.
MARK_WORDS = 8
_MARKS = tuple(f"m{i}" for i in range(MARK_WORDS))


def minhash_signatures(sets: DataFrame, key: str, tokens_col: str, num_hashes: int) -> DataFrame:
    """``key, h0 .. h{n-1}, m0 .. m7``: MinHash values and a bitmap of each token set.

    Tokens are exploded and hashed with ``num_hashes`` seeded 64-bit xxhash
    columns inside generated code; the minima are a hash aggregation with
    map-side combining, so no set is ever gathered into one task.
    """
    tokens = sets.select(key, F.explode(tokens_col).alias("_t"))
    hashes = [F.xxhash64(F.lit(i), F.col("_t")).alias(f"h{i}") for i in range(num_hashes)]
    marked = tokens.select(key, *hashes, F.pmod(F.xxhash64("_t"), F.lit(64 * MARK_WORDS)).cast("int").alias("_at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_at") % 64)
    marks = [F.bit_or(F.when(F.floor(F.col("_at") / 64) == i, bit).otherwise(F.lit(0).cast("long"))).alias(m) for i, m in enumerate(_MARKS)]
    return marked.groupBy(key).agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(num_hashes)], *marks)


def _may_reach(threshold: float) -> Column:
    """Whether the sets of rows ``a`` and ``b`` can have that similarity, by their sizes and bitmaps.

    Every mark that the other bitmap lacks is a token that the other set lacks.
    """

    def most_shared(one: str, other: str) -> Column:
        lacking = (F.bit_count(F.col(f"{one}.{m}").bitwiseAND(F.bitwise_not(F.col(f"{other}.{m}")))) for m in _MARKS)
        return F.col(f"{one}.n") - reduce(Column.__add__, lacking)

    shared = F.least(most_shared("a", "b"), most_shared("b", "a"))
    # The margin is for rounding; pairs are compared in full afterwards.
    return shared >= (threshold - 1e-9) * (F.col("a.n") + F.col("b.n") - shared)


def candidate_pairs(sets: DataFrame, threshold: float, bands: int, rows_per_band: int) -> DataFrame:
    """``ka, kb``: different sets of ``set_key, s`` that share a band and can reach the threshold.

    The bitmaps rule out most pairs inside the join, before any row of them is
    shuffled or a set is fetched for them.
    """
    sig = minhash_signatures(sets, "set_key", "s", bands * rows_per_band)
    band_keys = [
        F.xxhash64(F.lit(b), *[F.col(f"h{b * rows_per_band + j}") for j in range(rows_per_band)])
        for b in range(bands)
    ]
    sizes = sets.groupBy("set_key").agg(F.max(F.size("s")).alias("n"))
    banded = sig.join(sizes, "set_key").select("set_key", "n", *_MARKS, F.explode(F.array(*band_keys)).alias("bucket"))
    banded = fs.written(banded, "set-bands")
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("bucket")
    banded = fs.written(banded.join(shared, "bucket", "left_semi"), "shared-bands")
    a, b = banded.alias("a"), banded.alias("b")
    pairs = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.set_key") < F.col("b.set_key")) & _may_reach(threshold))
    return pairs.select(F.col("a.set_key").alias("ka"), F.col("b.set_key").alias("kb")).distinct()


def near_duplicate_pairs(
    docs: DataFrame,
    key: str = "path",
    tokens_col: str = "tokens",
    threshold: float = 0.8,
    min_tokens: int = 5,
    bands: int = 10,
    rows_per_band: int = 5,
) -> DataFrame:
    """``path_a, path_b, jaccard`` for pairs whose distinct-token sets have
    Jaccard similarity of at least ``threshold``.

    Identical sets count as one, and different ones are banded by MinHash
    (``bands`` bands of ``rows_per_band`` hashes): two sets share a band with
    probability 1 - (1 - J^r)^b, about 0.9999 at J = 0.9 with the defaults.
    Candidates are verified with the exact Jaccard, so no reported pair is
    below ``threshold``.
    """
    sets = docs.select(key, F.array_sort(F.array_distinct(tokens_col)).alias("s")).where(F.size("s") >= min_tokens)
    # Several branches read the sets.  Members stay one row per path, never one
    # array per group, so a set shared by a large share of the mail is never collected.
    sets = fs.written(sets.withColumn("set_key", F.unhex(F.sha2(F.to_json("s"), 256))), "token-sets")
    candidates = fs.written(candidate_pairs(sets, threshold, bands, rows_per_band), "candidate-pairs")
    wanted = candidates.select(F.explode(F.array("ka", "kb")).alias("set_key")).distinct()
    compared = sets.select("set_key", "s").join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"])
    ga = compared.select(F.col("set_key").alias("ka"), F.col("s").alias("sa"))
    gb = compared.select(F.col("set_key").alias("kb"), F.col("s").alias("sb"))
    verified = (
        candidates.join(ga, "ka")
        .join(gb, "kb")
        .select(
            "ka",
            "kb",
            (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("jaccard"),
        )
        .where(F.col("jaccard") >= threshold)
    )
    members = sets.select(F.col(key).alias("p"), "set_key")
    ma = members.select("p", F.col("set_key").alias("ka"))
    mb = members.select(F.col("p").alias("q"), F.col("set_key").alias("kb"))
    across = verified.join(ma, "ka").join(mb, "kb").select("p", "q", "jaccard")
    # Copies with one token set pair up among themselves with Jaccard 1.
    within = (
        ma.join(mb, F.col("ka") == F.col("kb"))
        .where(F.col("p") < F.col("q"))
        .select("p", "q", F.lit(1.0).alias("jaccard"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("p", "q").alias("path_a"), F.greatest("p", "q").alias("path_b"), "jaccard"
    )


# Reference SQL (DuckDB) for byte-identical file groups, comparing content itself.
EXACT_DUPLICATE_FILES_SQL = """
WITH ranked AS (
  SELECT path, length, content,
         row_number() OVER (PARTITION BY path ORDER BY modified DESC, length DESC, content DESC) AS rn
  FROM mail_files),
groups AS (
  SELECT list(path ORDER BY path) AS paths, count(*) AS files, length
  FROM ranked WHERE rn = 1 AND length > 0
  GROUP BY content, length HAVING count(*) >= 2)
SELECT paths[1] AS first_path, paths, files, length FROM groups
"""
