"""Exact duplicates of a new batch against a stored snapshot, and within the batch.

A snapshot of known texts never changes, so it carries static binary-fuse
filters: nine bits a text answer "surely new" for almost every incoming
digest without touching the stored ones.  The digests that pass are joined
with the exact buckets, where length and all 256 bits of the SHA-256 of the
normalised bytes must agree; the texts themselves stay where they are.
Repeats inside the batch are grouped first, so a text that makes up a third
of all rows is one digest from then on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailspark.llm.textbytes import mix
from mailspark.sources import fs

# Digests that one filter covers, about; more data means more filters.
FILTER_KEYS = 500_000

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY body ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY body ORDER BY chars DESC, doc_id) AS kept,
       sha256(body) AS text_sha256
FROM texts
"""


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, chars, bytes, sha``: what decides equality, without the text.

    Texts are equal when they agree after deleting ASCII white space; null is
    the empty text.
    """
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), body.alias("body")).select(
        "doc_id", "chars", F.octet_length("body").alias("bytes"), F.sha2(F.col("body").cast("binary"), 256).alias("sha")
    )


def groups(rows: DataFrame, *apart: str) -> DataFrame:
    """One row per distinct text: its size, and the row to keep (longest original, then smallest id).

    Rows that differ in the columns ``apart`` are grouped apart.
    """
    best = F.min(F.struct((-F.col("chars")).alias("less"), "doc_id"))
    return rows.groupBy("sha", "bytes", *apart).agg(best.alias("best"), F.count(F.lit(1)).alias("n"))


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of every key, in neighbouring segments, and its fingerprint."""
    h = mix(keys + np.uint64(seed))
    base = ((h >> np.uint64(32)) * np.uint64(segment * segments) >> np.uint64(32)).astype(np.int64)
    low = np.int64(segment - 1)
    one = (base + segment) ^ ((h >> np.uint64(18)).astype(np.int64) & low)
    two = (base + 2 * segment) ^ (h.astype(np.int64) & low)
    return np.stack((base, one, two)), (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A binary-fuse filter of distinct 64-bit keys: seed, segment size, segments, fingerprints.

    Keys alone in a slot are peeled off round by round; filling the slots in
    the opposite order makes the three slots of each key XOR to its fingerprint.
    """
    n = max(2, len(keys))
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    capacity = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    segments = max(1, int(np.ceil(capacity / segment)) - 2)
    size, seed = (segments + 2) * segment, 0
    while True:
        seed += 1
        slots, prints = _slots(keys, seed, segment, segments)
        count = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, dtype=np.int64)
        for s in slots:
            np.bitwise_xor.at(owner, s, np.arange(len(keys)))
        peeled, left = [], len(keys)
        while left:
            alone = np.flatnonzero(count == 1)
            who, at = np.unique(owner[alone], return_index=True)
            if not len(who):
                break
            peeled.append((who, alone[at]))
            left -= len(who)
            for s in slots[:, who]:
                np.subtract.at(count, s, 1)
                np.bitwise_xor.at(owner, s, who)
        if not left:
            break
    table = np.zeros(size, dtype=np.uint8)
    for who, at in reversed(peeled):
        a, b, c = slots[:, who]
        table[at] = prints[who] ^ table[a] ^ table[b] ^ table[c] ^ table[at]
    return seed, segment, segments, table.tobytes()


def may_contain(keys: np.ndarray, seed: int, segment: int, segments: int, table: bytes) -> np.ndarray:
    """False only for keys that the filter was not built from."""
    slots, prints = _slots(keys, seed, segment, segments)
    a, b, c = np.frombuffer(table, dtype=np.uint8)[slots]
    return (a ^ b ^ c) == prints


def snapshot_filters(known: DataFrame, parts: int) -> DataFrame:
    """The filters of a snapshot's groups, one for each of ``parts`` ranges of digests."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame([(rows["part"].iloc[0], *build_filter(keys))], columns=["part", "seed", "segment", "segments", "prints"])

    return _keyed(known, parts).select("part", "key").groupBy("part").applyInPandas(
        build, "part long, seed long, segment long, segments long, prints binary"
    )


def _keyed(rows: DataFrame, parts: int) -> DataFrame:
    return rows.withColumn("key", F.xxhash64("sha", "bytes")).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))


def screen(incoming: DataFrame, filters: DataFrame, parts: int) -> DataFrame:
    """Incoming groups with ``maybe``: whether a snapshot filter has seen the digest."""

    def probe(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        maybe = np.zeros(len(rows), dtype=bool)
        for f in stored.itertuples():
            maybe |= may_contain(rows["key"].to_numpy().view(np.uint64), f.seed, f.segment, f.segments, f.prints)
        return rows[["sha"]].assign(maybe=maybe)

    flags = _keyed(incoming, parts).select("part", "key", "sha").groupBy("part").cogroup(filters.groupBy("part"))
    return incoming.join(flags.applyInPandas(probe, "sha string, maybe boolean"), "sha")


def merge_batch(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Groups of the snapshot and of a new batch as one set of groups.

    Surely new digests pass as they are; the others meet the exact buckets.
    """
    parts = 1 + max(known.count(), incoming.count()) // FILTER_KEYS
    filters = fs.written(snapshot_filters(known, parts), "snapshot-filters")
    screened = fs.written(screen(incoming, filters, parts), "screened")
    hits = screened.where("maybe").select("sha", "bytes", F.col("best").alias("best2"), F.col("n").alias("n2"))
    joined = known.join(hits, ["sha", "bytes"], "full_outer").select(
        "sha", "bytes", F.least("best", "best2").alias("best"), (F.coalesce("n", F.lit(0)) + F.coalesce("n2", F.lit(0))).alias("n")
    )
    return joined.unionByName(screened.where(~F.col("maybe")).drop("maybe"))


def exact_duplicates(docs: DataFrame, in_snapshot: Column | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    ``in_snapshot`` tells which rows are the stored snapshot; the others arrive
    as the new batch.  It changes the work, never the result; by default a
    hash of the id halves the table.  Of equal texts the one with most code
    points stays, then the smallest id.  Rows that repeat a ``doc_id`` all
    count and share a decision; null ids sort first.  Only ``doc_id`` and
    ``text`` are read, and an empty table gives an empty result.
    """
    split = F.xxhash64("doc_id") % 2 == 0 if in_snapshot is None else in_snapshot
    rows = fs.written(fingerprints(docs).withColumn("old", F.coalesce(split, F.lit(False))), "fingerprints")
    texts = fs.written(groups(rows, "old"), "distinct-texts")
    merged = merge_batch(texts.where("old").drop("old"), texts.where(~F.col("old")).drop("old")).select("sha", "bytes", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"))
    return rows.join(merged, ["sha", "bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")
    )
