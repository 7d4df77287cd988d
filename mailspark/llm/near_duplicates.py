"""Groups of near-duplicate texts by word shingles.

Each text is its set of distinct word shingles.  A fast similarity sketch has
one value per bin: in round i every shingle falls into a hashed bin, and a bin
keeps the smallest hash of its first round with any.  After as many rounds as
there are bins, round i fills one fixed bin, so none stays empty, and equal
bins estimate the Jaccard similarity with concentration bounds.  Texts with
the same values in a whole band of bins are candidates.  Links count only
after the full sets have been compared.

Texts with equal sets are one class from the start.  In every band bucket,
members are first compared with the member that shares most buckets, so a
large group of copies costs one comparison each.  Only members that are still
in different components are then compared with one another, after two tests have
ruled out the dissimilar ones.  One compares a one-bit version of the sketch.
The other is exact: each set also marks its shingles in a small bitmap, and
every mark that the other bitmap lacks is a shingle that the other set lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailspark.llm.textbytes import mix, shingle_sets, slices, weights
from mailspark.operators.graph import connected_components
from mailspark.sources import fs

# 48 bands of 6 bins miss a pair of similarity 0.8 once in two million.
BANDS, BAND_BINS = 48, 6
# Of the 288 one-bit bins, 29 differ on average at similarity 0.8; 60 are six standard deviations off.
MAX_DIFFERENT_BITS = 60
# Bits of the map in which a set marks its shingles; sets far larger than it fill it, and then it rules nothing out.
MARKS = 1024

_BITS = tuple(f"bits{i}" for i in range(5))
_MARKS = tuple(f"marks{i}" for i in range(MARKS // 64))

_EMPTY = np.uint64(2**64 - 1)


def similarity_sketch(items: np.ndarray, bins: int = BANDS * BAND_BINS) -> np.ndarray:
    """One value per bin for a non-empty set of 64-bit hashes; see the module's text."""
    best, first = np.full(bins, _EMPTY), 0
    while first < 2 * bins and best.max() == _EMPTY:
        last = min(bins if first < bins else 2 * bins, first + max(1, 4 * bins // len(items)))
        rounds = np.arange(first, last, dtype=np.uint64)[:, None]
        h = mix(items ^ mix(rounds + np.uint64(1)))
        if first < bins:
            at = (h >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
        else:
            at = np.broadcast_to(rounds - np.uint64(bins), h.shape)
        np.minimum.at(best, at.ravel().astype(np.int64), (rounds << np.uint64(52) | h & np.uint64(2**52 - 1)).ravel())
        first = last
    return best


def shingle_marks(items: np.ndarray) -> np.ndarray:
    """The bitmap of a set of 64-bit hashes, as longs."""
    marks = np.zeros(MARKS, dtype=np.uint8)
    marks[(items % np.uint64(MARKS)).astype(np.int64)] = 1
    return np.packbits(marks).view(np.int64)


def _sketch_rows(length: int):
    """Batches of texts to their set's size, key, band hashes, one-bit sketch and bitmap."""
    factors = weights(BAND_BINS)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                sizes, keys, bands, bits, marks = [], [], [], [], []
                for s in shingle_sets(data, offsets, length):
                    sizes.append(len(s))
                    marks.append(shingle_marks(s))
                    keys.append((mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)))
                    if not len(s):
                        bands.append(np.empty(0, dtype=np.int64))
                        bits.append(np.zeros(5, dtype=np.int64))
                        continue
                    bins = similarity_sketch(s)
                    bands.append(mix((bins.reshape(BANDS, BAND_BINS) * factors).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                    packed = np.packbits((bins >> np.uint64(20) & np.uint64(1)).astype(np.uint8))
                    bits.append(np.pad(packed, (0, 40 - len(packed))).view(np.int64))
                keys = np.array(keys, dtype=np.uint64).view(np.int64)
                maps = np.hstack((np.array(bits), np.array(marks)))
                ends = np.concatenate(([0], np.cumsum([len(b) for b in bands]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), *map(pa.array, keys.T), pa.ListArray.from_arrays(ends, np.concatenate(bands)), *map(pa.array, maps.T)],
                    names=["doc_id", "n", "key1", "key2", "bands", *_BITS, *_MARKS],
                )

    return rows


def sketches(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, n, key1, key2, bands``, the one-bit sketch and the bitmap of each text, read once."""
    schema = "doc_id long, n long, key1 long, key2 long, bands array<long>, " + ", ".join(f"{c} long" for c in (*_BITS, *_MARKS))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketch_rows(length), schema)


def _sets(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                sets = [s.view(np.int64) for s in shingle_sets(data, offsets, length)]
                ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(sets))], names=["id", "items"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "id long, items array<long>")


def _may_link(percent: int) -> Column:
    """Whether rows ``a`` and ``b`` can be similar enough, by their sketches and bitmaps."""
    different = reduce(Column.__add__, (F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in _BITS))

    def at_most_shared(one: str, other: str) -> Column:
        lacking = (F.bit_count(F.col(f"{one}.{c}").bitwiseAND(F.bitwise_not(F.col(f"{other}.{c}")))) for c in _MARKS)
        return F.col(f"{one}.n") - reduce(Column.__add__, lacking)

    shared = F.least(at_most_shared("a", "b"), at_most_shared("b", "a"))
    return (different <= MAX_DIFFERENT_BITS) & ((100 + percent) * shared >= percent * (F.col("a.n") + F.col("b.n")))


def _linked(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    texts = docs.select("doc_id", "text").join(ids.hint("shuffle_hash"), "doc_id", "left_semi")
    sets = fs.written(_sets(texts, length), "shingle-sets")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b"
    )
    shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("total"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def similar_pairs(reps: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Verified links between classes that hold their graph together.

    Two linked texts are always in one component of the result, but of the
    links inside a component only some are listed.
    """
    spread = reps.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = fs.written(spread.join(shared, "band"), "band-members")
    weight = members.groupBy("id").agg(F.sum("n").alias("w"))
    centre = members.join(weight, "id").groupBy("band").agg(F.max_by("id", F.struct("w", -F.col("id"))).alias("c"))
    bits = fs.written(reps.join(weight, reps["doc_id"] == weight["id"]).select("id", "n", *_BITS, *_MARKS), "member-bits")
    near = _may_link(percent)

    def plausible(pairs: DataFrame) -> DataFrame:
        a, b = bits.alias("a"), bits.alias("b")
        return pairs.join(a, F.col("x") == F.col("a.id")).join(b, F.col("y") == F.col("b.id")).where(near).select(F.col("x").alias("a"), F.col("y").alias("b"))

    stars = members.join(centre, "band").where("id != c").select(F.least("id", "c").alias("x"), F.greatest("id", "c").alias("y")).distinct()
    stars = fs.written(plausible(stars), "centre-pairs")
    links = fs.written(_linked(stars, docs, length, percent), "centre-links")

    parts = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")
    placed = members.select("band", "id").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_bands = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("band")
    placed = fs.written(placed.join(open_bands, "band").join(bits, "id"), "open-members")
    across = placed.alias("a").join(placed.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.component") < F.col("b.component")) & near)
    across = across.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    rest = fs.written(across.join(stars, ["a", "b"], "left_anti"), "open-pairs")
    return links.unionByName(_linked(rest, docs, length, percent))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two texts are linked when their shingles of ``length`` words (A-Z
    lower-cased, split at ASCII white space) share at least ``percent`` per
    cent of their union; a component is all that links reach, named by its
    smallest id, which is the one kept.  A text with fewer words is a single
    shingle.  Null, empty and blank texts have none and stand alone, as does a
    row with a null id.  Rows that repeat a ``doc_id`` share a component.
    """
    seen = fs.written(sketches(docs, length), "sketches")
    filled = seen.where("n > 0 and doc_id is not null")
    classes = fs.written(filled.groupBy("key1", "key2").agg(F.min("doc_id").alias("rep")), "classes")
    reps = fs.written(filled.drop("key1", "key2").join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi"), "representatives")
    parts = connected_components(fs.written(similar_pairs(reps, docs, length, percent), "links"), "a", "b")
    named = classes.join(parts, classes["rep"] == parts["node"], "left").select("key1", "key2", F.coalesce("component", "rep").alias("component_id"))
    return seen.join(named, ["key1", "key2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
