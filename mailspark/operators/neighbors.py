"""Exact nearest neighbours between topic mixtures by cosine similarity.

Every query has to be held against most of the corpus, as topic mixtures lie
close together.  The work is cut so that a pair costs next to nothing:

1. Mixtures become unit vectors; all-zero mixtures take no part.  Identical
   vectors are collapsed into one point that keeps only its ``k`` smallest
   keys (a larger key with the same similarity can never rank), so a mixture
   shared by many copies of one message is compared once.
2. Cell centres are a sample of the points, about the square root of their
   number and never more than ``max_cells``.  Sampling follows the data, so
   dense regions get more, smaller cells.  Every point joins its nearest
   centre; a cell's radius is the largest angle between the centre and a
   member.
3. A query first searches its nearest cells.  A cell is split by hash into
   parts of about ``_MEMBERS`` members, and its visitors into parts of about
   ``_QUERIES`` queries, from per-cell counts, so a hot cell becomes many
   bounded blocks.  Each block is one matrix product in a cogrouped
   ``applyInPandas`` and emits only its local ``k`` best per query.
4. The ``k``-th best similarity found there is nearly always the final one.
   With it, large blocks of queries meet large blocks of the corpus.  A cell
   whose centre lies at angle ``a`` from the query, with radius ``r``, holds
   nothing closer than ``cos(max(0, a - r))`` and may be passed over.  In the
   others one product in single precision shows which queries have anything
   as good, and only those are compared exactly.
5. A ranking window, whose group limit Spark applies before the shuffle,
   keeps each query's ``k`` best by similarity, ties by key.

Only bounded tables reach the driver or are broadcast: the centres (at most
``max_cells`` rows) and the per-cell counts and radii.  Cell assignment and
the bound test are numpy matrix products inside ``mapInPandas``, one batch of
rows at a time.  The task-side functions are closures over numpy and pandas
only, so executors can run them without this package installed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailspark.sources import fs

MAX_CELLS = 65536
# Nearest cells that a query searches first.
_PROBES = 16
_CHUNK = 1024
_MEMBERS = 2048
_QUERIES = 1024
# Corpus rows and queries of a large block: a few seconds' work and some 100 MB.
_BLOCK_MEMBERS = 1 << 16
_BLOCK_QUERIES = 1 << 17


def unit_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``key, u``: each vector scaled to unit length; zero or null vectors are dropped."""
    norm = F.sqrt(F.aggregate(F.col("v"), F.lit(0.0), lambda acc, x: acc + x * x))
    staged = df.select(F.col(key).alias("key"), F.col(vector).alias("v")).withColumn("norm", norm)
    return staged.where(F.col("norm") > 0).select("key", F.transform("v", lambda x: x / F.col("norm")).alias("u"))


def _collapse(units: DataFrame, k: int) -> DataFrame:
    """``u, keys``: one row per distinct vector with its ``k`` smallest keys."""
    w = Window.partitionBy("u").orderBy("key")
    kept = units.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return kept.groupBy("u").agg(F.array_sort(F.collect_list("key")).alias("keys"))


def _matrix(values) -> np.ndarray:
    # Driver side only: task-side functions inline this so that executors
    # need numpy and pandas but not this package.
    return np.stack([np.asarray(v, dtype=np.float64) for v in values]) if len(values) else np.zeros((0, 0))


def _assign(centres: np.ndarray):
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            sims = np.vstack(pdf["u"].values).astype(np.float64) @ centres.T
            cell = sims.argmax(axis=1)
            best = np.clip(sims[np.arange(len(cell)), cell], -1.0, 1.0)
            yield pd.DataFrame({"cell": cell.astype(np.int32), "u": pdf["u"], "keys": pdf["keys"], "angle": np.arccos(best)})

    return run


def _visits(centres: np.ndarray, radius: np.ndarray, size: np.ndarray, k: int, probes: int = _PROBES):
    """Emit ``key, u, cell`` for the ``probes`` cells nearest to each query, and for more until they hold ``k`` members."""
    members = np.where(np.isfinite(radius), size, 0)

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), _CHUNK):
                part = pdf.iloc[start : start + _CHUNK]
                order = np.argsort(-(np.vstack(part["u"].values).astype(np.float64) @ centres.T), axis=1, kind="stable")
                held = members[order]
                near = (np.cumsum(held > 0, axis=1) <= probes) | (np.cumsum(held, axis=1) - held < k)
                visited = np.zeros_like(near)
                np.put_along_axis(visited, order, near & (held > 0), axis=1)
                qi, ci = np.nonzero(visited)
                yield pd.DataFrame({"key": part["key"].values[qi], "u": part["u"].values[qi], "cell": ci.astype(np.int32)})

    return run


def _best_rows(k: int):
    """Turn pairs of a query's and a member's position into each query's ``k`` best keys, ties by key."""

    def run(queries: np.ndarray, keys: np.ndarray, qi: np.ndarray, mi: np.ndarray, sims: np.ndarray) -> pd.DataFrame:
        counts = np.fromiter((len(keys[j]) for j in mi), dtype=np.int64, count=len(mi))
        q_all = np.repeat(qi, counts)
        sim_all = np.repeat(sims, counts)
        key_all = np.array([x for j in mi for x in keys[j]], dtype=object)
        order = np.lexsort((key_all.astype(str), -sim_all, q_all))
        q_sorted = q_all[order]
        first = np.r_[0, np.flatnonzero(np.diff(q_sorted)) + 1]
        within = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
        keep = order[within < k]
        return pd.DataFrame({"key": np.asarray(queries, dtype=object)[q_all[keep]], "similar_key": key_all[keep], "similarity": sim_all[keep]})

    return run


def _block_best(k: int):
    """Each query's ``k`` best members of one block, from one matrix product.

    Every member at least as similar as the ``k``-th best member is kept, so
    ties are settled by key over all of them, as the final ranking does.
    """
    best = _best_rows(k)

    def run(qs: pd.DataFrame, ms: pd.DataFrame) -> pd.DataFrame:
        if qs.empty or ms.empty:
            return pd.DataFrame({"key": [], "similar_key": [], "similarity": []})
        sims = np.clip(np.vstack(qs["u"].values).astype(np.float64) @ np.vstack(ms["u"].values).astype(np.float64).T, 0.0, 1.0)
        m = sims.shape[1]
        edge = np.partition(sims, m - k, axis=1)[:, m - k] if m > k else sims.min(axis=1)
        qi, mi = np.nonzero(sims >= edge[:, None])
        return best(qs["key"].values, ms["keys"].values, qi, mi, sims[qi, mi])

    return run


def _block_rest(centres: np.ndarray, radius: np.ndarray, k: int):
    """Each query's ``k`` best members of a large block among those at least as similar as its ``least``.

    Rounding in single precision and in angles is far below the margins.
    """
    best = _best_rows(k)

    def run(qs: pd.DataFrame, ms: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"key": [], "similar_key": [], "similarity": []})]
        if qs.empty or ms.empty:
            return found[0]
        ms = ms.sort_values("cell")
        cells, starts = np.unique(ms["cell"].values, return_index=True)
        ends = np.r_[starts[1:], len(ms)]
        members = np.vstack(ms["u"].values).astype(np.float64)
        single = members.astype(np.float32)
        for start in range(0, len(qs), _CHUNK):
            part = qs.iloc[start : start + _CHUNK]
            u, least = np.vstack(part["u"].values).astype(np.float64), part["least"].values - 1e-9
            u32 = u.astype(np.float32)
            gap = np.arccos(np.clip(u @ centres[cells].T, -1.0, 1.0)) - radius[cells]
            near = gap <= np.arccos(np.clip(least, -1.0, 1.0))[:, None] + 1e-6
            hits = []
            for c, (lo, hi) in enumerate(zip(starts, ends)):
                asked = np.flatnonzero(near[:, c])
                if not len(asked):
                    continue
                top = (u32[asked] @ single[lo:hi].T).max(axis=1)
                asked = asked[top >= least[asked] - 1e-5]
                if not len(asked):
                    continue
                sims = np.clip(u[asked] @ members[lo:hi].T, 0.0, 1.0)
                edge = np.partition(sims, hi - lo - k, axis=1)[:, hi - lo - k] if hi - lo > k else sims.min(axis=1)
                qi, mi = np.nonzero(sims >= np.maximum(edge, least[asked])[:, None])
                hits.append((asked[qi], mi + lo, sims[qi, mi]))
            if hits and sum(len(h[0]) for h in hits):
                found.append(best(part["key"].values, ms["keys"].values, *map(np.concatenate, zip(*hits))))
        columns = {c: np.concatenate([f[c].to_numpy(dtype=kind) for f in found]) for c, kind in zip(found[0], (object, object, float))}
        return pd.DataFrame(columns)

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("key").orderBy(F.col("similarity").desc(), F.col("similar_key"))
    return found.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k)


def _search_rest(queries: DataFrame, assigned: DataFrame, near: DataFrame, centres: np.ndarray, radius: np.ndarray, size: np.ndarray, k: int) -> DataFrame:
    """``key, similar_key, similarity`` over all cells, given the ``k`` best rows of each query's nearest cells."""
    least = near.groupBy("key").agg(F.when(F.count(F.lit(1)) == k, F.min("similarity")).alias("least"))
    asked = queries.join(least, "key", "left").withColumn("least", F.coalesce("least", F.lit(-1.0)))
    # Small cells share a block, and a cell larger than a block is dealt over several.
    layout, block, filled = [], 0, 0
    for cell, n in enumerate(map(int, size)):
        if n and filled and filled + n > _BLOCK_MEMBERS:
            block, filled = block + 1, 0
        parts = max(1, -(-n // _BLOCK_MEMBERS))
        layout.append((cell, block, parts))
        block, filled = block + parts - 1, filled + n if parts == 1 else _BLOCK_MEMBERS
    spark = queries.sparkSession
    places = F.broadcast(spark.createDataFrame(layout, "cell int, block int, parts int"))
    query_blocks = -(-queries.count() // _BLOCK_QUERIES)
    left = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(block))).alias("mpart"),
        F.pmod(F.xxhash64("key"), F.lit(max(1, query_blocks))).cast("int").alias("qpart"),
        "key",
        "u",
        "least",
    )
    right = assigned.join(places, "cell").select(
        (F.col("block") + F.pmod(F.xxhash64("keys"), F.col("parts"))).cast("int").alias("mpart"),
        F.explode(F.sequence(F.lit(0), F.lit(max(1, query_blocks) - 1))).alias("qpart"),
        "cell",
        "u",
        "keys",
    )
    pairs = left.groupBy("mpart", "qpart").cogroup(right.groupBy("mpart", "qpart"))
    return pairs.applyInPandas(_block_rest(centres, radius, k), "key string, similar_key string, similarity double")


def nearest_by_cosine(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    key: str = "path",
    vector: str = "mixture",
    max_cells: int = MAX_CELLS,
    seed: int = 17,
    probes: int | None = None,
) -> DataFrame:
    """``key, rank, similar_key, similarity``: each query's ``k`` most similar corpus rows.

    ``queries`` and ``corpus`` both carry a string ``key`` and an array of
    non-negative doubles ``vector`` of one length.  Ranks run from 0; ties go
    to the smaller corpus key.  A query with fewer than ``k`` corpus rows gets
    them all; zero vectors on either side take no part.  With ``probes`` only
    that many nearest cells are searched for each query: the similarities stay
    exact, but a few of the most similar rows may be missed.
    """
    spark = corpus.sparkSession
    fs.ensure_checkpoint_dir(spark)
    # Spark would move the filter of zero vectors down to where vectors are made, and make each twice.
    queries, corpus = (fs.written(rows.select(key, vector), "vectors") for rows in (queries, corpus))
    points = _collapse(unit_vectors(corpus, key, vector), k).checkpoint(eager=True)
    n = points.count()
    out_schema = "key string, rank int, similar_key string, similarity double"
    if n == 0:
        return spark.createDataFrame([], out_schema)

    cells = max(1, min(max_cells, int(math.sqrt(n))))
    sample = points.sample(fraction=min(1.0, 2.0 * cells / n), seed=seed).limit(cells).collect()
    if not sample:
        sample = points.limit(1).collect()
    centres = _matrix([r["u"] for r in sample])

    assigned = points.mapInPandas(_assign(centres), "cell int, u array<double>, keys array<string>, angle double")
    assigned = assigned.checkpoint(eager=True)
    # Cells without members keep an infinite radius and are never visited.
    radius = np.full(len(sample), np.inf)
    size = np.zeros(len(sample), dtype=np.int64)
    for r in assigned.groupBy("cell").agg(F.max("angle").alias("r"), F.count(F.lit(1)).alias("n")).collect():
        radius[r["cell"]] = r["r"]
        size[r["cell"]] = r["n"]

    q = unit_vectors(queries, key, vector).checkpoint(eager=True)
    visits = q.mapInPandas(_visits(centres, radius, size, k, probes or _PROBES), "key string, u array<double>, cell int")
    visitors = {r["cell"]: r["n"] for r in visits.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Blocks of at most about _MEMBERS members and _QUERIES queries per cell.
    layout = spark.createDataFrame(
        [(c, -(-int(size[c]) // _MEMBERS), -(-int(v) // _QUERIES)) for c, v in visitors.items()],
        "cell int, member_parts int, query_parts int",
    )
    left = visits.join(F.broadcast(layout), "cell").select(
        "cell",
        F.explode(F.sequence(F.lit(0), F.col("member_parts") - 1)).alias("mpart"),
        F.pmod(F.xxhash64("key"), F.col("query_parts")).cast("int").alias("qpart"),
        "key",
        "u",
    )
    right = assigned.join(F.broadcast(layout), "cell").select(
        "cell",
        F.pmod(F.xxhash64("keys"), F.col("member_parts")).cast("int").alias("mpart"),
        F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("qpart"),
        "u",
        "keys",
    )
    block = ["cell", "mpart", "qpart"]
    found = (
        left.groupBy(*block)
        .cogroup(right.groupBy(*block))
        .applyInPandas(_block_best(k), "key string, similar_key string, similarity double")
    )
    ranked = _ranked(found, k)
    if not probes:
        ranked = _ranked(_search_rest(q, assigned, ranked, centres, radius, size, k), k)
    return ranked.select("key", (F.col("_n") - 1).cast("int").alias("rank"), "similar_key", "similarity")
