"""Approximate nearest neighbours by inner product over learned partitions.

On a bounded sample, the exact neighbour graph is cut into partitions of equal
size that keep neighbours together, and a small classifier learns to tell a
vector's partition.  It then places every vector, and sends a query to its
most probable partitions.  The sample also shows how many partitions a query
must visit.  Candidates are ranked by exact double-precision products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from mailspark.sources import fs

MAX_SAMPLE = 8000
# A visit costs a copy of the query and k rows of output, so few large partitions are cheaper than
# many small ones.  There are 16, fewer if they held less than 500 vectors, and more once they outgrow
# a block, up to the most that the sample can teach.
PARTITIONS, LEAST_ROWS, MAX_PARTITIONS = 16, 500, 256
MIN_RECALL = 0.96
# Rows of one block of candidates, of the queries that meet it in one task, and of one product.
BLOCK, QUERY_GROUP, QUERY_BLOCK = 16384, 16384, 256


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` of the vectors that can be searched: not null, zero or with null or non-finite parts."""
    v = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    return vectors.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & fine)


def balanced_partitions(neighbours: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` parts of nearly equal size.

    Starts from the nearest of ``parts`` spread vectors.  Each round, vertices
    ask for the part where most of their neighbours are, the surest first, and
    a full part refuses more.
    """
    n = len(vectors)
    room = int(np.ceil(1.1 * n / parts))
    centres = vectors[np.linspace(0, n - 1, parts).astype(int)]
    wish = vectors @ centres.T
    label = np.zeros(n, dtype=np.int64)
    for step in range(rounds):
        if step:
            wish = np.zeros((n, parts))
            np.add.at(wish, (np.repeat(np.arange(n), neighbours.shape[1]), label[neighbours].ravel()), 1.0)
            wish[np.arange(n), label] += 0.5
        order, left = np.argsort(-wish, axis=1, kind="stable"), np.full(parts, room)
        for i in np.argsort(-wish.max(axis=1), kind="stable"):
            open_parts = order[i][left[order[i]] > 0]
            label[i] = open_parts[0]
            left[label[i]] -= 1
    return label


def fit_router(vectors: np.ndarray, label: np.ndarray, parts: int, steps: int = 150) -> np.ndarray:
    """Weights of a softmax classifier from a vector (and a constant) to its partition."""
    x = np.hstack((vectors, np.ones((len(vectors), 1))))
    x /= np.linalg.norm(x, axis=1).mean()
    weights, speed, spread = np.zeros((x.shape[1], parts)), 0.0, 0.0
    target = np.eye(parts)[label]
    for step in range(1, steps + 1):
        z = x @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        slope = x.T @ (p / p.sum(axis=1, keepdims=True) - target) / len(x) + 1e-6 * weights
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.3 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def probabilities(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Order-preserving scores of every partition for every vector."""
    return vectors @ weights[:-1] + weights[-1]


def _graph_rows(vectors: np.ndarray, first: int, rows: int = 512, degree: int = 10) -> np.ndarray:
    """The nearest others of some rows, one block of products at a time."""
    scores = vectors[first : first + rows] @ vectors.T
    scores[np.arange(len(scores)), first + np.arange(len(scores))] = -np.inf
    return np.argpartition(-scores, degree, axis=1)[:, :degree]


def fit_index(sample: np.ndarray, parts: int, k: int) -> tuple[np.ndarray, int]:
    """The router's weights and the number of partitions a query visits.

    A fifth of the sample, left out of the fit, asks for its neighbours; the
    partitions visited are the fewest that reach ``MIN_RECALL`` there.
    """
    asked, known = sample[::5], np.delete(sample, np.s_[::5], axis=0)
    if parts < 2 or len(known) <= 2 * k:
        return np.zeros((sample.shape[1] + 1, 1)), 1
    near = np.vstack([_graph_rows(known, first) for first in range(0, len(known), 512)])
    weights = fit_router(known, balanced_partitions(near, known, parts), parts)
    place = probabilities(known, weights).argmax(axis=1)
    best = np.argpartition(-(asked @ known.T), k, axis=1)[:, :k]
    rank = np.argsort(np.argsort(-probabilities(asked, weights), axis=1), axis=1)
    at = np.sort(np.take_along_axis(rank, place[best], axis=1).ravel())
    return weights, int(at[int(np.ceil(MIN_RECALL * len(at))) - 1]) + 1


def _top(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``rows`` for each query, ties to the smaller id."""
    q, x = np.stack(queries["v"]), np.stack(rows["v"])
    qid, xid = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    order = np.argsort(xid, kind="stable")
    x, xid, out = x[order], xid[order], []
    fast = q @ x.T
    for i in range(len(q)):
        if len(xid) > k + 1:
            # Block products may differ in their last bits, so all near the limit are computed anew.
            limit = np.partition(fast[i], len(xid) - k - 1)[len(xid) - k - 1]
            close = np.flatnonzero(fast[i] >= limit - 1e-9 * max(1.0, abs(limit)))
        else:
            close = np.arange(len(xid))
        close = close[xid[close] != qid[i]]
        exact = (x[close] * q[i]).sum(axis=1)
        first = np.lexsort((xid[close], -exact))[:k]
        out.append(pd.DataFrame({"query_id": qid[i], "vec_id": xid[close][first], "score": exact[first]}))
    return pd.concat(out)


def block_counts(placed: DataFrame) -> DataFrame:
    """``part, blocks``: into how many blocks the rows of each partition go.

    Rows are dealt by a hash, so blocks aim at an eighth less than ``BLOCK``.
    """
    return placed.groupBy("part").agg((1 + F.floor(F.count(F.lit(1)) / (BLOCK * 7 // 8))).alias("blocks"))


def in_blocks(placed: DataFrame, counts: DataFrame) -> DataFrame:
    """The placed rows with the ``block`` of their partition that they belong to."""
    return placed.join(F.broadcast(counts), "part").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(7)), "blocks")).drop("blocks")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest of every query row.

    ``vectors`` has ``vec_id, embedding``.  All rows but the query's own are
    candidates; the score is their inner product.  Vectors that are null,
    zero or not finite take no part, and rows that repeat an id count once.
    Vectors must have one length.
    """
    rows = fs.written(usable(vectors).dropDuplicates(["vec_id"]), "vectors")
    n = rows.count()
    sample = [r.v for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_SAMPLE).select("v").collect()]
    if not sample:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    parts = int(min(MAX_PARTITIONS, max(1, min(PARTITIONS, n // LEAST_ROWS), n // BLOCK)))
    weights, visits = fit_index(np.array(sample), parts, k)
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def placed(count: int):
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    score = probabilities(np.stack(batch["v"]), shared.value)
                    yield batch.assign(parts=list(np.argsort(-score, axis=1, kind="stable")[:, :count]))

        return place

    schema = "vec_id long, v array<double>, parts array<long>"
    base = fs.written(rows.mapInPandas(placed(1), schema).select("vec_id", "v", F.col("parts")[0].alias("part")), "placed-vectors")
    counts = block_counts(base)
    asked = rows.where(is_query).mapInPandas(placed(visits), schema).select("vec_id", "v", F.explode("parts").alias("part"))
    asked = asked.join(F.broadcast(counts), "part").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    # More queries than one task should hold meet copies of the block in several tasks.
    groups = 1 + rows.where(is_query).count() // QUERY_GROUP
    asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(groups)))
    base = in_blocks(base, counts).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(found):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat([_top(queries[i : i + QUERY_BLOCK], found, k) for i in range(0, len(queries), QUERY_BLOCK)])

    hits = asked.groupBy("part", "block", "group").cogroup(base.groupBy("part", "block", "group")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
