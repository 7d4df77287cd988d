"""Long runs of words that occur more than once in a corpus, found by doubling lengths.

A window of ``length`` words can only occur twice if each shorter window
inside it does.  So the search starts with short windows and extends those
that repeat to twice their length, level by level, until the wanted length is
reached or nothing repeats any more.

Below the full length, one short window can speak for many long ones: of the
short windows inside a long one, the one with the least hash.  Equal long
windows choose the same, so only about one position in ten is counted.

A level counts hashes over the whole corpus and reports the windows that occur
once.  Each of them has one owner, which the count itself yields, so common
windows never have to be sent back to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mailspark.llm.textbytes import _BASE, mix, powers, slices, word_hashes
from mailspark.sources import fs

LENGTH = 35
# Shorter windows occur too often by chance to rule anything out.
SHORTEST = 16


def levels(length: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths from the first level to ``length``, each at most twice the one before."""
    out = [length]
    while (out[0] + 1) // 2 >= shortest:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    return choose(values[: len(values) - width + span], values[width - span :]) if span < width else values


def representatives(words: np.ndarray, first: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``window`` words the least hash of a run of ``length`` words in it.

    Also returns the hashes of all those runs.  ``first`` holds the index of
    each text's first word; windows that leave their text get the value 0.
    """
    if len(words) < window:
        return np.zeros(len(words), dtype=np.uint64), np.zeros(len(words), dtype=np.uint64)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(len(words)), out=total[1:])
    runs = mix((total[length:] - total[:-length]) * powers(len(words) - length + 1, pow(_BASE, -1, 1 << 64))) | np.uint64(1)
    least = np.zeros(len(words), dtype=np.uint64)
    least[: len(words) - window + 1] = _sliding(runs, window - length + 1, np.minimum)
    for a, b in zip(first[:-1], first[1:]):
        least[max(a, b - window + 1) : b] = 0
    return least, np.concatenate((runs, np.zeros(length - 1, dtype=np.uint64)))


def _alive(words: np.ndarray, first: np.ndarray, single: np.ndarray, done: list[int], window: int) -> np.ndarray:
    """Which windows may occur elsewhere, after the levels ``done`` reported the hashes ``single``."""
    alive = np.zeros(len(words), dtype=bool)
    for a, b in zip(first[:-1], first[1:]):
        alive[a : max(a, b - window + 1)] = True
    for length in done:
        alive &= ~np.isin(representatives(words, first, length, window)[0], single)
    return alive


def _candidate_rows(length: int, done: list[int], window: int):
    """Hashes of the runs of ``length`` words that stand for a window still in question."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                words, first = word_hashes(data, offsets, fold=False)
                least, runs = representatives(words, first, length, window)
                if done:
                    single = part["single"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                    least[~_alive(words, first, single, done, window)] = 0
                # A run counts where a window that holds it chose its hash.
                chosen = _sliding(np.concatenate((np.zeros(window - length, dtype=np.uint64), least)), window - length + 1, np.maximum)
                at = np.flatnonzero((chosen == runs) & (runs > 0))
                keys = part["row_key"].to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(runs[at].view(np.int64)), pa.array(keys[np.searchsorted(first, at, "right") - 1])], names=["run", "row_key"])

    return rows


def _kept_rows(done: list[int], window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                words, first = word_hashes(data, offsets, fold=False)
                single = part["single"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                starts = np.concatenate((_alive(words, first, single, done, window), np.zeros(window, dtype=bool))).astype(np.int32)
                depth = np.cumsum(starts)
                depth[window:] -= depth[:-window].copy()
                stays = depth[: len(words)] == 0
                kept = []
                for a, b, i, j in zip(offsets[:-1], offsets[1:], first[:-1], first[1:]):
                    kept.append(b" ".join(compress(data[a:b].tobytes().split(), stays[i:j].tolist())))
                left = np.concatenate(([0], np.cumsum(stays)))[first]
                counts = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts), pa.array(counts - np.diff(left)), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"]
                )

    return rows


def remove_repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row: the words outside repeated passages.

    A word goes if a run of ``length`` words around it also starts anywhere
    else, in the same text or another; all copies go.  Runs are judged on the
    texts as they came.  Words are divided by ASCII white space and compared
    as they are; ``kept`` joins the rest by single spaces.  Null and empty
    texts have no words.  Rows that repeat an id, or have none, are texts of
    their own, so a long text stored twice goes from both rows.

    Words and runs are compared by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    single, asked, done = None, texts, []
    for size in levels(length):
        counted = asked.drop("doc_id").mapInArrow(_candidate_rows(size, done, length), "run long, row_key long")
        # The only owner of a run that occurs once; its hash means nothing in any other text.
        owners = counted.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("row_key").alias("row_key"))
        seen = Observation()
        owners = owners.observe(seen, F.count_if(F.col("n") > 1).alias("repeated"))
        once = fs.written(owners.where("n = 1").select("row_key", "run"), "single-runs")
        single = once if single is None else single.unionByName(once)
        done.append(size)
        lists = single.groupBy("row_key").agg(F.collect_list("run").alias("single"))
        asked = texts.join(lists.hint("shuffle_hash"), "row_key", "left").select("doc_id", "text", "row_key", F.coalesce("single", F.array().cast("array<long>")).alias("single"))
        if not seen.get["repeated"]:
            break
    return asked.mapInArrow(_kept_rows(done, length), "doc_id long, n_words long, n_removed long, kept string")
