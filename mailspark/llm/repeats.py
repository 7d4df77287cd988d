"""Long passages that occur more than once anywhere in a corpus, found by suffix order.

A suffix array over all texts at once would not fit anywhere, and most of it
would say "unique".  So every window of ``length`` bytes is first filed under
its minimiser, the byte run with the smallest hash inside it: equal windows
share it.  Neighbouring windows with one minimiser form a stretch of text.
Stretches whose minimiser occurs once are unique, and equal stretches are
repeats as a whole.  What remains are different stretches that share a
minimiser, at the edges of repeats.  Their text is gathered by minimiser and
put in suffix order, where equal windows are neighbours: each learns whether it
has an earlier and a later match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.llm.textbytes import _BASE, _BYTE, mix, powers, slices
from mailspark.sources import fs

WINDOW = 200
# Bytes of a minimiser; a longer one makes fewer false meetings, a shorter one fewer stretches.
SEED = 64
# Text that is worked on at once.
BLOCK = 2 << 20


def stretches(data: np.ndarray, offsets: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one minimiser: key, content hash, text index, start, windows.

    ``offsets`` cut ``data`` into texts; a window never leaves its text.
    """
    n = len(data)
    if n < window:
        return (np.empty(0, dtype=np.uint64),) * 2 + (np.empty(0, dtype=np.int64),) * 3
    back = powers(n, pow(_BASE, -1, 1 << 64))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * powers(n), out=total[1:])
    runs = mix((total[seed:] - total[:-seed]) * back[: n - seed + 1])
    # The leftmost smallest run: its upper hash bits, then its position.
    bits = np.uint64(int(n).bit_length())
    least = runs >> bits << bits | np.arange(len(runs), dtype=np.uint64)
    span, width = 1, window - seed + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.ones(n + 1, dtype=bool)
    for a, b in zip(offsets[:-1], offsets[1:]):
        inside[max(a, b - window + 1) : b] = False
    inside = inside[: len(at)]
    change = np.ones(len(at), dtype=bool)
    change[1:] = (at[1:] != at[:-1]) | ~inside[:-1]
    first = np.flatnonzero(inside & change)
    stops = np.flatnonzero(~inside | change)
    after = np.searchsorted(stops, first, "right")
    end = np.where(after < len(stops), stops[np.minimum(after, len(stops) - 1)], len(at))
    count = end - first
    content = mix((total[end + window - 1] - total[first]) * back[first] + count.astype(np.uint64))
    text = np.searchsorted(offsets, first, "right") - 1
    return runs[at[first]], content, text, first - offsets[text], count


def _stretch_rows(window: int, seed: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, max_bytes=BLOCK):
                ids = part["doc_id"].to_numpy(zero_copy_only=False)
                # A very long text comes alone and is worked on in overlapping blocks.
                for begin in range(0, max(1, len(data) - window + 1), 2 * BLOCK):
                    block = data[begin : begin + 2 * BLOCK + window - 1]
                    key, content, text, start, count = stretches(block, np.clip(offsets - begin, 0, len(block)) if len(ids) == 1 else offsets, window, seed)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[text]), pa.array(start + begin), pa.array(count)],
                        names=["key", "content", "doc_id", "start", "n"],
                    )

    return rows


def repeated_starts(bodies: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the joined bodies: whether its window has an earlier, and a later, equal.

    Sorts all suffixes by their first ``window`` bytes, doubling the sorted
    length, with ties by position.  A suffix's previous smaller position with
    a match that long is then its neighbour before it, the next larger one the
    neighbour after it.  Windows that leave their body count as unequal.
    """
    data = np.frombuffer(b"".join(bodies), dtype=np.uint8)
    n, known = len(data), min(8, window)
    padded = np.concatenate((data, np.zeros(known, dtype=np.uint8))).astype(np.uint64)
    first = np.zeros(n, dtype=np.uint64)
    for k in range(known):
        first = first << np.uint64(8) | padded[k : k + n]
    rank = np.unique(first, return_inverse=True)[1].astype(np.uint64)
    while known < window:
        step = min(known, window - known)
        second = np.zeros(n, dtype=np.uint64)
        second[: max(0, n - step)] = rank[step:] + np.uint64(1)
        _, rank = np.unique(rank << np.uint64(32) | second, return_inverse=True)
        rank, known = rank.astype(np.uint64), known + step
    ends = np.cumsum([len(b) for b in bodies])
    whole = np.ones(n, dtype=bool)
    for a, b in zip(np.concatenate(([0], ends[:-1])), ends):
        whole[max(a, b - window + 1) : b] = False
    order = np.flatnonzero(whole)
    order = order[np.argsort(rank[order], kind="stable")]
    same = rank[order[1:]] == rank[order[:-1]]
    earlier, later = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    earlier[order[1:][same]] = True
    later[order[:-1][same]] = True
    return earlier, later


def _edge_rows(window: int):
    """Partly repeated stretches to the spans they repeat, a few megabytes of whole groups at a time."""
    columns = ["doc_id", "start", "end", "earlier"]

    def spans(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"])
        earlier, later = repeated_starts(list(group["body"]), window)
        at, out = 0, []
        for doc, start, body in zip(group["doc_id"], group["start"], group["body"]):
            for flags, first in ((earlier, True), (later, False)):
                edges = np.flatnonzero(np.diff(np.concatenate(([False], flags[at : at + len(body)], [False])).astype(np.int8)))
                out.extend((doc, start + a, start + b - 1 + window, first) for a, b in edges.reshape(-1, 2))
            at += len(body)
        return pd.DataFrame(out, columns=columns)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["body"].str.len().sum()
            if size > BLOCK:
                rest = pd.concat(held)
                last = rest["key"] == rest["key"].iloc[-1]
                if not last.all():
                    yield spans(rest[~last])
                held = [rest[last]]
                size = held[0]["body"].str.len().sum()
        if size:
            yield spans(pd.concat(held))

    return rows


def repeated_spans(docs: DataFrame, window: int = WINDOW, keep_first: bool = False) -> DataFrame:
    """``doc_id, start, end``: byte spans covered by windows that occur elsewhere too.

    With ``keep_first`` only spans with an earlier match count, in order of
    ``doc_id`` and position, so the first copy stays.  Spans may overlap.
    """
    seed = min(SEED, max(1, window // 2))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    seen = fs.written(texts.mapInArrow(_stretch_rows(window, seed), "key long, content long, doc_id long, start long, n long"), "stretches")
    shared = seen.groupBy("key").agg(F.count(F.lit(1)).alias("all"), (F.min("content") < F.max("content")).alias("mixed")).where(F.col("all") > 1)
    rows = fs.written(seen.join(shared.select("key", "mixed"), "key"), "shared-stretches")
    kinds = fs.written(rows.groupBy("key", "content", "n", "mixed").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-stretches")
    whole = rows.join(kinds.where("copies > 1").select("key", "content", "first"), ["key", "content"])
    if keep_first:
        whole = whole.where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))
    whole = whole.select("doc_id", "start", (F.col("start") + F.col("n") + window - 1).alias("end"))

    edges = kinds.where("mixed").select("key", F.col("first.doc_id").alias("doc_id"), F.col("first.start").alias("start"), "n")
    body = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), (F.col("n") + window - 1).cast("int"))
    edges = texts.join(edges.hint("shuffle_hash"), "doc_id").select("key", "doc_id", "start", body.alias("body"))
    edges = edges.repartition("key").sortWithinPartitions("key").mapInPandas(_edge_rows(window), "doc_id long, start long, end long, earlier boolean")
    if keep_first:
        edges = edges.where("earlier")
    return whole.unionByName(edges.drop("earlier"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row: the text's bytes without repeated passages.

    A passage counts from ``window`` bytes on, wherever it repeats, also in
    the same text; whole texts are compared as UTF-8 and judged as they came.
    ``spans`` are the longest removed runs (``start, end``) and ``kept`` the
    bytes that stay, joined.  Null and empty texts keep nothing and lose
    nothing; a row with a null id stays whole.  Rows that repeat an id are
    one text stored twice.
    """
    found = repeated_spans(docs, window, keep_first).distinct()
    per_text = fs.written(found.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "repeated-spans")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                spans, kept = [], []
                for i, (starts, ends) in enumerate(zip(part["starts"], part["ends"])):
                    text = data[offsets[i] : offsets[i + 1]]
                    if not starts.is_valid:
                        spans.append([])
                        kept.append(text.tobytes())
                        continue
                    depth = np.bincount(starts.values, minlength=len(text) + 1) - np.bincount(ends.values, minlength=len(text) + 1)
                    gone = np.cumsum(depth)[: len(text)] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
                    spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                    kept.append(text[~gone].tobytes())
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(per_text.hint("shuffle_hash"), "doc_id", "left")
    return texts.mapInArrow(rows, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
