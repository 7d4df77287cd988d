"""Texts of Arrow batches as plain byte arrays, and 64-bit hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def weights(n: int) -> np.ndarray:
    """``n`` unrelated odd factors that make a sum depend on the order of its terms."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) << np.uint64(9)) | np.uint64(1)


def slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole rows of about ``max_bytes`` of text.

    Yields the rows, their UTF-8 bytes and the offset of each text; a null
    text is empty.  A text longer than that comes alone.
    """
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch[text]), 0), dtype=np.int64)
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        rows = batch.slice(first, last - first)
        column = pa.compute.fill_null(rows[text].cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(rows) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        yield rows, data, offsets - offsets[0]
        first = last


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def words_between(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE, fold: bool = True, block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash, the start and the end of every word of some texts.

    Words are the longest runs inside one text without a byte that ``gaps``
    marks, by default ASCII white space.  ``fold`` lower-cases A-Z first.
    """
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    words = np.empty(len(starts), dtype=np.uint64)
    values = _BYTE[_FOLD] if fold else _BYTE
    inverse = pow(_BASE, -1, 1 << 64)
    power, back = powers(block), powers(block, inverse)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + block, "right")))
        s, e = starts[i:j] - starts[i], ends[i:j] - starts[i]
        if e[-1] > len(power):
            power, back = powers(int(e[-1])), powers(int(e[-1]), inverse)
        total = np.zeros(e[-1] + 1, dtype=np.uint64)
        np.cumsum(values[data[starts[i] : ends[j - 1]]] * power[: e[-1]], out=total[1:])
        words[i:j] = mix((total[e] - total[s]) * back[s])
        i = j
    return words, starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the index of each text's first word."""
    words, starts, _ = words_between(data, offsets, fold=fold)
    return words, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For every text the sorted distinct hashes of its runs of ``length`` words.

    A text with fewer words has one, the whole sequence; one without has none.
    """
    words, first = word_hashes(data, offsets)
    padded = np.concatenate((words, np.zeros(length, dtype=np.uint64)))
    runs, factors = np.zeros(len(words), dtype=np.uint64), weights(length)
    for k in range(length):
        runs += padded[k : k + len(words)] * factors[k]
    runs = mix(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= length:
            yield np.unique(runs[a : b - length + 1])
        else:
            yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True)) if b > a else words[:0]
