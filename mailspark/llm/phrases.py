"""Phrases whose words occur together far more often than their parts suggest.

Phrases are counted by length.  One can only be frequent if the phrases inside
it are, so each level counts nothing else: a bitmap of fixed size tells which
of the level before were frequent.

The candidates that promise most stand in a double-array trie, which every
task gets.  Numpy walks it from all positions of a block of text at once, one
word a step, and adds up the final states; tasks send only the sums.  The trie
is of fixed size, however large the corpus.  All other candidates are counted
by a shuffle, so counts are exact and complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from mailspark.llm.textbytes import _FOLD, mix, slices, words_between
from mailspark.sources import fs

NO_LANGUAGE = "und"
# Bits of the map of frequent phrases: eight megabytes.  When it fills, more phrases are counted in vain.
MAP_BITS = 1 << 26
# Words whose pairs stand in the trie, and phrases that are joined to longer ones for it.
HEAD_WORDS, HEAD_PHRASES = 512, 2048
MAX_TRIE = HEAD_WORDS**2
# Into how many parts a language is divided to find its best phrases.
PARTS = 64

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True


def double_array(phrases: np.ndarray) -> dict[str, np.ndarray]:
    """A double-array trie over phrases of one length, given as rows of word hashes.

    From state ``s``, the word with code ``c`` leads to ``base[s] + c`` if
    ``check`` there is ``s``.  State 0 is the root, and codes count from 1 in
    ``words``.  ``final`` has the last state of each of the distinct ``phrases``.
    """
    phrases = np.unique(phrases, axis=0)
    words = np.unique(phrases)
    codes = (np.searchsorted(words, phrases) + 1).astype(np.int32)
    # Unused slots have -1; slot 0 is the root.
    base, check = np.zeros(1, dtype=np.int32), np.full(1, -2, dtype=np.int32)
    end, state = 1, np.zeros(len(codes), dtype=np.int32)
    for column in codes.T:
        change = np.flatnonzero(np.diff(state)) + 1
        for first, last in zip([0, *change], [*change, len(state)]) if len(state) else ():
            children = np.unique(column[first:last])
            if end + children[-1] >= len(base):
                more = len(base) + int(children[-1])
                base, check = np.pad(base, (0, more)), np.pad(check, (0, more), constant_values=-1)
            # The first offset that puts all children in free slots, or one behind all used slots.
            starts = np.flatnonzero(check[:end] == -1)[: (1 << 15) // len(children)] - children[0]
            starts = starts[starts >= 0]
            fits = (check[starts[:, None] + children] == -1).all(axis=1)
            start = int(starts[np.argmax(fits)]) if fits.any() else max(0, end - int(children[0]))
            base[state[first]] = start
            check[start + children] = state[first]
            end = max(end, start + int(children[-1]) + 1)
        state = base[state] + column
    # No code leads out of the arrays.
    size = end + len(words) + 1
    base, check = (np.pad(a[:size], (0, max(0, size - len(a))), constant_values=c) for a, c in ((base, 0), (check, -1)))
    return {"phrases": phrases, "words": words, "base": base, "check": check, "final": state}


def walk(trie: dict[str, np.ndarray], words: np.ndarray) -> np.ndarray:
    """The final state that the phrase from each position leads to, or 0."""
    length, known, base, check = trie["phrases"].shape[1], trie["words"], trie["base"], trie["check"]
    positions = max(0, len(words) - length + 1)
    state, inside = np.zeros(positions, dtype=np.int32), np.ones(positions, dtype=bool)
    if not positions or not len(known):
        return state
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    codes = np.where(known[place] == words, place + 1, 0).astype(np.int32)
    for step in range(length):
        code = codes[step : step + positions]
        after = base[state] + code
        inside &= (code > 0) & (check[after] == state)
        state = np.where(inside, after, 0)
    return state


def _language_hashes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    values = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in coded.dictionary.to_pylist()]
    return np.array(values, dtype=np.uint64)[coded.indices.to_numpy()]


def _pieces(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words that differ by language, their starts and ends, and the number of each one's piece."""
    words, starts, ends = words_between(data, offsets, _GAPS)
    text = np.searchsorted(offsets, starts, "right") - 1
    breaks = np.concatenate(([0], np.cumsum(_BREAKS[data])))[starts]
    return mix(words ^ _language_hashes(part["lang"])[text]), starts, ends, text, breaks + text


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, w1, n`` for the words of each block, and ``n`` of all without a word."""
    for batch in batches:
        for part, data, offsets in slices(batch):
            words, starts, ends, text, _ = _pieces(part, data, offsets)
            hashes, first, counts = np.unique(words, return_index=True, return_counts=True)
            sizes = (ends - starts)[first]
            cuts = np.concatenate(([0], np.cumsum(sizes)))
            letters = _FOLD[data[np.arange(cuts[-1]) + np.repeat(starts[first] - cuts[:-1], sizes)]]
            names = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(letters)]).cast(pa.binary()).cast(pa.string())
            langs = part["lang"].take(pa.array(text[first]))
            columns = ["lang", "word", "w1", "n"]
            yield pa.RecordBatch.from_arrays([langs, names, pa.array(hashes.view(np.int64)), pa.array(counts)], names=columns)
            sums = np.bincount(text, minlength=len(part))
            yield pa.RecordBatch.from_arrays([part["lang"], pa.nulls(len(part), pa.string()), pa.nulls(len(part), pa.int64()), pa.array(sums)], names=columns)


def _keys(length: int) -> list[str]:
    return [f"w{i}" for i in range(1, length + 1)]


def _frequent_map(phrases: DataFrame, length: int) -> np.ndarray:
    """A bitmap with a bit set for every given phrase."""
    bit: Column = F.col("w1")
    for i, key in enumerate(_keys(length)[1:], 1):
        bit = bit.bitwiseXOR(F.shiftrightunsigned(key, 7 * i))
    bit = bit.bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((MAP_BITS // 8 // 4096, 4096), dtype=np.uint8)
    for row in parts.toLocalIterator():
        out[row.bucket - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return out.ravel()


def _frequent(bits: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether the phrase of ``length`` words from each position has its bit set."""
    count = max(0, len(words) - length + 1)
    bit = words[:count].copy()
    for i in range(1, length):
        bit ^= words[i : i + count] >> np.uint64(7 * i)
    bit &= np.uint64(MAP_BITS - 1)
    return (bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _phrase_rows(length: int, trie, frequent):
    """Counts of the phrases of ``length`` words: sums of the trie, and one row per other candidate."""
    names = [*_keys(length), "n"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bits = trie.value, frequent.value
        sums = np.zeros(len(known["base"]), dtype=np.int64)
        for batch in batches:
            for part, data, offsets in slices(batch):
                words, _, _, _, piece = _pieces(part, data, offsets)
                if len(words) < length:
                    continue
                whole = piece[length - 1 :] == piece[: len(piece) - length + 1]
                state = np.where(whole, walk(known, words), 0)
                sums += np.bincount(state, minlength=len(sums))
                inner = _frequent(bits, words, length - 1)
                at = np.flatnonzero(whole & (state == 0) & inner[:-1] & inner[1:])
                columns = [pa.array(words[at + i].view(np.int64)) for i in range(length)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.ones(len(at), dtype=np.int64))], names=names)
        counts = sums[known["final"]]
        found = np.flatnonzero(counts)
        columns = [pa.array(known["phrases"][found, i].view(np.int64)) for i in range(length)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts[found])], names=names)

    return rows


def _promising(shorter: DataFrame, words: DataFrame, length: int) -> np.ndarray:
    """A bounded number of phrases of ``length`` words made of the most frequent shorter ones."""
    if length == 2:
        top = words.orderBy(F.desc("n"), "w1").limit(HEAD_WORDS).select("lang", "w1").collect()
        pairs = [(a.w1, b.w1) for a in top for b in top if a.lang == b.lang]
    else:
        keys = _keys(length - 1)
        top = [(r[:-1], r.n) for r in shorter.orderBy(F.desc("n"), *keys).limit(HEAD_PHRASES).select(*keys, "n").collect()]
        after: dict[tuple, list] = {}
        for phrase, n in top:
            after.setdefault(phrase[:-1], []).append((phrase[-1], n))
        # The most frequent come first on both sides, so what is cut off promises least.
        pairs = [(*phrase, last) for phrase, n in top for last, _ in after.get(phrase[1:], ())[: MAX_TRIE // HEAD_PHRASES]]
    return np.array(pairs, dtype=np.int64).reshape(-1, length).view(np.uint64)


def count_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10) -> tuple[DataFrame, list[DataFrame]]:
    """Words in all texts by ``lang``, and a table of frequent phrases for each length from 1.

    The tables have a hash per word in ``w1, w2, ...`` and the count ``n``;
    that of single words also has ``lang`` and ``word``.  See ``mine_phrases``.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    context = docs.sparkSession.sparkContext
    counted = texts.mapInArrow(_word_rows, "lang string, word string, w1 long, n long").groupBy("lang", "word", "w1").agg(F.sum("n").alias("n"))
    counted = fs.written(counted.where((F.col("n") >= min_count) | F.col("word").isNull()), "words")
    words = counted.where("word is not null")
    levels = [words]
    for length in range(2, longest + 1):
        trie = context.broadcast(double_array(_promising(levels[-1], words, length)))
        frequent = context.broadcast(_frequent_map(levels[-1], length - 1))
        found = texts.mapInArrow(_phrase_rows(length, trie, frequent), ", ".join(f"{k} long" for k in [*_keys(length), "n"]))
        levels.append(fs.written(found.groupBy(*_keys(length)).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrases"))
    return counted.where("word is null").select("lang", "n"), levels


def _with_score(phrases: DataFrame, levels: list[DataFrame], length: int) -> DataFrame:
    """Add ``l, r, score`` of the cut that explains a phrase best."""
    keys, cuts = _keys(length), []
    for cut in range(1, length):
        for side, part in (("l", keys[:cut]), ("r", keys[cut:])):
            names = [F.col(own).alias(key) for own, key in zip(_keys(len(part)), part)]
            phrases = phrases.join(levels[len(part) - 1].select(*names, F.col("n").alias(f"{side}{cut}")), part)
        whole, left, right = (F.col(c).cast("decimal(19,0)") for c in ("n", f"l{cut}", f"r{cut}"))
        phrases = phrases.withColumn("above", F.lit(1_000_000).cast("decimal(7,0)") * whole * whole).withColumn("below", left * right)
        phrases = phrases.withColumn(f"s{cut}", F.expr("above div below")).drop("above", "below")
        cuts.append(F.struct(F.col(f"s{cut}").alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
    best = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return phrases.select(*keys, F.col("n").alias("a"), best.alias("best")).select(*keys, "a", "best.l", "best.r", "best.score")


def mine_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000, cover: int = 50) -> DataFrame:
    """The ``top`` collocations of every language of ``lang, text``.

    ``lang, rank, phrase, a, l, r, n, score``: ``a`` is how often the phrase
    occurs, ``l`` and ``r`` how often its two parts do, and ``n`` the words of
    the language.  The score is a million times a * a / (l * r), rounded down,
    for the cut that gives least, of equals the first.  Phrases have 2 to
    ``longest`` words, occur ``min_count`` times or more, and don't cross
    punctuation or line ends; overlaps count.  One goes if a longer phrase
    around it occurs in ``cover`` percent of its places.  Ties in score go to
    the more frequent phrase, then by text.

    A-Z counts as lower case.  Null texts are empty, and texts without a
    language belong to ``und``.  Repeated rows count each.
    """
    totals, levels = count_phrases(docs, longest, min_count)
    words = levels[0]
    scored = None
    for length in range(2, longest + 1):
        rows = _with_score(levels[length - 1], levels, length)
        keys = _keys(length)
        if length < longest:
            longer = levels[length]
            inside = [longer.select(*(F.col(k).alias(key) for k, key in zip(_keys(length + 1)[i:], keys)), "n") for i in (0, 1)]
            most = inside[0].unionByName(inside[1]).groupBy(*keys).agg(F.max("n").alias("most"))
            rows = rows.join(most, keys, "left").where(F.col("most").isNull() | (100 * F.col("most") < cover * F.col("a"))).drop("most")
        scored = rows if scored is None else scored.unionByName(rows, allowMissingColumns=True)
    named = scored.join(words.select("lang", "w1", F.col("word").alias("t1")), "w1")
    # First in many parts of a language, then in all of it; words are looked up only for what is left.
    order, best = (F.desc("score"), F.desc("a")), W.partitionBy("lang")
    for group in (W.partitionBy("lang", F.pmod("w1", F.lit(PARTS))), best):
        named = named.withColumn("place", F.rank().over(group.orderBy(*order))).where(F.col("place") <= top).drop("place")
    named = fs.written(named, "best-phrases")
    for i in range(2, longest + 1):
        named = named.join(words.select(F.col("w1").alias(f"w{i}"), F.col("word").alias(f"t{i}")), f"w{i}", "left")
    named = named.withColumn("phrase", F.concat_ws(" ", *(f"t{i}" for i in range(1, longest + 1))))
    rank = F.row_number().over(best.orderBy(*order, "phrase"))
    named = named.withColumn("rank", rank).where(F.col("rank") <= top)
    return named.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
