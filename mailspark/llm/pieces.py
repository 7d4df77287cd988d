"""SentencePiece encoding and decoding with a given model.

An Aho-Corasick automaton over all pieces runs through a text once.  At each
position its output links name the pieces that end there, and each of them may
extend the best segmentation up to its start.  A unigram model keeps the one
with the greatest sum of scores.  A BPE model keeps the one that merging pairs
by score would give: a piece fits after another exactly when merging the two
together leaves both as they are, and just one piece fits at each position.

No piece has a word boundary inside or joins a word to a full stop, so words
and marks are encoded on their own and remembered.  Characters without a piece become byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BPE, UNIGRAM = "bpe", "unigram"
SPACE = "▁"
# Bytes of words, and number of pairs of pieces, that a task remembers before it starts afresh.
MAX_WORD_BYTES, MAX_PAIRS = 64 << 20, 300_000
# What an entry of the word table takes besides its letters and ids, about.
_ENTRY_BYTES = 200
# What an unknown character costs more than the worst piece of a unigram model.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a SentencePiece model: pieces in id order with their scores."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    # Ids of the pieces that text may be cut into, and of the 256 byte pieces.
    usable: tuple[int, ...]
    bytes_from: tuple[int, ...]
    kind: str
    # Of a BPE model, each piece that merging can make: the rank of its last merge and the two parts.
    merges: dict[int, tuple[int, int, int]]


def load_model(model_file: str, kind: str = BPE) -> PieceModel:
    """Read a model's vocabulary; ``kind`` is how it was trained, ``bpe`` or ``unigram``.

    The model must have byte pieces and leave texts as they are (an identity
    normaliser with a leading space), so that decoding restores them.
    """
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(sp.get_piece_size())
    pieces = tuple(sp.id_to_piece(i) for i in ids)
    byte_ids = tuple(i for i in ids if sp.is_byte(i))
    if len(byte_ids) != 256 or sp.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE * 2}x{SPACE}":
        raise ValueError("the model needs byte pieces and an identity normaliser")
    plain = tuple(i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)))
    if any(SPACE in pieces[i].lstrip(SPACE) for i in plain):
        raise ValueError("the model has pieces that cross a word boundary")
    scores = tuple(sp.get_score(i) for i in ids)
    return PieceModel(pieces, scores, plain, byte_ids, kind, _merges(pieces, scores, plain) if kind == BPE else {})


def _merges(pieces: tuple[str, ...], scores: tuple[float, ...], usable: tuple[int, ...]) -> dict[int, tuple[int, int, int]]:
    """The last merge of every piece that merging neighbours, best score first, leaves whole."""
    ids = {pieces[i]: i for i in usable}
    rank = {s: n for n, s in enumerate(sorted({scores[i] for i in usable}, reverse=True), 1)}
    out = {}
    for i in usable:
        parts = list(pieces[i])
        while len(parts) > 2:
            best = max(((scores[ids[a + b]], -at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids), default=None)
            if best is None:
                break
            parts[-best[1] : 2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]
        if len(parts) == 1:
            out[i] = (0, i, i)
        elif len(parts) == 2 and all(p in ids for p in parts):
            out[i] = (rank[scores[i]], ids[parts[0]], ids[parts[1]])
    return out


class Encoder:
    """Cuts texts into piece ids; made once per task from a model."""

    def __init__(self, model: PieceModel):
        self.model, self.ids = model, {model.pieces[i]: i for i in model.usable}
        self.singles = {p for p in self.ids if len(p) == 1}
        self.unknown = min(model.scores[i] for i in model.usable) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for i in model.usable if model.kind == UNIGRAM else model.merges:
            self.automaton.add_word(model.pieces[i], (i, len(model.pieces[i])))
        self.automaton.make_automaton()
        marks = re.escape("".join(sorted(_separate_marks(self.ids))))
        self.word = re.compile(rf"{SPACE}*[^\W_]+(?=[{SPACE}{marks}]|\Z)|{SPACE}*[{marks}]+(?=[^\W_]|{SPACE}|\Z)|{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.words: dict[str, bytes] = {}
        self.word_bytes = 0
        self.fits: dict[int, bool] = {}

    def _stays(self, left: int, right: int) -> bool:
        """Whether merging would leave two neighbouring pieces as they are.

        Undoes the last merge next to the cut, again and again.  If the two
        parts then at the cut would have merged earlier, the pieces never arise.
        """
        pieces, merges, a, b, limit = self.model.pieces, self.model.merges, left, right, float("inf")
        while True:
            both = merges.get(self.ids.get(pieces[a] + pieces[b], -1))
            if both and both[0] < limit:
                return False
            (rank_a, _, end), (rank_b, start, _) = merges[a], merges[b]
            if rank_a > rank_b:
                a, limit = end, rank_a
            elif rank_b:
                # Of equal merges the left one comes first.
                b, limit = start, rank_b + 1
            else:
                return True

    def _merge_order(self, word: str) -> list[int]:
        """The segmentation by merges; every prefix has just one last piece."""
        fits, count = self.fits, len(self.model.pieces)
        last, size = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for end, (piece, length) in self.automaton.iter(word):
            end += 1
            if size[end]:
                continue
            before = last[end - length]
            if before >= 0:
                fit = fits.get(before * count + piece)
                if fit is None:
                    if len(fits) >= MAX_PAIRS:
                        fits.clear()
                    fit = fits[before * count + piece] = self._stays(before, piece)
            else:
                fit = end == length
            if fit:
                last[end], size[end] = piece, length
        return self._back(last, size)

    def _best_score(self, word: str) -> list[int]:
        """The segmentation with the greatest sum of scores; of equals, longer last pieces."""
        scores, last, size = self.model.scores, [-1] * (len(word) + 1), [0] * (len(word) + 1)
        total = [0.0] + [float("-inf")] * len(word)
        for end, (piece, length) in self.automaton.iter(word):
            end += 1
            score = total[end - length] + scores[piece]
            if score > total[end]:
                total[end], last[end], size[end] = score, piece, length
        return self._back(last, size)

    @staticmethod
    def _back(last: list[int], size: list[int]) -> list[int]:
        out, at = [], len(last) - 1
        while at:
            out.append(last[at])
            at -= size[at]
        return out[::-1]

    def encode_word(self, word: str) -> bytes:
        """The ids of a word as int32 bytes.  Characters without a piece cut it and become bytes."""
        segment = self._best_score if self.model.kind == UNIGRAM else self._merge_order
        if self.singles.issuperset(word):
            return np.array(segment(word), dtype=np.int32).tobytes()
        ids: list[int] = []
        for known, part in groupby(word, self.singles.__contains__):
            text = "".join(part)
            ids.extend(segment(text) if known else (self.model.bytes_from[b] for b in text.encode()))
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as int32 bytes; an empty text has none."""
        if not text:
            return b""
        known, new = self.words, self._new_word
        return b"".join([known.get(w) or new(w) for w in self.word.findall(SPACE + text.replace(" ", SPACE))])

    def _new_word(self, word: str) -> bytes:
        ids = self.encode_word(word)
        self.word_bytes += _ENTRY_BYTES + 2 * len(word) + len(ids)
        if self.word_bytes > MAX_WORD_BYTES:
            self.words.clear()
            self.word_bytes = 0
        self.words[word] = ids
        return ids


def _separate_marks(pieces: Iterable[str]) -> set[str]:
    """Line ends and marks that no piece joins to a letter or digit."""
    marks = {c for p in pieces for c in p if not c.isalnum() and c not in (SPACE, "_")} | {"\n"}
    return marks - {c for p in pieces for a, b in zip(p, p[1:]) for c, other in ((a, b), (b, a)) if other.isalnum()}


def byte_table(model: PieceModel) -> list[bytes]:
    """The UTF-8 bytes each id stands for; control pieces stand for none."""
    table = [b""] * len(model.pieces)
    for i in model.usable:
        table[i] = model.pieces[i].replace(SPACE, " ").encode()
    for b, i in enumerate(model.bytes_from):
        table[i] = bytes([b])
    return table


def _texts_of(tokens: pa.ListArray, table: np.ndarray) -> pa.Array:
    """The text of each row of ids; ``table`` has the bytes of every id."""
    texts = []
    for ids in tokens:
        text = b"".join(table[ids.values.to_numpy(zero_copy_only=False)]).decode("utf-8", "replace")[1:] if ids.is_valid else None
        texts.append(text)
    return pa.array(texts, pa.string())


def encode_texts(docs: DataFrame, model: PieceModel, decode: bool = False) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` for every row; a null or empty text has no tokens.

    Only ``doc_id`` and ``text`` are read; whole texts are encoded, and rows
    that repeat an id are encoded each.  With ``decode`` a column ``decoded``
    holds what the ids stand for, as ``decode_tokens`` gives it.
    """
    # Executors may lack this package, and broadcasts name classes by their module.
    shared = docs.sparkSession.sparkContext.broadcast((vars(model), byte_table(model) if decode else None))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, known = shared.value
        encoder, table = Encoder(PieceModel(**fields)), np.array(known, dtype=object)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [encoder.encode(t or "") for t in part["text"].to_pylist()]
                ends = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
                tokens = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype=np.int32))
                columns = {"doc_id": part["doc_id"], "n_tokens": pa.array(np.diff(ends)), "token_ids": tokens}
                yield pa.RecordBatch.from_pydict(columns | ({"decoded": _texts_of(tokens, table)} if decode else {}))

    schema = "doc_id long, n_tokens int, token_ids array<int>" + (", decoded string" if decode else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def decode_tokens(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for.

    It is the encoded text, except that the word-boundary character of the
    model decodes to a space.  Null ids give null.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(byte_table(model))
    columns = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(*columns, F.lit("").alias("decoded")).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(shared.value, dtype=object)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), _texts_of(batch["token_ids"], table)], names=[*columns, "decoded"])

    return encoded.select(*columns).mapInArrow(rows, schema)
