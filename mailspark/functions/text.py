"""Text expressions: byte decoding, line endings, tokens and stop words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's ``\s``: space, tab, LF, vertical tab, form feed and CR.  The no-break
# space is not white space here, so it stays inside tokens.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8; each invalid sequence becomes U+FFFD, never an error."""
    return F.make_valid_utf8(content.cast("string"))


def is_valid_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def normalize_line_endings(text: Column) -> Column:
    """CRLF and lone CR both become LF; nothing else changes."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def strip_trailing_newlines(text: Column) -> Column:
    return F.regexp_replace(text, r"\n+\z", "")


def tokenize(text: Column) -> Column:
    """Lower-case and split at white-space runs, dropping empty strings.

    Punctuation stays attached to words, as with Spark's default
    ``RegexTokenizer``.  A null or empty text gives an empty array.
    """
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), WHITESPACE_RUN)
    return F.filter(parts, lambda t: t != "")


def drop_words(tokens: Column, words: Iterable[str]) -> Column:
    """Keep, in order and with repeats, the tokens that are not in ``words``.

    ``words`` is a small driver-side list (a stop list); it is inlined into the
    plan as a literal set, so the filter stays a narrow, codegen'd projection.
    """
    stop = sorted({w for w in words})
    if not stop:
        return tokens
    stop_arr = F.array(*[F.lit(w) for w in stop])
    return F.filter(tokens, lambda t: ~F.array_contains(stop_arr, t))


def normalize_word(word: Column) -> Column:
    """Trim white space at both ends and lower-case; used for stop lists and addresses."""
    return F.lower(F.regexp_replace(word, r"^[\s ]+|[\s ]+$", ""))
