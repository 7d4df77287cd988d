"""Header block expressions.

A header block is cut into logical lines (a physical line led by a space or a
tab continues the previous one).  A logical line is a header when its first
line starts with a name of printable ASCII other than space and colon,
followed by ``:``.  Names keep their case; values are unfolded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printable ASCII without space and colon, followed by a colon.
HEADER_NAME = r"^([!-9;-~]+):"

# The seventeen headers of the emails table, as (column, header name), in table order.
HEADER_FIELDS: tuple[tuple[str, str], ...] = (
    ("message_id", "Message-ID"),
    ("date", "Date"),
    ("from_addr", "From"),
    ("to_addr", "To"),
    ("subject", "Subject"),
    ("cc", "Cc"),
    ("mime_version", "Mime-Version"),
    ("content_type", "Content-Type"),
    ("content_transfer_encoding", "Content-Transfer-Encoding"),
    ("bcc", "Bcc"),
    ("x_from", "X-From"),
    ("x_to", "X-To"),
    ("x_cc", "X-cc"),
    ("x_bcc", "X-bcc"),
    ("x_folder", "X-Folder"),
    ("x_origin", "X-Origin"),
    ("x_filename", "X-FileName"),
)

_SPACE_TAB = " \t"


def _trim_space_tab(c: Column) -> Column:
    return F.btrim(c, F.lit(_SPACE_TAB))


def header_array(header_block: Column) -> Column:
    """``array<struct<name, value, raw_header>>`` of the headers of a block, in order."""
    logical = F.split(F.coalesce(header_block, F.lit("")), r"\n(?![ \t])")
    named = F.transform(
        logical,
        lambda line: F.struct(
            F.regexp_extract(line, HEADER_NAME, 1).alias("name"),
            line.alias("line"),
        ),
    )
    headers = F.filter(named, lambda h: h["name"] != "")

    def unfold(h: Column) -> Column:
        rest = F.substring(h["line"], F.length(h["name"]) + 2, 1 << 30)
        parts = F.filter(F.transform(F.split(rest, "\n"), _trim_space_tab), lambda p: p != "")
        return F.struct(
            h["name"].alias("name"),
            F.array_join(parts, " ").alias("value"),
            _trim_space_tab(h["line"]).alias("raw_header"),
        )

    return F.transform(headers, unfold)


def header_value(headers: Column, name: str) -> Column:
    """Value of the first header called ``name``, ignoring case; null when absent."""
    wanted = name.lower()
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == wanted), 0)["value"]


def starts_with_header(text: Column) -> Column:
    """True when the first line of ``text`` is a header line."""
    return F.coalesce(text.rlike(HEADER_NAME), F.lit(False))
