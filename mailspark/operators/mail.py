"""From raw message files to the ``emails`` table.

Everything here is a narrow projection of native column expressions: no
Python UDF and no shuffle, so parsing runs inside whole-stage code generation
and scales with the number of files.  The header block is split once per
message and the seventeen header columns are read from that one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailspark.functions.headers import HEADER_FIELDS, header_array, header_value, starts_with_header
from mailspark.functions.text import decode_utf8, normalize_line_endings, strip_trailing_newlines
from mailspark.sources import fs
from mailspark.sources.listing import current_versions, readable_files


def normalize_lines(df: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Replace each CRLF pair and each remaining CR with LF."""
    return df.withColumn(raw_col, normalize_line_endings(F.col(raw_col)))


def path_segments(path: Column) -> tuple[Column, Column, Column]:
    segs = F.split(path, "/")
    return (
        F.try_element_at(segs, F.lit(-3)),
        F.try_element_at(segs, F.lit(-2)),
        F.try_element_at(segs, F.lit(-1)),
    )


def path_attributes(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``user_name, folder, file_no``: the last three path segments, verbatim.

    In a nested folder the segments shift, so ``user_name`` then names a folder.
    """
    user, folder, file_no = path_segments(F.col(path_col))
    return df.withColumns({"user_name": user, "folder": folder, "file_no": file_no})


def _split_columns(text: Column) -> dict[str, Column]:
    """Header block, body and blank-line flag of LF-normalized text.

    ``text`` should be a column reference: it is used several times, and a
    reference keeps Spark from re-evaluating the normalization for each use.
    """
    parts = F.split(text, r"^\n|\n\n", 2)
    has_blank = F.size(parts) == 2
    return {
        "header_block": F.when(has_blank, F.get(parts, 0)).otherwise(strip_trailing_newlines(text)),
        "body": F.when(has_blank, strip_trailing_newlines(F.get(parts, 1))).otherwise(F.lit("")),
        "has_blank_line": has_blank,
    }


def _staged_split(df: DataFrame, raw_col: str, keep: list) -> DataFrame:
    """Normalize once and split once, each in its own projection."""
    text = df.select(*keep, normalize_line_endings(F.col(raw_col)).alias("_text"))
    parts = text.select(*keep, "_text", F.split(F.col("_text"), r"^\n|\n\n", 2).alias("_parts"))
    has_blank = F.size("_parts") == 2
    return parts.select(
        *keep,
        "_text",
        has_blank.alias("has_blank_line"),
        F.when(has_blank, F.get("_parts", 0)).otherwise(strip_trailing_newlines(F.col("_text"))).alias("header_block"),
        F.when(has_blank, strip_trailing_newlines(F.get("_parts", 1))).otherwise(F.lit("")).alias("body"),
    )


def split_header_body(df: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Add ``header_block`` and ``body``, cut at the first empty line of LF-normalized text.

    Without an empty line the whole text (less trailing LFs) is the header
    block and the body is ''.  A line of spaces is not empty.
    """
    keep = [c for c in df.columns if c not in ("header_block", "body")]
    return _staged_split(df, raw_col, keep).drop("_text", "has_blank_line")


def extract_headers(df: DataFrame, key: str = "path", block_col: str = "header_block") -> DataFrame:
    """``key, pos, name, value, raw_header``: one row per header, in order, unfolded."""
    exploded = df.select(key, F.posexplode(header_array(F.col(block_col))).alias("pos", "h"))
    return exploded.select(
        key,
        F.col("pos").cast("int").alias("pos"),
        F.col("h.name").alias("name"),
        F.col("h.value").alias("value"),
        F.col("h.raw_header").alias("raw_header"),
    )


def parse_messages(df: DataFrame, raw_col: str = "raw", path_col: str = "path", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse decoded message text into the 23-column emails record.

    ``parse_ok`` is true when the first line is a header line; otherwise every
    header column is null and ``body`` is ''.  Header columns take the first
    header whose name matches ignoring case; missing is null, empty is ''.
    """
    src = df.select(F.col(path_col).alias("path"), *keep, F.col(raw_col).alias("_raw"))
    split = _staged_split(src, "_raw", ["path", *keep])
    staged = split.select(
        "path",
        *keep,
        starts_with_header(F.col("_text")).alias("parse_ok"),
        "body",
        header_array(F.col("header_block")).alias("_headers"),
    )
    user, folder, file_no = path_segments(F.col("path"))
    ok = F.col("parse_ok")
    return staged.select(
        "path",
        user.alias("user_name"),
        folder.alias("folder"),
        file_no.alias("file_no"),
        *[F.when(ok, header_value(F.col("_headers"), name)).alias(col) for col, name in HEADER_FIELDS],
        F.when(ok, F.col("body")).otherwise(F.lit("")).alias("body"),
        ok.alias("parse_ok"),
        *keep,
    )


def parse_files(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``path, content`` (bytes) rows; invalid UTF-8 becomes U+FFFD."""
    decoded = files.select("path", *keep, decode_utf8(F.col("content")).alias("raw"))
    return parse_messages(decoded, keep=keep)


def emails_from_listing(listing: DataFrame, root: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ingest a file listing as a recursive whole-file scan would: current
    version per path, empty and hidden files skipped, every message parsed."""
    files = readable_files(current_versions(listing), root)
    return parse_files(files, keep=keep)


def project_messages(emails: DataFrame) -> DataFrame:
    """``path, message_id, text`` of the messages that parsed; ``text`` is the body."""
    return emails.where(F.col("parse_ok")).select("path", "message_id", F.col("body").alias("text"))


def _checkpointed(df: DataFrame) -> DataFrame:
    fs.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def assign_doc_ids(df: DataFrame, order_by: str = "path", partitions: int | None = None) -> DataFrame:
    """Add ``doc_id``: the 0-based rank of ``order_by`` (unique) in byte order.

    Rows are range-partitioned and sorted once, then materialized; each row's
    id is its partition's offset plus its position in the partition.  Only the
    per-partition row counts reach the driver, so no single task ever sees the
    whole corpus, and the ids do not depend on the input partitioning.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (
        df.repartitionByRange(n, order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    ranged = _checkpointed(ranged)
    counts = dict(ranged.groupBy("_pid").count().collect())
    num_parts = ranged.rdd.getNumPartitions()
    offsets, running = [], 0
    for pid in range(num_parts):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_arr = F.array(*[F.lit(o).cast("long") for o in offsets])
    doc_id = F.element_at(offset_arr, F.col("_pid") + 1) + F.col("_local")
    return ranged.withColumn("doc_id", doc_id).drop("_pid", "_local")


__all__ = [
    "normalize_lines",
    "path_attributes",
    "split_header_body",
    "extract_headers",
    "parse_messages",
    "parse_files",
    "emails_from_listing",
    "project_messages",
    "assign_doc_ids",
]
