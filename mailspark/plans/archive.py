"""Keeping an emails table up to date with a mail tree that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.operators.mail import parse_files
from mailspark.sources import fs, keyed_table
from mailspark.sources.emails_io import EMAIL_COLUMNS
from mailspark.sources.listing import current_versions, marked_paths, readable_files

# What tells one version of a file from another, without its bytes.
_STAMP = ("path", "modified", "length")


def refresh_archive(files: DataFrame, table: str) -> int:
    """Bring the table up to date with a listing; returns how many files were parsed.

    The table records the files it was made from.  Only files that are new or
    have another ``modified`` or ``length`` are parsed, and rows go whose file
    is no longer listed or now skipped.  ``last_run`` numbers the run that
    parsed a row.  A run without changes parses nothing and leaves the table as
    it is.
    """
    spark = files.sparkSession
    current = readable_files(current_versions(files))
    known = keyed_table.read(spark, table)
    run, gone, changed = keyed_table.version(spark, table) + 1, None, current
    if known is not None:
        stamps, known = fs.written(current.select(*_STAMP), "file-stamps"), known.select(*_STAMP)
        paths = fs.written(stamps.join(known, list(_STAMP), "left_anti").select("path"), "changed-paths")
        # Only marked files, nearly all of them changed, are shuffled with their bytes.
        marked = marked_paths(current, paths).where("marked").drop("marked")
        changed = marked.join(paths, "path", "left_semi")
        gone = fs.written(known.join(stamps, "path", "left_anti").select("path"), "gone-paths")
    parsed = fs.written(parse_files(changed, keep=_STAMP[1:]).withColumn("last_run", F.lit(run)), "parsed-files")
    keyed_table.merge(table, parsed, gone=gone)
    return parsed.count()


def read_archive(spark, table: str) -> DataFrame:
    """The emails table with ``last_run``."""
    return keyed_table.read(spark, table).select(*EMAIL_COLUMNS, "last_run")
