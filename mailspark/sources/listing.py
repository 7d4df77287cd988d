"""File listings: the rows a binary-file scan of a mail tree yields.

A listing has the columns ``path, modified, length, content``, the schema of
Spark's ``binaryFile`` source (with ``modificationTime`` renamed).  Archives
that are copied in several passes list a path more than once; the current
version of a path is its latest ``modified``, then the greatest ``length``,
then the greatest content bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Folder that roots a mail tree when no explicit root is given.
DEFAULT_TREE_MARKER = "maildir"


def version_order() -> Column:
    """Sort key of file versions: later modified, then longer, then greater bytes win."""
    return F.struct("modified", "length", "content")


# Bits of a map of paths for each of them, and the most bits: 256 megabytes.
_BITS_PER_PATH, _MAX_BITS = 16, 1 << 31
# Bits that one row of the map holds.
_ROW_BITS = 8 * 4096


def marked_paths(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Add ``marked`` to ``rows``: true for every ``path`` in ``paths``, and for few others.

    The given paths, each once, mark their hash in a bitmap that every task
    gets.  It grows with their number, so that few other rows share a mark,
    and no row has to be shuffled.
    """
    wanted = F.greatest(F.count(F.lit(1)) * _BITS_PER_PATH, F.lit(_ROW_BITS))
    bits = paths.agg(F.least(wanted, F.lit(_MAX_BITS)).alias("bits")).scalar()
    place = F.pmod(F.xxhash64("path"), bits) + 1
    bitmap = paths.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("map_row"))
    bitmap = bitmap.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("map_bits"))
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("map_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumn("place", place).withColumn("map_row", F.bitmap_bucket_number("place"))
    marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(bitmap), "map_row", "left").withColumn("marked", marked).drop("place", "map_row", "map_bits")


def current_versions(listing: DataFrame, with_listings: bool = False, with_versions: bool = False) -> DataFrame:
    """One row per distinct path: its current version.

    Most paths are listed once, and their bytes should not cross the network
    just to find that out.  Listings are counted per path from the ``path``
    column alone, and the repeated ones are marked.  Rows without a mark pass
    straight through; the others are reduced on ``path``.  ``listings`` counts
    a path's rows, ``versions`` its different times and contents.
    """
    repeated = listing.groupBy("path").count().where(F.col("count") > 1).select("path")
    marked = marked_paths(listing.select("path", "modified", "length", "content"), repeated)
    extra = ["listings"] * with_listings + ["versions"] * with_versions
    single = marked.where(~F.col("marked")).select("path", "modified", "length", "content", *(F.lit(1).cast("long").alias(c) for c in extra))
    counts = {"listings": F.count(F.lit(1)), "versions": F.size(F.collect_set(F.struct("modified", F.sha2("content", 256)))).cast("long")}
    versions = marked.where("marked").groupBy("path").agg(F.max(version_order()).alias("v"), *(counts[c].alias(c) for c in extra))
    return single.unionByName(versions.select("path", "v.modified", "v.length", "v.content", *extra))


def relative_path(path: Column, root: str | None = None) -> Column:
    """Location of a file below the tree root (``maildir/`` by default)."""
    if root is None:
        return F.regexp_extract(path, rf"/{DEFAULT_TREE_MARKER}/(.*)$", 1)
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(F.lit(""))


def is_hidden(path: Column, root: str | None = None) -> Column:
    """True when the name, or any folder below the root, starts with '.' or '_'.

    Hadoop's listing skips such entries in a recursive scan, so a tree read
    from files never yields them.
    """
    segs = F.split(relative_path(path, root), "/")
    return F.exists(segs, lambda s: s.startswith(".") | s.startswith("_"))


def skip_reason(path: Column, length: Column, root: str | None = None) -> Column:
    return F.when(length == 0, F.lit("empty")).when(is_hidden(path, root), F.lit("hidden"))


def readable_files(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Rows a recursive whole-file scan reads: non-empty and not hidden."""
    return listing.where((F.col("length") > 0) & ~is_hidden(F.col("path"), root))


def is_sent_folder(folder: Column) -> Column:
    """Sent folders of a mailbox: ``_sent_mail`` and names starting with ``sent``."""
    return (folder == "_sent_mail") | folder.startswith("sent")


def in_sent_folder(path: Column, root: str | None = None) -> Column:
    """True for files at any depth below ``<user>/<sent folder>/``."""
    segs = F.split(relative_path(path, root), "/")
    return (F.size(segs) >= 3) & is_sent_folder(F.get(segs, 1))


def sent_folder_files(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Files below a sent folder; the folder itself may start with '_', nothing below it may."""
    segs = F.split(relative_path(F.col("path"), root), "/")
    below = F.slice(segs, 3, 1 << 20)
    hidden_below = F.exists(below, lambda s: s.startswith(".") | s.startswith("_"))
    return listing.where(
        (F.col("length") > 0) & in_sent_folder(F.col("path"), root) & ~hidden_below
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# current-version reduction, used by the tests to check ``current_versions``.
LATEST_FILE_VERSION_SQL = """
WITH ranked AS (
  SELECT path, modified, length, content,
         count(*) OVER (PARTITION BY path) AS listings,
         row_number() OVER (PARTITION BY path ORDER BY modified DESC, length DESC, content DESC) AS rn
  FROM mail_files)
SELECT path, modified, length, content, listings FROM ranked WHERE rn = 1
"""

PATH_ATTRIBUTES_SQL = """
SELECT path,
       CASE WHEN len(string_split(path, '/')) >= 3 THEN string_split(path, '/')[-3] END AS user_name,
       CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS folder,
       string_split(path, '/')[-1] AS file_no
FROM (SELECT DISTINCT path FROM mail_files)
"""
