"""Archive analytics over the emails table: volumes, senders, dates, threads.

All of these are projections and aggregations on columns; each groups on
its output key with partial (map-side) aggregation, so a mailbox that holds a
large share of the archive is combined before the shuffle.  Distinct counts
are planned by Spark as a two-level aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailspark.functions.addresses import normalize_address, recipients
from mailspark.functions.dates import utc_day
from mailspark.functions.headers import HEADER_FIELDS
from mailspark.functions.text import is_valid_utf8, normalize_line_endings
from mailspark.sources.emails_io import EMAIL_COLUMNS
from mailspark.sources.listing import is_sent_folder, skip_reason


def message_identity() -> Column:
    """A message is its Message-ID, or its path when it has none."""
    return F.coalesce(F.col("message_id"), F.col("path"))


def sender() -> Column:
    return normalize_address(F.col("from_addr"))


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    # Filtering on row_number() itself lets Spark cut each group to n rows before the shuffle.
    ranked = df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n)
    return ranked.withColumn("rank", (F.col("_n") - 1).cast("int")).drop("_n")


def mailbox_folder_counts(ingested: DataFrame) -> DataFrame:
    """``user_name, folder, files, parsed, bytes`` over ingested rows with their ``length``."""
    return ingested.groupBy("user_name", "folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("parse_ok"), 1)).alias("parsed"),
        F.sum("length").cast("long").alias("bytes"),
    )


def messages_per_day(dated: DataFrame) -> DataFrame:
    """``day, messages, senders`` by UTC day of sending (null day for undated mail)."""
    return (
        dated.withColumn("day", utc_day(F.col("sent_at")))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct(sender()).alias("senders"))
    )


def late_arrivals(dated: DataFrame, max_delay_hours: float = 72.0) -> DataFrame:
    """``path, sent_at, modified, delay_hours`` for files that arrived too late."""
    delay_us = F.unix_micros("modified") - F.unix_micros("sent_at")
    return dated.where(F.col("sent_at").isNotNull() & (delay_us > int(max_delay_hours * 3600 * 1_000_000))).select(
        "path", "sent_at", "modified", (delay_us / 3.6e9).alias("delay_hours")
    )


def recipient_pairs(emails: DataFrame) -> DataFrame:
    """``sender, recipient, msg``: one row per distinct message and recipient."""
    return (
        emails.select(
            sender().alias("sender"),
            F.explode(recipients(F.col("to_addr"), F.col("cc"), F.col("bcc"))).alias("recipient"),
            message_identity().alias("msg"),
        )
        .where(F.col("sender").isNotNull())
        .distinct()
    )


def recipient_edges(emails: DataFrame) -> DataFrame:
    """``sender, recipient, messages``: distinct messages linking each pair."""
    return recipient_pairs(emails).groupBy("sender", "recipient").agg(F.count(F.lit(1)).alias("messages"))


def top_correspondents(emails: DataFrame, n: int = 5) -> DataFrame:
    """``user_name, rank, sender, messages``: who sent most mail into each mailbox."""
    received = emails.where(~F.coalesce(is_sent_folder(F.col("folder")), F.lit(False)))
    per = (
        received.select("user_name", sender().alias("sender"), message_identity().alias("msg"))
        .where(F.col("sender").isNotNull())
        .groupBy("user_name", "sender")
        .agg(F.countDistinct("msg").alias("messages"))
    )
    ranked = top_n_per_group(per, ["user_name"], [F.desc("messages"), F.asc("sender")], n)
    return ranked.select("user_name", "rank", "sender", "messages")


def thread_key(subject: Column) -> Column:
    """Lower-cased subject without leading re:/fw:/fwd: prefixes, white space collapsed."""
    s = F.regexp_replace(F.lower(subject), r"^(?:(?:re|fw|fwd):\s*)+", "")
    s = F.btrim(F.regexp_replace(s, r"\s+", " "), F.lit(" "))
    return F.when(s != "", s)


def subject_threads(dated: DataFrame) -> DataFrame:
    """``thread, messages, senders, first_sent, last_sent`` per normalized subject."""
    return (
        dated.withColumn("thread", thread_key(F.col("subject")))
        .where(F.col("thread").isNotNull())
        .groupBy("thread")
        .agg(
            F.countDistinct(message_identity()).alias("messages"),
            F.countDistinct(sender()).alias("senders"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )


def body_length_by_folder(parsed: DataFrame) -> DataFrame:
    """``folder, messages, empty, min_chars, max_chars, mean_chars`` (code points)."""
    n = F.length("body")
    return parsed.groupBy("folder").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(n == 0, 1)).alias("empty"),
        F.min(n).cast("long").alias("min_chars"),
        F.max(n).cast("long").alias("max_chars"),
        F.avg(n).alias("mean_chars"),
    )


def non_ascii_share_by_mailbox(ingested: DataFrame) -> DataFrame:
    """``user_name, files, invalid_utf8, non_ascii, share`` over ingested rows with ``content``."""
    agg = ingested.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(~is_valid_utf8(F.col("content")), 1)).alias("invalid_utf8"),
        F.count(F.when(F.col("body").rlike(r"[^\x00-\x7F]"), 1)).alias("non_ascii"),
    )
    return agg.withColumn("share", F.col("non_ascii") / F.col("files"))


QUOTED_HEADER = r"(?i)^[ \t>]*(?:from|to|sent|cc|subject):"


def quoted_header_lines(parsed: DataFrame) -> DataFrame:
    """``path, quoted_lines, original`` for bodies quoting earlier mail."""
    lines = F.split(F.col("body"), "\n")
    out = parsed.select(
        "path",
        F.size(F.filter(lines, lambda l: l.rlike(QUOTED_HEADER))).cast("int").alias("quoted_lines"),
        F.exists(lines, lambda l: l.contains("-----Original Message-----")).alias("original"),
    )
    return out.where(F.col("quoted_lines") > 0)


def sent_received_balance(parsed: DataFrame) -> DataFrame:
    """``user_name, sent, received, sent_share``."""
    sent = F.coalesce(is_sent_folder(F.col("folder")), F.lit(False))
    agg = parsed.groupBy("user_name").agg(
        F.count(F.when(sent, 1)).alias("sent"), F.count(F.when(~sent, 1)).alias("received")
    )
    return agg.withColumn("sent_share", F.col("sent") / (F.col("sent") + F.col("received")))


def recipient_count_distribution(parsed: DataFrame) -> DataFrame:
    """``recipients, messages``: how many messages have each number of distinct recipients."""
    n = F.size(recipients(F.col("to_addr"), F.col("cc"), F.col("bcc"))).cast("int")
    return parsed.groupBy(n.alias("recipients")).agg(F.count(F.lit(1)).alias("messages"))


def busiest_days_per_mailbox(dated: DataFrame, n: int = 3) -> DataFrame:
    """``user_name, rank, day, messages``: each mailbox's top days by paths."""
    per = (
        dated.where(F.col("sent_at").isNotNull())
        .groupBy("user_name", utc_day(F.col("sent_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    ranked = top_n_per_group(per, ["user_name"], [F.desc("messages"), F.asc("day")], n)
    return ranked.select("user_name", "rank", "day", "messages")


def header_name_inventory(messages: DataFrame) -> DataFrame:
    """``name, files, occurrences, repeated`` over the array ``names`` of each message's header names.

    Repeats are counted inside each message, so only sums per name are shuffled.
    """
    names = messages.select(F.transform("names", lambda n: F.lower(n)).alias("names"))
    one = names.select("names", F.explode(F.array_distinct("names")).alias("name"))
    counted = one.select("name", F.size(F.filter("names", lambda x: x == F.col("name"))).alias("n"))
    return counted.groupBy("name").agg(F.count(F.lit(1)).alias("files"), F.sum("n").cast("long").alias("occurrences"), F.count_if(F.col("n") > 1).alias("repeated"))


def changed_since_prior(current: DataFrame, prior: DataFrame) -> DataFrame:
    """``path, status, changed_columns`` comparing two emails tables path by path.

    Only a 64-bit hash of every column crosses the network, not the mail.
    """
    compared = [c for c in EMAIL_COLUMNS if c != "path"]
    # The column's nullness is hashed too: a missing header differs from an empty one.
    hashes = F.array(*(F.xxhash64(F.col(c).isNull(), c) for c in compared))
    cur, pri = (t.select("path", hashes.alias(name)) for t, name in ((current, "now"), (prior, "before")))
    j = cur.join(pri, "path", "full_outer")
    named = F.array(*map(F.lit, compared))
    changed = F.filter(named, lambda c, i: F.get("now", i) != F.get("before", i))
    both = F.col("now").isNotNull() & F.col("before").isNotNull()
    changed = F.when(both, changed).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(F.col("before").isNull(), F.lit("new"))
        .when(F.col("now").isNull(), F.lit("deleted"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return j.select("path", status.alias("status"), changed.alias("changed_columns"))


def line_endings(raw: Column) -> Column:
    """'crlf', 'lf' or 'cr' when only that kind occurs, 'mixed' for several, 'none'."""
    crlf = raw.contains("\r\n")
    cr = raw.rlike(r"\r(?!\n)")
    lf = raw.rlike(r"(?<!\r)\n")
    kinds = crlf.cast("int") + cr.cast("int") + lf.cast("int")
    return (
        F.when(kinds == 0, F.lit("none"))
        .when(kinds > 1, F.lit("mixed"))
        .when(crlf, F.lit("crlf"))
        .when(lf, F.lit("lf"))
        .otherwise(F.lit("cr"))
    )


def validate_mail_files(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Per listed path: repeats, skip reason, encoding, line endings and missing headers.

    Everything is a projection of each path's current version and the counts
    that come with it.
    """
    from mailspark.functions.headers import header_array
    from mailspark.functions.text import decode_utf8
    from mailspark.operators.mail import _split_columns
    from mailspark.sources.listing import current_versions

    cur = current_versions(listing, with_listings=True, with_versions=True)
    raw = decode_utf8(F.col("content"))
    text = normalize_line_endings(raw)
    parts = _split_columns(text)
    staged = cur.select(
        "path",
        "listings",
        "versions",
        skip_reason(F.col("path"), F.col("length"), root).alias("skip_reason"),
        is_valid_utf8(F.col("content")).alias("valid_utf8"),
        line_endings(raw).alias("line_endings"),
        parts["has_blank_line"].alias("has_blank_line"),
        F.coalesce(text.rlike(r"^([!-9;-~]+):"), F.lit(False)).alias("parse_ok"),
        F.transform(header_array(parts["header_block"]), lambda h: F.lower(h["name"])).alias("_names"),
    )
    missing = F.filter(
        F.array(*[F.when(~F.array_contains("_names", name.lower()), F.lit(name)) for _, name in HEADER_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return staged.select(
        "path",
        "listings",
        "versions",
        "skip_reason",
        "valid_utf8",
        "line_endings",
        "has_blank_line",
        "parse_ok",
        F.when(F.col("parse_ok"), missing).otherwise(F.array().cast("array<string>")).alias("missing_headers"),
    )


def activity_sessions(dated: DataFrame, gap_hours: float = 24) -> DataFrame:
    """``sender, session_start, session_end, messages``: bursts of mail parted by more than ``gap_hours``.

    Copies of a message count once, at their earliest sending time.  Messages
    in one time slot as long as the gap always belong together, so slots are
    summed up first and only their bounds are put in order: a sender has no
    more rows there than slots, however much they send.
    """
    gap = int(gap_hours * 3_600_000_000)
    rows = dated.select(message_identity().alias("msg"), F.unix_micros("sent_at").alias("at"), "path", sender().alias("sender"))
    rows = rows.where("sender is not null and at is not null").groupBy("msg").agg(F.min(F.struct("at", "path", "sender")).alias("m")).select("m.*")
    slots = rows.groupBy("sender", F.floor(F.col("at") / gap).alias("slot")).agg(F.min("at").alias("lo"), F.max("at").alias("hi"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("sender").orderBy("slot")
    opens = F.coalesce(F.col("lo") - F.lag("hi").over(order) > gap, F.lit(True))
    numbered = slots.withColumn("opens", opens.cast("long")).withColumn("session", F.sum("opens").over(order))
    return numbered.groupBy("sender", "session").agg(
        F.timestamp_micros(F.min("lo")).alias("session_start"), F.timestamp_micros(F.max("hi")).alias("session_end"), F.sum("n").alias("messages")
    ).drop("session")
