"""Parsing of RFC 2822 style ``Date`` headers into UTC timestamps.

Accepted form, after trimming: ``[Www, ]D Mon YYYY HH:MM:SS +HHMM`` with an
optional `` (ZONE)``.  The weekday and zone name are not checked; the month
is an English abbreviation in any case; the date and time must be valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = (
    r"^(?:[A-Za-z]{3}, )?(\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) "
    r"([+-])(\d{2})(\d{2})(?: \([^)]*\))?$"
)

# English month abbreviations, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def parse_mail_date(date: Column) -> Column:
    """``struct<sent_at timestamp, utc_offset_minutes int>``; both null when it does not parse."""
    d = F.trim(date)
    ok = F.coalesce(d.rlike(DATE_PATTERN), F.lit(False))

    def grp(i: int) -> Column:
        return F.regexp_extract(d, DATE_PATTERN, i)

    def num(i: int) -> Column:
        return F.when(ok, grp(i)).try_cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(grp(2))).cast("int")
    hour, minute, sec = (num(i) for i in (4, 5, 6))
    time_ok = (hour <= 23) & (minute <= 59) & (sec <= 59) & (month > 0)
    local = F.try_make_timestamp(
        num(3), month, num(1), hour, minute, sec.cast("decimal(16,6)"), F.lit("UTC")
    )
    sign = F.when(grp(7) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = (sign * (num(8) * 60 + num(9))).cast("int")
    valid = ok & F.coalesce(time_ok, F.lit(False)) & local.isNotNull()
    sent_at = F.timestamp_seconds(F.unix_seconds(local) - offset.cast("long") * 60)
    return F.struct(
        F.when(valid, sent_at).alias("sent_at"),
        F.when(valid, offset).alias("utc_offset_minutes"),
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_month(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp in UTC."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
