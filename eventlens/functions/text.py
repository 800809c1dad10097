"""Scalar column helpers: unknown filling, UTC time buckets, delimited text.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time helpers do their own UTC arithmetic and therefore do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a missing country, province, model or OS name.
UNKNOWN = "未知"

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def fill_unknown(c: Column) -> Column:
    """Null or empty text becomes ``未知``; blanks and other text are kept as they are."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(UNKNOWN))


def digits_to_long(c: Column) -> Column:
    """Text made only of decimal digits as a BIGINT; anything else (or overflow) is null."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def utc_hour(epoch_ms: Column) -> Column:
    """Two-digit UTC hour (``00``..``23``) of an epoch-millisecond instant."""
    hour = F.floor(F.pmod(epoch_ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))
    return F.lpad(hour.cast("string"), 2, "0")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def utc_day_of_ms(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_wall_clock(epoch_ms: Column) -> Column:
    """The UTC wall-clock time of an epoch-ms instant as a zone-less timestamp.

    Built from the epoch day and the milliseconds into it, so no step consults
    the session time zone.
    """
    day = F.date_from_unix_date(F.floor(epoch_ms / F.lit(MS_PER_DAY)).cast("int")).cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", F.pmod(epoch_ms, F.lit(MS_PER_DAY)), day)


def utc_timestamp_text(epoch_ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of an epoch-ms instant in UTC, by arithmetic only.

    No step goes through the session time zone, so wall-clock times that do
    not exist in the session zone (daylight-saving gaps) still print as UTC.
    """
    day = F.date_from_unix_date(F.floor(epoch_ms / F.lit(MS_PER_DAY)).cast("int")).cast("string")
    in_day = F.pmod(epoch_ms, F.lit(MS_PER_DAY))

    def part(value: Column, width: int) -> Column:
        return F.lpad(value.cast("string"), width, "0")

    return F.concat(day, F.lit(" "), part(F.floor(in_day / 3_600_000), 2), F.lit(":"),
                    part(F.floor(F.pmod(in_day, F.lit(3_600_000)) / 60_000), 2), F.lit(":"),
                    part(F.floor(F.pmod(in_day, F.lit(60_000)) / 1000), 2), F.lit("."),
                    part(F.pmod(in_day, F.lit(1000)), 3))


def format_local(epoch_ms: Column, pattern: str, zone: str = "UTC") -> Column:
    """Format an epoch-ms instant with a datetime pattern in the given zone.

    Used for the ``HH``, ``yyyy-MM-dd HH:mm:ss`` and ``yyyyMMdd`` buckets.  The
    UTC wall-clock time is shifted into ``zone`` and formatted as a zone-less
    local time, so the session zone plays no part.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(epoch_ms))
    return F.date_format(local, pattern)


def delimited(cols: list[Column], sep: str = ",") -> Column:
    """Join fields with ``sep``, unquoted, writing a null field as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


def time_of_ms(ms: Column) -> Column:
    """The timestamp of epoch milliseconds; null outside the years 1 to 9999."""
    return F.when(ms.between(-62135596800000, 253402300799999), F.timestamp_millis(ms))
