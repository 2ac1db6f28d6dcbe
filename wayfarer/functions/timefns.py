"""Time helpers.

Timestamps are instants.  Local time is UTC+8 with no daylight saving, so the
local hour, weekday and date are computed from epoch seconds; that keeps the
results independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_S = 8 * 3600

# The replay clock used when a job is given no ``as_of``: the close of the
# stored feed history plus one day of landed payloads.
DEFAULT_AS_OF = datetime(2025, 3, 30, 0, 0, 0, tzinfo=timezone.utc)


def to_utc_datetime(value) -> datetime:
    """Accept a datetime (naive means UTC) or an ISO string; return an aware UTC datetime."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    dt = to_utc_datetime(value)
    micros = int(dt.timestamp()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


def epoch_s(col: Column) -> Column:
    return F.unix_seconds(col)


def add_minutes(ts: Column, minutes: Column) -> Column:
    """ts + minutes (integral or fractional), at microsecond precision."""
    return F.timestamp_micros(F.unix_micros(ts) + (minutes.cast("double") * 60_000_000).cast("long"))


def local_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts) + F.lit(LOCAL_OFFSET_S)


def local_hour(ts: Column) -> Column:
    return F.pmod(F.floor(local_seconds(ts) / 3600), F.lit(24)).cast("int")


def local_minute(ts: Column) -> Column:
    return F.pmod(F.floor(local_seconds(ts) / 60), F.lit(60)).cast("int")


def local_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(local_seconds(ts) / 86400).cast("int"))


def local_weekday(ts: Column, week_start: str = "monday") -> Column:
    """Day of week of the local date: Monday 0 .. Sunday 6, or Sunday 0 .. Saturday 6."""
    days = F.floor(local_seconds(ts) / 86400)
    # 1970-01-01 was a Thursday: Monday-based index 3, Sunday-based index 4.
    shift = 3 if week_start == "monday" else 4
    return F.pmod(days + F.lit(shift), F.lit(7)).cast("int")


def local_clock(ts: Column) -> Column:
    """HH:mm in local time."""
    return F.format_string("%02d:%02d", local_hour(ts), local_minute(ts))


def local_at(date_col: Column, hour: int, minute: int) -> Column:
    """The instant of a local clock time on a local date."""
    secs = F.unix_date(date_col).cast("long") * 86400 + hour * 3600 + minute * 60 - LOCAL_OFFSET_S
    return F.timestamp_seconds(secs)


def utc_compact(ts: Column) -> Column:
    """yyyyMMddHHmmss of the UTC wall clock, independent of the session zone."""
    s = F.unix_seconds(ts)
    d = F.date_from_unix_date(F.floor(s / 86400).cast("int"))
    sod = F.pmod(s, F.lit(86400))
    return F.format_string(
        "%04d%02d%02d%02d%02d%02d",
        F.year(d), F.month(d), F.dayofmonth(d),
        F.floor(sod / 3600).cast("int"), F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def minute_floor_s(ts: Column) -> Column:
    """Epoch minutes of a timestamp truncated to the minute."""
    return F.floor(F.unix_seconds(ts) / 60)


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 text with an offset (or without, as UTC); null when invalid or blank."""
    t = F.trim(text)
    return F.when(t == "", F.lit(None).cast("timestamp")).otherwise(
        F.coalesce(
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        )
    )
