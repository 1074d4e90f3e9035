"""Instants, ticks and local time as Spark column expressions.

Ticks are the instants that are whole multiples of five minutes since the
epoch.  A feed window is closed at both ends, ``[tick - 5 min, tick]``, so a
reading exactly on a tick belongs to two windows.  All arithmetic is on
integer microseconds, which keeps it exact and inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000
TICK_SECONDS = 300
TICK_US = TICK_SECONDS * MICROS
WINDOW_MINUTES = 5
LOOKBACK_MINUTES = 3600
LOCAL_ZONE = "America/Montreal"


def to_utc_datetime(value) -> datetime:
    """A parameter instant as an aware UTC datetime; naive values mean UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00").replace(" ", "T", 1))
    if not isinstance(value, datetime):
        raise TypeError(f"not an instant: {value!r}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value) -> int:
    dt = to_utc_datetime(value)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * MICROS + delta.microseconds


def instant(value) -> Column:
    """A timestamp literal that does not depend on any time zone setting."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def minutes(n: int) -> int:
    return n * 60 * MICROS


def floor_tick_us(us: Column, step_us: int = TICK_US) -> Column:
    return us - F.pmod(us, F.lit(step_us))


def floor_tick(ts: Column, step_us: int = TICK_US) -> Column:
    """Latest tick at or before ``ts``."""
    return F.timestamp_micros(floor_tick_us(F.unix_micros(ts), step_us))


def ceil_tick(ts: Column, step_us: int = TICK_US) -> Column:
    """Earliest tick at or after ``ts``: the tick whose window closes on it."""
    us = F.unix_micros(ts)
    fl = floor_tick_us(us, step_us)
    return F.timestamp_micros(F.when(fl == us, fl).otherwise(fl + F.lit(step_us)))


def window_ticks(ts: Column, length_us: int = minutes(WINDOW_MINUTES), step_us: int = TICK_US) -> Column:
    """Array of every tick whose closed window ``[tick - length, tick]`` holds ``ts``.

    For the feed's 5-minute windows on 5-minute ticks this is one tick, or two
    when ``ts`` falls exactly on a tick.
    """
    us = F.unix_micros(ts)
    first = floor_tick_us(us + F.lit(step_us - 1), step_us)  # ceil
    last = floor_tick_us(us + F.lit(length_us), step_us)
    return F.transform(
        F.sequence(first, last, F.lit(step_us).cast("bigint")), lambda t: F.timestamp_micros(t)
    )


def covered_ticks(start: Column, end: Column, step_us: int = TICK_US) -> Column:
    """Array of ticks ``t`` with ``start <= t <= end`` (empty when none)."""
    s = F.unix_micros(start)
    e = F.unix_micros(end)
    first = floor_tick_us(s + F.lit(step_us - 1), step_us)
    last = floor_tick_us(e, step_us)
    return F.when(
        first <= last,
        F.transform(F.sequence(first, last, F.lit(step_us).cast("bigint")), lambda t: F.timestamp_micros(t)),
    ).otherwise(F.array().cast("array<timestamp>"))


def tick_range(start, end, step_us: int = TICK_US) -> tuple[int, int]:
    """First and last tick (epoch micros) within ``[start, end]``."""
    s, e = epoch_micros(start), epoch_micros(end)
    first = -(-s // step_us) * step_us
    last = (e // step_us) * step_us
    return first, last


def local_time(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` (daylight saving applied); the session zone is UTC."""
    return F.from_utc_timestamp(ts, zone)


def local_date(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.to_date(local_time(ts, zone))


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Floor of (later - earlier) in seconds."""
    d = F.unix_micros(later) - F.unix_micros(earlier)
    return ((d - F.pmod(d, F.lit(MICROS))) / F.lit(MICROS)).cast("bigint")


def whole_minutes_between(later: Column, earlier: Column) -> Column:
    d = F.unix_micros(later) - F.unix_micros(earlier)
    step = 60 * MICROS
    return ((d - F.pmod(d, F.lit(step))) / F.lit(step)).cast("bigint")


def shift(ts: Column, delta_us: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(delta_us))


def as_datetime_utc(us: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=us)


def within(df: DataFrame, lo, hi, ts: str = "ts") -> DataFrame:
    """Rows with ``lo <= ts <= hi`` (instants or epoch microseconds).

    On a table landed by UTC day (a ``day`` partition column) the matching
    day range is added too, so whole day folders are pruned before any file
    is opened; the instant range still reaches the Parquet row groups.
    """
    lo_us = lo if isinstance(lo, int) else epoch_micros(lo)
    hi_us = hi if isinstance(hi, int) else epoch_micros(hi)
    out = df.filter(F.col(ts).between(F.timestamp_micros(F.lit(lo_us)), F.timestamp_micros(F.lit(hi_us))))
    if "day" in df.columns:
        out = out.filter(F.col("day").between(F.lit(as_datetime_utc(lo_us).date()),
                                              F.lit(as_datetime_utc(hi_us).date())))
    return out
