"""Elapsed-time expressions on zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    us = elapsed_micros(start, end)
    minutes = F.abs(us) - F.abs(us) % F.lit(60_000_000)
    magnitude = (minutes / F.lit(60_000_000)).cast("bigint")
    return F.when(us < 0, -magnitude).otherwise(magnitude)


def hms_text(start: Column, end: Column) -> Column:
    """``end - start`` as ``HH:MM:SS.000000``; hours take two or more digits, '-' if negative."""
    secs = F.timestamp_diff("SECOND", start, end)
    a = F.abs(secs)
    hours = ((a - a % 3600) / 3600).cast("bigint")
    minutes = (((a % 3600) - (a % 60)) / 60).cast("bigint")
    seconds = a % 60
    sign = F.when(secs < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(
        secs.isNotNull(),
        F.format_string("%s%02d:%02d:%02d.000000", sign, hours, minutes, seconds),
    )


def week_number(day: Column, origin: str) -> Column:
    """Seven-day period of ``day`` counted from ``origin``: days 0-6 are week 1.

    Days before the origin give week 0 or lower (the division rounds down).
    """
    days = F.datediff(day, F.lit(origin).cast("date"))
    return (F.floor(days / F.lit(7)) + 1).cast("bigint")


def week_start_monday(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.date_trunc("week", ts).cast("date")


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds of a zone-free timestamp since 1970-01-01 00:00:00."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """The zone-free timestamp ``seconds`` after 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def wall_clock_as_utc(ts: Column) -> Column:
    """A zone-free timestamp as the instant with the same UTC wall clock.

    Event-time operators (watermarks, windows) need instants; reading the
    wall clock as UTC keeps hour windows equal to wall-clock hours whatever
    the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts))


def utc_as_wall_clock(ts: Column) -> Column:
    """Inverse of ``wall_clock_as_utc``: an instant as its zone-free UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))
