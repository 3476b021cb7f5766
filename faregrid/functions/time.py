"""Zone-free time arithmetic on wall-clock (``timestamp_ntz``) trip times.

Meter times carry no zone.  Casting them to Spark's session timestamp would
apply the session zone and shorten trips that cross a daylight-saving gap, so
every function here works on ``timestamp_ntz`` directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregrid.functions.numeric import long_floor_div


# Pickup-hour bands: (label, first hour, last hour); any other hour, and a
# NULL time, is "night".
HOUR_BANDS: list[tuple[str, int, int]] = [
    ("morning", 6, 11),
    ("afternoon", 12, 17),
    ("evening", 18, 21),
]
OTHER_BAND = "night"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, with no zone applied.

    Built from the wall-clock parts (day number, hour, minute, seconds with
    their microseconds), all read from the ``timestamp_ntz`` without a zone;
    ``timestampdiff`` would instead resolve the times in the session zone and
    be an hour off inside a daylight-saving gap.  Long arithmetic only.
    """
    t = _c(ts)
    seconds = F.date_part(F.lit("SECOND"), t)  # decimal(8,6): seconds with microseconds
    second_micros = F.round(seconds.cast("double") * F.lit(1e6)).cast("bigint")
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + second_micros
    )


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both ``timestamp_ntz``), on the wall clocks."""
    return epoch_micros(end) - epoch_micros(start)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in minutes with fractions of a second, rounded half away from zero.

    Returns ``decimal(12,2)``; NULL when either time is NULL.  Computed in
    integers: hundredths = round(micros / 600000).
    """
    micros = micros_between(_c(start), _c(end))
    hundredths = long_floor_div(F.lit(2) * F.abs(micros) + F.lit(600000), 1200000)
    signed = F.when(micros < 0, -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(18,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(12,2)")


def whole_epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a wall-clock time, the fraction cut off (floored)."""
    return long_floor_div(epoch_micros(ts), 1000000)


def duration_whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Minutes between two times cut to whole seconds first, as a rounded double.

    Both times lose their fraction of a second before subtracting; the
    difference over 60 is rounded half away from zero to 2 places.
    """
    seconds = whole_epoch_seconds(end) - whole_epoch_seconds(start)
    return F.round(seconds.cast("double") / F.lit(60.0), 2)


def hour_of_day(ts: Column | str) -> Column:
    """Wall-clock hour 0-23 of a ``timestamp_ntz``; NULL for NULL."""
    return F.hour(_c(ts))


def time_of_day(ts: Column | str, bands: list[tuple[str, int, int]] | None = None) -> Column:
    """Label a pickup time with its hour band; anything else, NULL included, is night."""
    hour = hour_of_day(ts)
    expr = None
    for label, first, last in bands or HOUR_BANDS:
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_BAND))


def month_start(ts: Column | str) -> Column:
    """Midnight of the first day of the month, zone-less (``date_trunc`` would add a zone)."""
    return F.trunc(F.to_date(_c(ts)), "MM").cast("timestamp_ntz")


def as_utc_instant(ts: Column | str) -> Column:
    """A session ``timestamp`` for the instant whose UTC wall clock is ``ts``.

    In a UTC session it shows the raw wall-clock value; microseconds are kept.
    """
    return F.timestamp_micros(epoch_micros(ts))
