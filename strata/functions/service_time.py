"""Service-day time: clocks whose day field counts days from a service date.

Transit scheduling systems write a time of day together with a pseudo-date, for
example ``2000-01-02T01:15:00.0`` or ``0000000002 07:30``.  Characters 9-10
(1-based) count days from the service date (``01`` is the service date itself),
characters 12-13 hold the hour, 15-16 the minute and 18-19 the second.  The first
eight characters carry no meaning.

Both helpers return native Spark expressions, so they run inside whole-stage
code generation and push no row through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_DIGITS = "^[0-9]{2}$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _two_digit(s: Column, pos: int) -> Column:
    """The two characters at ``pos`` as an int when both are ASCII digits, else NULL."""
    part = F.substring(s, pos, 2)
    return F.when(part.rlike(_TWO_DIGITS), part.cast("int"))


def service_hours(clock: str | Column) -> Column:
    """Hours since the start of the service date: (day - 1) * 24 + hour."""
    s = _c(clock)
    return (_two_digit(s, 9) - 1) * 24 + _two_digit(s, 12)


def service_clock(clock: str | Column, fmt: str = "HH:mm") -> Column:
    """Render a service-day clock as continuous hours that run past 24.

    ``0000000002 07:30`` becomes ``31:30``.  NULL and the empty string pass
    through unchanged; a clock whose day or hour is not two digits gives NULL.
    The hour count is written with at least two digits and never cut, so day 05
    hour 07 gives ``103``.  With ``fmt="HH:mm"`` the minutes (characters 14-16)
    follow the hours; any other format keeps everything from character 14 on,
    seconds and fractions included.  The input is not trimmed.
    """
    s = _c(clock)
    hours = service_hours(s).cast("string")
    hours = F.when(F.length(hours) < 2, F.lpad(hours, 2, "0")).otherwise(hours)
    tail = F.substring(s, 14, 3) if fmt == "HH:mm" else F.substr(s, F.lit(14))
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s == "", F.lit("")).otherwise(F.concat(hours, tail))


def _real_date(d: Column) -> Column:
    """A DATE from ``yyyyMMdd`` or ``yyyy-MM-dd`` text; impossible dates give NULL."""
    return (
        F.when(d.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(d, "yyyy-MM-dd"))
        .when(d.rlike("^[0-9]{8}$"), F.try_to_date(d, "yyyyMMdd"))
    )


def _optional_field(s: Column, colon_pos: int) -> Column:
    """Minute or second: two digits after a ':' at ``colon_pos``, else 0."""
    ok = (F.substring(s, colon_pos, 1) == ":") & F.substring(s, colon_pos + 1, 2).rlike(_TWO_DIGITS)
    return F.when(ok, F.substring(s, colon_pos + 1, 2).cast("int")).otherwise(F.lit(0))


def service_epoch_seconds(date: str | Column, clock: str | Column) -> Column:
    """Seconds since 1970-01-01 UTC of a service date plus a service-day clock (BIGINT)."""
    d = F.trim(_c(date))
    s = F.trim(_c(clock))
    day = _two_digit(s, 9)
    hour = _two_digit(s, 12)
    seconds = (
        F.unix_date(_real_date(d)).cast("bigint") * 86400
        + (day.cast("bigint") - 1) * 86400
        + hour.cast("bigint") * 3600
        + _optional_field(s, 14).cast("bigint") * 60
        + _optional_field(s, 17).cast("bigint")
    )
    return seconds


def service_timestamp(date: str | Column, clock: str | Column) -> Column:
    """A service date plus a service-day clock as a real UTC TIMESTAMP.

    Both inputs are trimmed.  The date must be a real date written ``yyyyMMdd``
    or ``yyyy-MM-dd``; the clock's day and hour must be two digits each; minute
    and second count only when they follow a ``:`` at characters 14 and 17,
    otherwise they are 0; fractions are ignored and no field is range-checked.
    The day field rolls the result into later days.  Any failed check, NULL or
    empty input gives NULL.  The arithmetic is on epoch seconds, so the result
    does not depend on the session time zone.
    """
    return F.timestamp_seconds(service_epoch_seconds(date, clock))
