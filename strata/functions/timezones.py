"""Time-zone and epoch conversions written as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOCAL_ZONE = "America/Vancouver"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_instant(df, name: str) -> Column:
    """Column ``name`` of ``df`` as a TIMESTAMP instant.

    Zoneless values (TIMESTAMP_NTZ, as landing metadata is often stored) are read
    as UTC wall-clock times; zoned values pass through.
    """
    from pyspark.sql.types import TimestampNTZType

    c = F.col(name)
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.convert_timezone(F.lit("UTC"), F.current_timezone(), c).cast("timestamp")
    return c.cast("timestamp")


def local_wall_time(instant: str | Column, zone: str = DEFAULT_LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an instant, as a zoneless TIMESTAMP_NTZ.

    Daylight saving follows the zone's rules (Vancouver is UTC-8 in winter and
    UTC-7 in summer).  The session zone only serves to view the instant, so the
    result is the same in every session.
    """
    viewed = _c(instant).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit(zone), viewed)


def zone_wall_time_to_local(wall: str | Column, source_zone: str, zone: str = DEFAULT_LOCAL_ZONE) -> Column:
    """Re-express a zoneless wall time read in ``source_zone`` as wall time in ``zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(zone), _c(wall).cast("timestamp_ntz"))


def epoch_seconds_to_timestamp(seconds: str | Column) -> Column:
    """Epoch seconds (BIGINT) as a UTC instant; NULL stays NULL."""
    return F.timestamp_seconds(_c(seconds))


def utc_date(instant: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(instant)) / 86400).cast("int"))


def utc_hour(instant: str | Column) -> Column:
    """UTC hour (0-23) of an instant, whatever the session zone."""
    return F.floor(F.pmod(F.unix_seconds(_c(instant)), F.lit(86400)) / 3600).cast("int")


def utc_week_start(instant: str | Column) -> Column:
    """Monday (UTC) of the week holding an instant (TIMESTAMP)."""
    days = F.floor(F.unix_seconds(_c(instant)) / 86400).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))
