"""Lenient typing of raw text columns: text that is not a valid value becomes NULL.

Each parser accepts only the written forms the feeds promise, so results do not
depend on Spark's more liberal casts (which accept ``2.0`` for no integer but do
accept ``1e1`` for a double, or a bare date for a timestamp).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_int_strict(text: str | Column) -> Column:
    """INT from an optional minus sign and ASCII digits only; anything else, or overflow, is NULL."""
    s = _c(text)
    return F.when(s.rlike(r"^-?[0-9]+\z"), s.try_cast("int"))


def to_double(text: str | Column) -> Column:
    """DOUBLE by Spark's number syntax; text such as ``$19.99``, ``12,50`` or ``free`` is NULL."""
    return _c(text).try_cast("double")


def to_date_ymd(text: str | Column) -> Column:
    """DATE from ``yyyy-MM-dd`` only; impossible dates and other layouts are NULL."""
    s = _c(text)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))


_TS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?\z"


def to_utc_timestamp_text(text: str | Column) -> Column:
    """TIMESTAMP from ``yyyy-MM-ddTHH:mm:ssZ`` or ``yyyy-MM-dd HH:mm:ss``, both read as UTC.

    The zone is written into the parsed text, so the session zone plays no part.
    """
    s = _c(text)
    normal = F.regexp_replace(s, _TS, "$1 $2Z")
    return F.when(s.rlike(_TS), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ssX")))
