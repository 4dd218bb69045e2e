"""Change data capture: apply keyed, sequenced changes as type 1 or type 2 tables.

Semantics (independent of how changes are batched or in which order they arrive):

* Type 1 keeps, per key, the whole row of the change with the greatest
  ordering tuple (sequence first, then caller-chosen tie-breakers).  Its NULLs
  overwrite earlier values.
* Type 2 first collapses changes with equal key and sequence to one (a delete
  wins, else the greatest payload, NULL lowest).  Each remaining upsert opens a
  version ``[sequence, next remaining change's sequence)``; deletes open none
  but close the version before them, so a late, older upsert cannot revive a
  deleted key.

Both are plain aggregates and windows.  Each change's successor is found in
sorted ranges of (key, sequence), so a key holding a large share of all changes
still spreads over many tasks, even if they all fall on one day.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import ranges


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _nulls_lowest_sql(cols: Sequence[str]) -> list[str]:
    """Struct fields (SQL) that order a tuple of columns with NULL below any value."""
    out: list[str] = []
    for i, c in enumerate(cols):
        out += [f"{_q(c)} IS NOT NULL AS _o{2 * i}", f"{_q(c)} AS _o{2 * i + 1}"]
    return out


def _best_of(fields: list[str]) -> Column:
    """``max(struct(...))`` written as one SQL expression (one call to build, however many fields)."""
    return F.expr(f"max(struct({', '.join(fields)}))").alias("_best")


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Type 1: the whole row of each key's change with the greatest ``order`` tuple.

    ``order`` columns compare left to right with NULL lowest.  ``max`` over a
    struct aggregates partially on every partition before the shuffle, so a hot
    key costs one row per partition in the exchange, not all of its changes.
    """
    payload = [c for c in changes.columns if c not in keys]
    best = _best_of(_nulls_lowest_sql(order) + [f"{_q(c)} AS {_q(c)}" for c in payload])
    return changes.groupBy(*keys).agg(best).selectExpr(*[_q(k) for k in keys],
                                                         *[f"_best.{_q(c)} AS {_q(c)}" for c in payload])


def collapse_same_sequence(changes: DataFrame, keys: Sequence[str], sequence: str, is_delete: str,
                           payload: Sequence[str]) -> DataFrame:
    """One change per (key, sequence): a delete wins, else the greatest payload (NULL lowest)."""
    best = _best_of([f"{_q(is_delete)} AS _del", *_nulls_lowest_sql(payload),
                     *[f"{_q(c)} AS {_q(c)}" for c in payload]])
    return changes.groupBy(*keys, sequence).agg(best).selectExpr(
        *[_q(k) for k in keys], _q(sequence), f"_best._del AS {_q(is_delete)}",
        *[f"_best.{_q(c)} AS {_q(c)}" for c in payload])


def with_next_sequence(changes: DataFrame, keys: Sequence[str], sequence: str, next_name: str) -> DataFrame:
    """Add each change's successor sequence within its key (NULL for the last).

    Requires non-NULL keys and unique (key, sequence).  The changes are stored
    once in the session's checkpoint folder.
    """
    return ranges.along(ranges.dealt(changes, keys, sequence), keys, sequence, following=next_name).drop(ranges.RANGE)


def scd2_versions(changes: DataFrame, keys: Sequence[str], sequence: str, is_delete: str,
                  payload: Sequence[str], start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """Type 2 history: one row per version with ``[start, end)``; deletes close, never open.

    ``changes`` must hold non-NULL keys and sequences.  The successor is taken
    over all collapsed changes *before* deletes are removed, which is what makes
    a delete close the version in front of it.
    """
    collapsed = collapse_same_sequence(changes, keys, sequence, is_delete, payload)
    linked = with_next_sequence(collapsed, keys, sequence, end)
    versions = linked.filter(~F.col(is_delete))
    return versions.select(*keys, *payload, F.col(sequence).alias(start), F.col(end))


def open_versions(history: DataFrame, end: str = "__END_AT") -> DataFrame:
    """Current rows of a type 2 table: versions with no end."""
    return history.filter(F.col(end).isNull())


def closed_latest_versions(history: DataFrame, keys: Sequence[str], columns: Sequence[str],
                           start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """Keys whose latest version (greatest start) is closed, with that version's columns."""
    latest = F.max_by(F.struct(*[F.col(c) for c in [*columns, start, end]]), F.col(start)).alias("_v")
    last = history.groupBy(*keys).agg(latest)
    return last.filter(F.col(f"_v.{end}").isNotNull()).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in [*columns, start, end]])


def as_of(history: DataFrame, instant: Column, start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """Versions in force at ``instant``: ``start <= instant < end`` (an open end is unbounded)."""
    return history.filter((F.col(start) <= instant) & (F.col(end).isNull() | (instant < F.col(end))))
