"""Declarative data-quality rules (expectations) and their three actions.

A rule is a name, a predicate that passes on good rows, and an action:

* ``warn`` keeps every row and reports how many violate the rule;
* ``drop`` removes violating rows;
* ``fail`` stops the run before anything is written if any row violates it.

A predicate that yields NULL counts as a violation; rules meant to admit NULL
say so in their predicate.  All rules of a step see the same input rows, so a
fail rule fires even on a row that a drop rule would remove.

Every count of every rule is computed in one aggregate over the input (a single
scan, partial aggregation on each partition), so checking sixteen rules costs no
more shuffles than checking one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: Callable[[], Column] | str
    action: str = WARN

    def passes(self) -> Column:
        p = F.expr(self.predicate) if isinstance(self.predicate, str) else self.predicate()
        return F.coalesce(p, F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a ``fail`` rule is violated; nothing has been written."""

    def __init__(self, failures: dict[str, int]):
        self.failures = failures
        detail = ", ".join(f"{k}: {v} row(s)" for k, v in failures.items())
        super().__init__(f"expectation failed ({detail})")


@dataclass
class ExpectationReport:
    rows_checked: int
    violations: dict[str, int]
    actions: dict[str, str]

    def failed(self) -> dict[str, int]:
        return {k: v for k, v in self.violations.items() if self.actions[k] == FAIL and v > 0}


def violation_counts(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """One row: ``rows_checked`` and one violation count per rule, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[F.count_if(~r.passes()).alias(r.name) for r in rules],
    )


def check(df: DataFrame, rules: Sequence[Expectation]) -> ExpectationReport:
    """Count every rule's violations (one job) and raise if a ``fail`` rule is broken."""
    row = violation_counts(df, rules).first()
    report = ExpectationReport(
        rows_checked=int(row["rows_checked"]),
        violations={r.name: int(row[r.name]) for r in rules},
        actions={r.name: r.action for r in rules},
    )
    for r in rules:
        if report.violations[r.name]:
            log.info("expectation %s (%s): %d of %d rows violate", r.name, r.action,
                     report.violations[r.name], report.rows_checked)
    if report.failed():
        raise ExpectationFailed(report.failed())
    return report


def keep_passing(df: DataFrame, rules: Iterable[Expectation]) -> DataFrame:
    """Apply the ``drop`` rules as one filter."""
    conds = [r.passes() for r in rules if r.action == DROP]
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return df.filter(cond)


def enforce(df: DataFrame, rules: Sequence[Expectation]) -> tuple[DataFrame, ExpectationReport]:
    """Check all rules, fail before anything is written, then drop violating rows."""
    report = check(df, rules)
    return keep_passing(df, rules), report


def report_frame(df: DataFrame, table_name: str, rules: Sequence[Expectation]) -> DataFrame:
    """Long-form report: one row per rule with ``rows_checked`` and ``violations``.

    The counts come from a single aggregate; ``stack`` turns its one wide row
    into one row per rule without another pass over the data.
    """
    wide = violation_counts(df, rules)
    pairs = ", ".join(f"'{r.name}', '{r.action}', `{r.name}`" for r in rules)
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(rules)}, {pairs}) AS (rule_name, action, violations)",
        "rows_checked",
    ).select("table_name", "rule_name", "action", "rows_checked", F.col("violations").cast("bigint"))


def observed(df: DataFrame, rules: Sequence[Expectation], name: str):
    """Attach the rules' violation counts to ``df`` as observed metrics, without another pass.

    Returns ``(df, observation)``; ``observation.get`` holds ``rows_checked`` and
    one count per rule once an action (a write, a streaming micro-batch) has
    run on the returned frame.
    """
    from pyspark.sql import Observation

    observation = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows_checked"), *[F.count_if(~r.passes()).alias(r.name) for r in rules]]
    return df.observe(observation, *metrics), observation


def validated_view(df: DataFrame, rules: Sequence[Expectation], name: str):
    """Name ``df`` as a temporary view with warn rules attached (counted when the view is read)."""
    checked, observation = observed(df, rules, name)
    checked.createOrReplaceTempView(name)
    return checked, observation
