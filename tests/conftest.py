"""Shared fixtures: one local Spark session in UTC and the folder of test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from strata.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("strata-tests", cores=4, shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


os.environ.setdefault("TZ", "UTC")


def _normal(v):
    import datetime as dt
    import decimal
    import math

    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, decimal.Decimal):
        return repr(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date, bool, int, str)) or v is None:
        return v if not isinstance(v, dt.date) else v.isoformat()
    return str(v)


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql: str, tables_dir: str, tables: list[str], drop: tuple[str, ...] = ()):
    """The Spark result and the SQL restatement hold the same multiset of rows."""
    from collections import Counter

    got_df = df.drop(*drop) if drop else df
    got = Counter(tuple(_normal(v) for v in r) for r in got_df.collect())
    want = Counter(tuple(_normal(v) for v in r) for r in duckdb_rows(sql, tables_dir, tables))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} row(s) missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")


@pytest.fixture(scope="session")
def same_rows():
    return assert_same_rows
