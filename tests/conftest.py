"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
from collections import Counter
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from vigilant.session import build_session

TABLES = ["report_pages", "loaded_files", "gold_events", "gold_event_drugs",
          "gold_event_reactions", "gold_ingredients"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vigilant-tests-")
    session = build_session("local[4]", "vigilant-tests", extra={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": scratch,
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return str(data_root().parent / "odd") if (data_root().parent / "odd").exists() \
        else str(data_root() / "odd")


def duck_views(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        table = Path(path) / f"{name}.parquet"
        if table.exists():
            con.execute(f"create view {name} as select * from read_parquet('{table}')")
    con.execute("set timezone = 'UTC'")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 4)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v).__name__), v if v is not None else 0)
                 for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None):
    """The Spark result and the reference query hold the same multiset of rows."""
    if columns is not None:
        assert spark_df.columns == columns
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    missing = list((Counter(want) - Counter(got)).elements())
    extra = list((Counter(got) - Counter(want)).elements())
    assert len(got) == len(want) and not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; "
        f"missing {missing[:5]}; unexpected {extra[:5]}")


@pytest.fixture(scope="session")
def data_root_small() -> str:
    return str(data_root() / "sf0.001")
