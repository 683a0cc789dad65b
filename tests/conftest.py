"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection over the same tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with NULLs, repeated rows
and repeated keys); it has no default.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from lakestrata.sources.tables import RENTAL_TABLES

SOURCE_TABLES = RENTAL_TABLES + ("table_metadata", "txn_intake")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def small_dirs() -> list[str]:
    dirs = [data_root() / "sf0.001", data_root() / "odd"]
    return [str(d) for d in dirs if d.is_dir()]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakestrata-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lakestrata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.001")


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return ("n", round(float(value), 6))
    if isinstance(value, float):
        return ("n", round(value, 6))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", float(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(normalize(v) for v in value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if value is None:
        return ("0", "")
    return ("s", str(value))


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(normalize(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    columns, expected = duck_rows(con, sql)
    assert df.columns == columns
    actual = spark_rows(df)
    if not ordered:
        actual, expected = sorted(actual), sorted(expected)
    assert len(actual) == len(expected)
    assert actual == expected
