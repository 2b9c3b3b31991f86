"""Shared fixtures: one local Spark session and DuckDB views over the warehouse tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from scanlytics.sources.tables import TABLE_COLUMNS, table_path


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="scanlytics-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("scanlytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="scanlytics-out-")


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_COLUMNS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source, name)}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str):
    """The Spark result and the SQL result hold the same rows, as multisets, in the same columns."""
    expected = con.execute(sql)
    expected_cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert spark_df.columns == expected_cols
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
