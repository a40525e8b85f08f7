"""Shared fixtures: one local Spark session, the stored test tables, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["company_lists", "ticker_renames", "price_history", "bar_payloads", "report_requests", "corporate_actions"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tickertape-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickertape-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    """Folder of one scale of the stored test tables (``sf0.01``, ``odd``, ...)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no test tables at {folder}")
    return folder


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` run by DuckDB over views of the stored tables."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if type(value).__name__ == "Decimal":
        return float(value)
    if isinstance(value, tuple | list):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> list[tuple]:
    """Rows as comparable tuples: floats to 10 significant digits, sorted."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def is_close(a, b) -> bool:
    """Whether two numbers differ in their tenth digit by one at most, as rounding can make them."""
    return isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1.1e-9)


def assert_same_rows(spark_df, sql_columns, sql_rows):
    assert spark_df.columns == sql_columns, (spark_df.columns, sql_columns)
    got = normalized(spark_rows(spark_df))
    want = normalized(sql_rows)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert all(x == y or is_close(x, y) for x, y in zip(a, b)), (a, b)
