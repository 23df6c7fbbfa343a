"""Shared fixtures: one local Spark session, the test tables and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import pytest


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """The small scale used for comparisons with the reference SQL."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("pricelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricelens-test-ckpt-"))
    yield session
    session.stop()


TABLE_NAMES = (
    "list_registry", "list_uploads", "sheet_rows", "worksheet_edits",
    "saved_worksheets", "saved_sheet_edits", "pdf_pages", "page_words",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


class _Approx(float):
    """A float that equals any float within a relative 1e-9 (sums may differ
    in their last bits between engines)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0


def norm(v):
    """A comparable form of a value from Spark or DuckDB."""
    if isinstance(v, float):
        return _Approx(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(df, tables_dir: str, sql: str):
    """The Spark result holds the same multiset of rows as the reference SQL."""
    cols, rows = duckdb_rows(tables_dir, sql)
    assert set(cols) <= set(df.columns), (cols, df.columns)
    expected = Counter(tuple(norm(v) for v in r) for r in rows)
    actual = Counter(spark_rows(df, cols))
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
