"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["ranking_messages", "ranking_snapshots", "raw_players", "raw_lines"]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sandlake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sandlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_views(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def same_value(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and a == ("nan",):
        return b == ("nan",)
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(b, tuple) or isinstance(a, tuple):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol + 1e-9 * max(abs(a), abs(b))
    return a == b


def assert_same_rows(got, expected, columns, mean_columns=()):
    """Compare two bags of rows column by column; means may differ by one unit in the last place."""
    g = sorted((tuple(_norm(r[c]) for c in columns) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(r[c]) for c in columns) for r in expected), key=_sort_key)
    assert len(g) == len(e), f"row counts differ: {len(g)} != {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(columns, rg, re_):
            tol = 0.0100001 if c in mean_columns else 1e-9
            assert same_value(a, b, tol), f"row {i} column {c}: {a!r} != {b!r}\n{rg}\n{re_}"
