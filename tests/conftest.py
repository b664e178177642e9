"""Shared fixtures: a local Spark session, the test-data folders and DuckDB."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = (
    "market_quotes", "feed_lines", "fx_rates", "cpi_index", "crop_stats", "climate_normals",
    "scenarios", "forecast_requests",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricecast-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pricecast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_query(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, list) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime) and isinstance(b, date) and not isinstance(b, datetime):
        return a.date() == b
    if isinstance(b, datetime) and isinstance(a, date) and not isinstance(a, datetime):
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, expected_pdf, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    """Compare a Spark result with a pandas frame, row for row, by ``key``."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected_pdf.columns), (cols, list(expected_pdf.columns))
    exp = expected_pdf[cols]
    g_rows = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    e_rows = [tuple(_norm(v) for v in r) for r in exp.itertuples(index=False)]
    assert len(g_rows) == len(e_rows), f"row count {len(g_rows)} != {len(e_rows)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    g_rows.sort(key=sort_key)
    e_rows.sort(key=sort_key)
    for g, e in zip(g_rows, e_rows):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel, abs_tol), f"{c}: {a!r} != {b!r} in {g} vs {e}"
