"""Shared fixtures: one local Spark session, the test-data folder and a
DuckDB connection with the landed tables as views."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from gridlens.session import checkpoint_root, local_session
from gridlens.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="gridlens-tests")
    s.sparkContext.setLogLevel("ERROR")
    # a fresh folder only where the session names none
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, con, sql: str, rel_tol: float = 1e-6):
    """Order-insensitive comparison of a Spark result with a DuckDB statement."""
    got = spark_df.collect()
    cols = spark_df.columns
    want_rel = con.sql(sql)
    assert list(want_rel.columns) == cols, (want_rel.columns, cols)
    want = rows_of(want_rel.fetchall())
    have = rows_of([tuple(r) for r in got])
    assert len(have) == len(want), (len(have), len(want))
    for h, w in zip(have, want):
        for a, b in zip(h, w):
            if isinstance(a, float) and isinstance(b, float):
                if math.isinf(a) or math.isinf(b):
                    assert a == b, (h, w)
                else:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (h, w)
            else:
                assert a == b, (h, w)
