"""Shared fixtures: one local Spark session, the test data folders and a DuckDB comparison helper."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from ratecraft.session import build_session

TABLES = ["ratings", "titles", "rating_lines", "title_lines", "archives"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ratecraft-tests-")
    session = build_session(
        "local[4]", 8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"), "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="ratecraft-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = pd.to_datetime(df[c], utc=True).astype("datetime64[us, UTC]").astype("int64")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes)) else v)
    return df


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; doubles (also inside arrays) within ``rel``."""
    got, expected = _normalise(got), _normalise(expected)
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    keys = list(got.columns)
    g = got.sort_values(keys, na_position="last").reset_index(drop=True)
    e = expected.sort_values(keys, na_position="last").reset_index(drop=True)
    for c in keys:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = a.astype(float), b.astype(float)
            ok = ((a - b).abs() <= rel * (1 + b.abs())) | (a.isna() & b.isna())
        elif a.map(lambda v: isinstance(v, tuple)).any():
            ok = pd.Series([
                (x is None and y is None) or (len(x) == len(y) and all(
                    (abs(p - q) <= rel * (1 + abs(q))) if isinstance(q, float) else p == q for p, q in zip(x, y)))
                for x, y in zip(a, b)
            ])
        else:
            ok = (a.astype(object) == b.astype(object)) | (a.isna() & b.isna())
        assert ok.all(), f"column {c}: first differing row {(~ok).idxmax()}: {a[(~ok).idxmax()]!r} vs {b[(~ok).idxmax()]!r}"
