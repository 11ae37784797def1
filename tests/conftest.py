"""Shared fixtures: one local Spark session and the test tables folder.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from turnscribe.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session(
        master="local[8]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


TABLES = [
    "recognition_profiles",
    "audio_files",
    "recognition_requests",
    "recognizer_responses",
    "response_cache",
    "recognized_words",
    "word_annotations",
    "word_timings",
    "conversations",
]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _plain(v):
    """Nested values as plain lists and dicts, so Spark rows and DuckDB structs print alike."""
    import numpy as np
    from pyspark.sql import Row

    if isinstance(v, Row):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_plain(x) for x in v]
    if isinstance(v, (float, np.floating)):
        # Arrow turns nested integers with nulls into floats and nulls into NaN.
        return None if v != v else (int(v) if float(v).is_integer() else float(v))
    return v


def _normalize(col):
    """Timestamps and dates as UTC text, arrays as lists, so both engines' values compare."""
    import datetime

    import numpy as np
    import pandas as pd

    if col.dtype.kind == "M" or (len(col) and isinstance(col.dropna().iloc[0] if col.notna().any() else None,
                                                         (datetime.date, datetime.datetime, pd.Timestamp))):
        ts = pd.to_datetime(col, utc=True) if col.dtype.kind != "M" or col.dt.tz is None else col.dt.tz_convert("UTC")
        if col.dtype.kind == "M" and col.dt.tz is None:
            ts = col.dt.tz_localize("UTC")
        return ts.astype(str)
    if col.dtype == object and col.notna().any() and isinstance(col.dropna().iloc[0], (list, tuple, np.ndarray)):
        return col.map(lambda v: None if v is None else str(_plain(v)))
    return col


def frames_equal(a, b, keys, rel=1e-9):
    """Compare two pandas frames as sets of rows keyed by ``keys``; floats within ``rel``."""
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    a = a.apply(_normalize)
    b = b.apply(_normalize)
    assert len(a) == len(b), (len(a), len(b))
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            bad = ~(((x.astype(float) - y.astype(float)).abs() <= rel * (1 + y.astype(float).abs())) | (x.isna() & y.isna()))
        else:
            bad = x.astype(str) != y.astype(str)
        assert not bad.any(), (c, a[bad].head(3).to_dict("records"), b[bad].head(3).to_dict("records"))
