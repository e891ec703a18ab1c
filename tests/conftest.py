"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from quarry.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app="quarry-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else
                                            (str(x) if not isinstance(x, (int,)) else x))
                 for x in row)


def assert_rows_match(actual: list[tuple], expected: list[tuple], rel: float = 1e-6,
                      abs_tol: float = 1e-9):
    """Order-insensitive comparison of rows, with a tolerance for floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_)
        for j, (x, y) in enumerate(zip(ra, re_)):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                    f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
