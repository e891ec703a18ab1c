"""Whole jobs over a folder of raw tables, one module per domain.

Each job is a function ``job(spark, root) -> DataFrame`` where ``root`` is a
folder holding one Parquet file per table.  Where a job's result can be
stated in plain SQL, ``sql/<job>.sql`` holds that statement over the same
tables (each table a view under its own name); the tests compare the two.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable
from pathlib import Path

DOMAINS = ("leads", "budgets", "survey", "portfolio", "prices",
            "streams", "topics",
           "recipes", "spend_forecasts")

_SQL_DIR = Path(__file__).with_name("sql")


def find_job(name: str) -> Callable:
    """The job function called ``name`` in one of the domain modules."""
    for domain in DOMAINS:
        try:
            mod = importlib.import_module(f"quarry.plans.{domain}")
        except ModuleNotFoundError as exc:
            if exc.name == f"quarry.plans.{domain}":
                continue
            raise
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
