"""Odd series do not stop a job, orders do not depend on the unit, and streams read folders."""

from __future__ import annotations

import os

import numpy as np
import pytest
from quarry.plans import spend_forecasts, streams


def test_event_stream_reads_a_folder_like_a_file(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/lead_events.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/lead_events.parquet")
    expected = table.select("event_id").distinct().count()
    for root in (small_dir, os.fspath(tmp_path)):
        assert streams.event_stream_ingest(spark, root).count() == expected


def test_short_departments_are_forecast(spark, monkeypatch):
    monkeypatch.setattr(spend_forecasts, "BOOST_ROUNDS", 3)
    rows = [(name, 12 * 2020 + m, 100.0 * m + 5, 90.0 * m) for name, n in (("long", 30), ("short", 5), ("single", 1))
            for m in range(n)]
    panel = spark.createDataFrame(rows, "department STRING, m INT, actual_sum DOUBLE, planned_sum DOUBLE").selectExpr(
        "department", "last_day(make_date(m div 12, m % 12 + 1, 1)) AS month", "actual_sum", "planned_sum")
    found = spend_forecasts._boosted_forecast(panel).groupBy("department").agg(
        {"boosted": "count", "month": "min"}).collect()
    assert {r["department"]: r["count(boosted)"] for r in found} == {"long": 12, "short": 12, "single": 12}
    assert {r["department"]: str(r["min(month)"]) for r in found}["short"] == "2020-06-30"
