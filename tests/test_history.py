"""Lead histories on made-up events."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarry.operators import history as hist

CUTOFF = datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [(i, "busy" if i < 300 else f"l{i % 9}", CUTOFF + timedelta(minutes=rng.randint(-9000, 900))) for i in range(340)]
    return made + made[:20]


@pytest.fixture(scope="module")
def tables(spark, rows):
    leads = spark.createDataFrame([(x, CUTOFF) for x in ["busy", "none", *(f"l{i}" for i in range(9))]], "lead_id STRING, assignment_ts TIMESTAMP_NTZ")
    return leads, spark.createDataFrame(rows, "event_id LONG, lead_id STRING, event_ts TIMESTAMP_NTZ")


def test_a_busy_lead_is_dealt_to_several_tasks(spark, tables, rows, monkeypatch):
    monkeypatch.setattr(hist, "SLICE_EVENTS", 20)
    monkeypatch.setattr(hist, "COUNTED", 1)
    # as with tables too large to broadcast or to read in one partition
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = hist.lead_history(*tables).select("event_id", "lead_id", F.spark_partition_id()).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted(tuple(r)[:2] for r in found) == sorted({r[:2] for r in rows if r[2] < CUTOFF})
    assert len({r[2] for r in found if r["lead_id"] == "busy"}) > 3


def test_gaps_within_and_between_days(tables, rows):
    found = {r["lead_id"]: r for r in hist.daily_gaps(hist.lead_history(*tables)).collect()}
    own: dict = {}
    for _, lead, ts in {r for r in rows if r[2] < CUTOFF}:
        own.setdefault(lead, []).append(ts)
    assert set(found) == set(own)
    for lead, times in own.items():
        times.sort()
        gaps = [(b - a).total_seconds() / 3600 for a, b in zip(times, times[1:])]
        expected = [statistics.mean(gaps) if gaps else None, statistics.stdev(gaps) if len(gaps) > 1 else None,
                    min(gaps, default=None), max(gaps, default=None)]
        assert [found[lead][f"gap_{x}"] for x in ("mean", "std", "min", "max")] == pytest.approx(expected)
        days = [t.date() for t in times]
        assert found[lead]["peak_day_events"] == max(map(days.count, days))


def test_common_values_are_counted_before_they_are_looked_up(spark, capsys):
    events = spark.createDataFrame([("a", True, 1.0, "x"), ("a", True, 3.0, "x"), ("b", False, 2.0, "x"), ("b", False, 2.0, "rare")],
                                   "lead_id STRING, is_train BOOLEAN, age_days DOUBLE, ctx_seq STRING")
    stats = hist.category_stats(events, ["ctx_seq"])
    assert sorted(map(tuple, stats.collect())) == [("a", "ctx_seq", "x", 2, 1.0, 2.0), ("b", "ctx_seq", "x", 1, 2.0, 2.0)]
    stats.explain("simple")
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("Aggregate")  # the plan's last step stands first
