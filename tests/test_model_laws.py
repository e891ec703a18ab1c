"""Laws the model and forecast jobs must keep, checked on the smallest tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.plans import  spend_forecasts


def _month_ends_after(last: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], last.year, last.month
    for _ in range(n):
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        nxt = dt.date(y + 1, 1, 1) if m == 12 else dt.date(y, m + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
    return out


def test_spend_blend_is_the_mean_over_twelve_consecutive_month_ends(spark, small_dir):
    rows = spend_forecasts.budget_spend_forecast(spark, small_dir).collect()
    panel = spend_forecasts.monthly_spend_panel(spark, small_dir).groupBy("department").agg(
        {"month": "max"}).collect()
    last = {r["department"]: r["max(month)"] for r in panel}
    by_dept = defaultdict(list)
    for r in rows:
        assert r["blend"] == (r["trend"] + r["boosted"]) / 2
        by_dept[r["department"]].append(r["month"])
    assert set(by_dept) == set(last)
    for dept, months in by_dept.items():
        assert sorted(months) == _month_ends_after(last[dept], 12)


def test_arimax_gives_twelve_months_per_department(spark, small_dir):
    rows = spend_forecasts.arimax_forecast(spark, small_dir).collect()
    counts = defaultdict(int)
    for r in rows:
        counts[r["department"]] += 1
        if r["status"] == "ok":
            assert math.isfinite(r["forecast"])
    assert counts and set(counts.values()) == {12}


def test_held_out_months_change_no_forecast(spark, small_dir, tmp_path):
    budgets = spark.read.parquet(f"{small_dir}/project_budgets.parquet")
    last = {r["department"]: r["month"] for r in spend_forecasts.monthly_spend_panel(spark, small_dir).groupBy("department").agg(
        {"month": "max"}).withColumnRenamed("max(month)", "month").collect()}
    # months after this one are held out in every department
    late = F.col("start_date") > F.lit(max(last.values()) - dt.timedelta(days=200))
    budgets.withColumn("budget_actual", F.when(late, F.col("budget_actual") * 3 + 7).otherwise(F.col("budget_actual"))).write.parquet(
        f"{tmp_path}/project_budgets.parquet")
    found = []
    for root in (small_dir, str(tmp_path)):
        rows = spend_forecasts.spend_forecast_backtest(spark, root).collect()
        for dept, month in last.items():
            assert sorted(r["month"] for r in rows if r["department"] == dept)[-1] == month
            assert sum(r["department"] == dept for r in rows) == 12
        assert all(r["blend"] == (None if r["arimax"] is None else (r["arimax"] + r["boosted"]) / 2) for r in rows)
        found.append({(r["department"], r["month"]): r for r in rows})
    same = [{k: tuple(r)[3:] for k, r in f.items()} for f in found]
    assert same[0] == same[1]
    assert any(found[0][k]["actual"] != found[1][k]["actual"] for k in found[0])
