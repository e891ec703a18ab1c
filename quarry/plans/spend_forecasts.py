"""Department spend forecasts: trend, recursive boosted trees, their blend, and a
regression with ARIMA errors.

All departments share one boosted regression model trained on every
department's months.  Forecasting is recursive: each step predicts one month
for every department at once, then shifts that prediction into the lag
features of the next step.  A step is a projection plus a model transform
over a table with one row per department, so the twelve steps never shuffle
and their cost grows with the number of departments, not with history.

The per-department ARIMA fits run with NumPy inside ``applyInPandas``; a
monthly series holds one value per calendar month, so a group stays small
whatever the size of the project table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import arima, timeseries as ts
from quarry.operators.modelprep import sized_for_fitting
from quarry.plans import wages
from quarry.plans.budgets import monthly_spend_panel
from quarry.plans.reports import Reports

HORIZON = 12
SEASON = 12
# Boosted regression trees of the recursive forecaster.
BOOST_ROUNDS = 200
BOOST_RATE = 0.05
BOOST_DEPTH = 4
SEED = 42
FEATURES = ["month_of_year", "year", "lag_1", "lag_3", "lag_12", "prior_mean_3", "planned_sum"]
MIN_ORDER_MONTHS = 36
ARIMAX_ORDER = (2, 1)
ARIMAX_MIN_MONTHS = 24


def _as_series(panel: DataFrame, value: str = "actual_sum") -> DataFrame:
    return panel.select(F.col("department").alias("series_id"), "month", F.col(value).alias("value"))


def _boosted_forecast(panel: DataFrame) -> DataFrame:
    """Recursive twelve-month forecast of ``actual_sum`` per department.

    A lag that reaches back before a department's first month takes that month's
    value, so short series are learned from and forecast like the others.
    """
    first = panel.groupBy("department").agg(F.min_by("actual_sum", "month").alias("_first"))
    feats = ts.lag_features(panel, "department", "month", "actual_sum", lags=(1, 2, 3, 12)).join(first, "department")
    lags = {c: F.coalesce(c, "_first") for c in ("lag_1", "lag_2", "lag_3", "lag_12")}
    feats = feats.withColumn("_opening", F.col("lag_1").isNull()).withColumns(lags).withColumn(
        "prior_mean_3", (F.col("lag_1") + F.col("lag_2") + F.col("lag_3")) / 3.0)
    # an opening month has no past: its lags would be its own value
    train = feats.where("NOT _opening").dropna(subset=FEATURES + ["actual_sum"])
    if train.isEmpty():
        train = feats.dropna(subset=FEATURES + ["actual_sum"])
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="fv")
    model = GBTRegressor(featuresCol="fv", labelCol="actual_sum", maxIter=BOOST_ROUNDS,
                         stepSize=BOOST_RATE, maxDepth=BOOST_DEPTH, seed=SEED).fit(
                             sized_for_fitting(assembler.transform(train).select("fv", "actual_sum")))

    # state per department: its last twelve values (oldest first) and the plans of its last twelve months
    months = F.array_sort(F.collect_list(F.struct("month", "actual_sum", "planned_sum")))
    hist = panel.groupBy("department").agg(F.max("month").alias("last"), months.alias("_m")).select(
        "department", "last",
        F.concat(F.array_repeat(F.col("_m")[0]["actual_sum"], F.greatest(F.lit(0), SEASON - F.size("_m"))),
                 F.transform("_m", lambda m: m["actual_sum"])).alias("values"),
        F.transform("_m", lambda m: m["planned_sum"]).alias("plans"))
    hist = hist.withColumn("values", F.slice("values", -SEASON, SEASON)).checkpoint(eager=True)
    out = None
    for step in range(1, HORIZON + 1):
        month = F.last_day(F.add_months(F.trunc("last", "month"), step))
        v = F.col("values")
        step_feats = hist.select(
            "department", "last", "values", "plans", month.alias("month"),
            F.month(month).cast("int").alias("month_of_year"), F.year(month).cast("int").alias("year"),
            v[SEASON - 1].alias("lag_1"), v[SEASON - 3].alias("lag_3"), v[0].alias("lag_12"),
            ((v[SEASON - 1] + v[SEASON - 2] + v[SEASON - 3]) / 3.0).alias("prior_mean_3"),
            # the plan of the same month a year earlier, or else of the last month
            F.coalesce(F.get("plans", F.size("plans") - SEASON + step - 1), F.element_at("plans", -1)).alias("planned_sum"))
        pred = model.transform(assembler.transform(step_feats))
        hist = pred.select("department", "last", F.concat(F.slice("values", 2, SEASON - 1),
                                                          F.array("prediction")).alias("values"),
                           "plans", F.struct("month", F.col("prediction").alias("boosted")).alias("_out"),
                           ).checkpoint(eager=True)
        got = hist.select("department", "_out.month", "_out.boosted")
        hist = hist.drop("_out")
        out = got if out is None else out.unionByName(got)
    return out


def budget_spend_forecast(spark: SparkSession, root: str, reports: Reports | None = None) -> DataFrame:
    """Trend, boosted and blended twelve-month spend forecasts per department.

    Side tables: the stationarity test, the seasonal decomposition and the
    automatically chosen seasonal order of each department's series.
    """
    reports = reports or Reports(spark, "budget_spend_forecast")
    panel = reports.write("panel", monthly_spend_panel(spark, root))
    series = _as_series(panel)
    reports.write("adf", wages.adf_table(series))
    reports.write("decomposition", wages.decompose(wages.complete_series(series)))
    reports.write("seasonal_order", wages.auto_order_table(series, boxcox=False,
                                                            min_values=MIN_ORDER_MONTHS))
    trend = ts.trend_forecast(panel, "department", "month", "actual_sum", HORIZON).withColumnRenamed(
        "forecast", "trend")
    boosted = _boosted_forecast(panel)
    both = trend.join(boosted, ["department", "month"])
    return both.select("department", "month", "trend", "boosted",
                       (0.5 * F.col("trend") + 0.5 * F.col("boosted")).alias("blend"))


ARIMAX_SCHEMA = ("department string, month date, forecast double, status string, "
                 "beta_planned double, beta_projects double, ar1 double, ar2 double, ma1 double")
ARIMAX_COLS = [c.split()[0] for c in ARIMAX_SCHEMA.split(", ")]


def _arimax_one(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month")
    dept = pdf["department"].iloc[0]
    last = pd.Timestamp(pdf["month"].iloc[-1])
    months = [(last + pd.offsets.MonthEnd(h)).date() for h in range(1, HORIZON + 1)]
    y = pdf["actual_sum"].to_numpy(float)
    x = pdf[["planned_sum", "n_projects"]].to_numpy(float)

    def rows(forecast, status, b=(None, None), phi=(None, None), theta=(None,)):
        return pd.DataFrame([[dept, m, f, status, b[0], b[1], phi[0], phi[1], theta[0]]
                             for m, f in zip(months, forecast)], columns=ARIMAX_COLS)

    if len(y) < ARIMAX_MIN_MONTHS or not np.isfinite(y).all() or not np.isfinite(x).all():
        return rows([None] * HORIZON, "too_short")
    # the regressors of the last observed twelve months, shifted forward one year
    x_future = x[-SEASON:][np.arange(HORIZON) % SEASON]
    try:
        fc, b, fit = arima.regression_arima_forecast(y, x, x_future, *ARIMAX_ORDER)
    except (ValueError, np.linalg.LinAlgError):
        return rows([None] * HORIZON, "fit_failed")
    return rows([float(v) for v in fc], "ok", tuple(float(v) for v in b),
                tuple(float(v) for v in fit["phi"]), tuple(float(v) for v in fit["theta"]))


def arimax_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month spend forecast per department from a regression on planned
    spend and project count with ARIMA(2,1,1) errors."""
    return _arimax(monthly_spend_panel(spark, root))


def _arimax(panel: DataFrame) -> DataFrame:
    series = panel.select("department", "month", "actual_sum", "planned_sum", F.col("n_projects").cast("double"))
    return series.groupBy("department").applyInPandas(_arimax_one, ARIMAX_SCHEMA)


def spend_forecast_backtest(spark: SparkSession, root: str, reports: Reports | None = None) -> DataFrame:
    """Forecasts of each department's last twelve known months from the months before.

    Side tables: the mean absolute error per department and forecaster, and the
    departments with too few months to hold twelve out.
    """
    reports = reports or Reports(spark, "spend_forecast_backtest")
    panel = monthly_spend_panel(spark, root).checkpoint()
    spans = panel.groupBy("department").agg(F.count(F.lit(1)).alias("n_months"), F.max("month").alias("_last"))
    reports.write("too_short", spans.where(F.col("n_months") <= HORIZON).select("department", "n_months"))
    tested = panel.join(spans.where(F.col("n_months") > HORIZON), "department").withColumn(
        "_held_out", F.col("month") > F.last_day(F.add_months(F.trunc("_last", "month"), -HORIZON))).checkpoint()
    earlier = tested.where("NOT _held_out").select(panel.columns).checkpoint()

    keys = ["department", "month"]
    found = tested.where("_held_out").select(*keys, F.col("actual_sum").alias("actual"))
    if not earlier.isEmpty():
        trend = ts.trend_forecast(earlier, "department", "month", "actual_sum", HORIZON).withColumnRenamed("forecast", "trend")
        found = found.join(trend, keys, "left").join(_arimax(earlier).select(*keys, F.col("forecast").alias("arimax")), keys, "left").join(
            _boosted_forecast(earlier), keys, "left")
    else:
        found = found.withColumns({c: F.lit(None).cast("double") for c in ("trend", "arimax", "boosted")})
    found = found.select(*keys, "actual", "trend", "arimax", "boosted", (0.5 * F.col("arimax") + 0.5 * F.col("boosted")).alias("blend"))
    found = reports.write("forecasts", found)
    errors = found.unpivot(["department", "actual"], ["trend", "arimax", "boosted", "blend"], "forecaster", "forecast")
    reports.write("errors", errors.groupBy("department", "forecaster").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_absolute_error")))
    return found
