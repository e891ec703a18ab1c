"""Panel time-series operators: many monthly series at once.

A *panel* is a long table ``(series, period, value, ...)``.  The unit of
parallelism is the series: a window ``partitionBy(series).orderBy(period)``
holds one series, whose length is bounded by its calendar (months between its
first and last observation), not by the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_end(col: str) -> F.Column:
    """The last day of the month of a date column."""
    return F.last_day(F.col(col))


def regular_months(df: DataFrame, series: str, month: str) -> DataFrame:
    """Every month end from each series' first to last month, one row each.

    The calendar is built from month starts (``add_months`` on a month end
    would drift from 31st to 28th) and labelled by month end.
    """
    span = df.groupBy(series).agg(F.min(month).alias("_first"), F.max(month).alias("_last"))
    months = span.select(series, F.explode(F.sequence(
        F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH")))
        .alias("_m"))
    return months.select(series, F.last_day("_m").alias(month))


def resample_monthly(df: DataFrame, series: str, date: str, sums: Sequence[str],
                     means: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Monthly sums, means and row counts per series, empty months filled.

    An empty month has sums 0, means null and count 0.
    """
    monthly = df.withColumn("_month", F.last_day(F.col(date))).groupBy(series, "_month").agg(
        *[F.sum(c).alias(f"{c}_sum") for c in sums],
        *[F.avg(c).alias(f"{c}_mean") for c in means],
        F.count(F.lit(1)).alias(count_name))
    monthly = monthly.withColumnRenamed("_month", "month")
    cal = regular_months(monthly, series, "month")
    out = cal.join(monthly, [series, "month"], "left")
    fills = {f"{c}_sum": F.coalesce(F.col(f"{c}_sum"), F.lit(0.0)) for c in sums}
    fills[count_name] = F.coalesce(F.col(count_name), F.lit(0)).cast("long")
    return out.withColumns(fills)


def lag_features(panel: DataFrame, series: str, period: str, target: str,
                 lags: Sequence[int] = (1, 3, 12), prior_mean: int = 3) -> DataFrame:
    """Calendar features, lagged targets and the mean of the previous ``prior_mean`` values.

    The panel must be regular (one row per month).  The prior mean uses lags
    1..``prior_mean`` only, so the current value never enters its own features.
    """
    w = Window.partitionBy(series).orderBy(period)
    needed = sorted(set(lags) | set(range(1, prior_mean + 1)))
    out = panel.withColumns({f"_lag_{k}": F.lag(target, k).over(w) for k in needed})
    total = sum((F.col(f"_lag_{k}") for k in range(1, prior_mean + 1)), F.lit(0.0))
    out = out.withColumns({
        "month_of_year": F.month(period).cast("int"),
        "year": F.year(period).cast("int"),
        **{f"lag_{k}": F.col(f"_lag_{k}") for k in lags},
        f"prior_mean_{prior_mean}": total / F.lit(float(prior_mean)),
    })
    return out.drop(*[f"_lag_{k}" for k in needed])


def with_positions(panel: DataFrame, series: str, period: str, name: str = "t") -> DataFrame:
    """0-based position of each row in its series' period order."""
    w = Window.partitionBy(series).orderBy(period)
    return panel.withColumn(name, (F.row_number().over(w) - 1).cast("long"))


def trend_forecast(panel: DataFrame, series: str, period: str, target: str,
                   horizon: int = 12) -> DataFrame:
    """Least-squares line on positions 0..n-1 per series, extended ``horizon`` months."""
    pos = with_positions(panel, series, period)
    fit = pos.groupBy(series).agg(
        F.count(F.lit(1)).alias("_n"), F.max(period).alias("_last"),
        F.regr_slope(target, "t").alias("_b"), F.regr_intercept(target, "t").alias("_a"),
        F.avg(target).alias("_mean"))
    fit = fit.withColumns({"_b": F.coalesce("_b", F.lit(0.0)),
                           "_a": F.coalesce("_a", F.col("_mean"))})
    steps = fit.select(series, "_n", "_last", "_a", "_b",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    return steps.select(
        series,
        F.last_day(F.add_months(F.trunc("_last", "month"), F.col("_h"))).alias(period),
        (F.col("_a") + F.col("_b") * (F.col("_n") - 1 + F.col("_h"))).alias("forecast"))


def future_calendar(panel: DataFrame, series: str, period: str, horizon: int) -> DataFrame:
    """The ``horizon`` month ends after each series' last month, with step number."""
    last = panel.groupBy(series).agg(F.max(period).alias("_last"))
    steps = last.select(series, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(series, F.last_day(F.add_months(F.trunc("_last", "month"), F.col("step")))
                        .alias(period), F.col("step").cast("int"))
