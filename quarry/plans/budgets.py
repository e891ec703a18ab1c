"""IT project budget jobs: overrun report, department summaries and spend panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import profiling, timeseries as ts
from quarry.sources import read_table


def projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects once each: exact repeated rows count once."""
    return read_table(spark, root, "project_budgets").distinct()


def clean_department(col: str = "department") -> F.Column:
    """Department compared without edge spaces or case."""
    return F.lower(F.trim(F.col(col)))


def budget_overrun(df: DataFrame, planned: str = "budget_planned",
                   actual: str = "budget_actual") -> DataFrame:
    """``ratio = actual / planned``, ``overrun_pct = 100 (ratio - 1)``, ``delta = actual - planned``."""
    ratio = F.try_divide(F.col(actual), F.when(F.col(planned) != 0, F.col(planned)))
    return df.withColumns({"ratio": ratio, "overrun_pct": F.lit(100.0) * (ratio - 1),
                           "delta": F.col(actual) - F.col(planned)})


def budget_overrun_report(spark: SparkSession, root: str) -> DataFrame:
    """Actual spend against plan per project."""
    return budget_overrun(projects(spark, root)).select(
        "project_id", "department", "category", "budget_planned", "budget_actual",
        "ratio", "overrun_pct", "delta")


def budget_group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Means per department rounded half to even to cents, and project counts."""
    df = budget_overrun(projects(spark, root)).withColumn("department", clean_department())
    return df.groupBy("department").agg(
        F.bround(F.avg("budget_planned"), 2).alias("mean_planned"),
        F.bround(F.avg("budget_actual"), 2).alias("mean_actual"),
        F.bround(F.avg("overrun_pct"), 2).alias("mean_overrun_pct"),
        F.bround(F.avg("success_rate"), 2).alias("mean_success_rate"),
        F.count(F.lit(1)).alias("n_projects"))


def top_overruns(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` projects with the largest overrun percentage, rank 1 the worst."""
    rep = budget_overrun_report(spark, root).where(F.col("overrun_pct").isNotNull())
    top = rep.orderBy(F.col("overrun_pct").desc(), F.col("project_id").asc()).limit(k)
    w = Window.orderBy(F.col("overrun_pct").desc(), F.col("project_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "project_id",
                      "department", "overrun_pct", "delta")


def monthly_spend_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per department labelled by month end, empty months filled."""
    df = projects(spark, root).withColumn("department", clean_department())
    panel = ts.resample_monthly(df, "department", "start_date", ["budget_actual", "budget_planned"],
                                ["budget_actual"], count_name="n_projects")
    return panel.select("department", "month", F.col("budget_actual_sum").alias("actual_sum"),
                        F.col("budget_planned_sum").alias("planned_sum"),
                        F.col("budget_actual_mean").alias("actual_mean"), "n_projects")


def spend_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and lagged spend features per department month."""
    feats = ts.lag_features(monthly_spend_panel(spark, root), "department", "month", "actual_sum")
    return feats.select("department", "month", "month_of_year", "year", "lag_1", "lag_3",
                        "lag_12", "prior_mean_3")


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line spend forecast for the next twelve months per department."""
    return ts.trend_forecast(monthly_spend_panel(spark, root), "department", "month", "actual_sum", 12)


NUMERIC_COLUMNS = ("budget_planned", "budget_actual", "success_rate")


def budget_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the numeric budget columns."""
    return profiling.describe_numeric(read_table(spark, root, "project_budgets"), NUMERIC_COLUMNS)


PLANNING_TABLES = ("project_budgets", "portfolio_projects", "maturity_survey", "wage_series")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, types, nulls and repeated rows of the planning tables."""
    out = None
    for name in PLANNING_TABLES:
        prof = profiling.profile_table(read_table(spark, root, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out
