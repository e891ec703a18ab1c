"""IT portfolio jobs: project scores and greedy selection under a budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.selection import select_under_budget
from quarry.plans.reports import Reports
from quarry.sources import read_table

BUDGET = 5_000_000.0


def min_max_scale(df: DataFrame, cols) -> DataFrame:
    """``(x - min) / (max - min)`` over the whole table; null when max = min.

    The minima and maxima are one summary row, brought to the driver.
    """
    cols = list(cols)
    row = df.agg(*[e for c in cols for e in (F.min(c).alias(f"mn_{c}"),
                                             F.max(c).alias(f"mx_{c}"))]).first()
    out = {}
    for c in cols:
        lo, hi = row[f"mn_{c}"], row[f"mx_{c}"]
        span = None if lo is None or hi is None or hi == lo else float(hi - lo)
        out[f"{c}_norm"] = ((F.col(c) - F.lit(lo)) / F.lit(span)) if span else \
            F.lit(None).cast("double")
    return df.withColumns(out)


def scored_projects(spark: SparkSession, root: str) -> DataFrame:
    """ROI, normalised risk and alignment and the risk-adjusted score per project."""
    df = read_table(spark, root, "portfolio_projects")
    df = df.withColumn("roi", F.lit(100.0) * (F.col("expected_revenue") - F.col("investment")) /
                       F.when(F.col("investment") != 0, F.col("investment")))
    df = min_max_scale(df, ["risk_score", "alignment_score"]).withColumnsRenamed(
        {"risk_score_norm": "risk_norm", "alignment_score_norm": "alignment_norm"})
    score = F.when(F.col("risk_norm") == 0, F.lit(0.0)).otherwise(
        F.col("roi") * F.col("alignment_norm") / F.col("risk_norm"))
    return df.withColumn("score", score)


def portfolio_scores(spark: SparkSession, root: str) -> DataFrame:
    """Return on investment, normalised risk and alignment, and priority score."""
    return scored_projects(spark, root).select("project_name", "program", "roi", "risk_norm",
                                               "alignment_norm", "score")


def walk_order() -> list:
    """Descending score, ties by project name."""
    return [F.col("score").desc(), F.col("project_name").asc()]


def portfolio_selection(spark: SparkSession, root: str, reports: Reports | None = None) -> DataFrame:
    """Highest scores that fit the budget, skipping any that would overrun."""
    reports = reports or Reports(spark, "portfolio_selection")
    df = scored_projects(spark, root).where(F.col("score").isNotNull())
    picked = select_under_budget(df, walk_order(), "investment", BUDGET)
    out = picked.select("pick_order", "project_name", "program", "score", "investment",
                        "cumulative_spend")
    reports.write("totals", out.agg(F.coalesce(F.sum("investment"), F.lit(0.0)).alias("total_spend"),
                                    F.count(F.lit(1)).alias("n_picked")))
    return out


def portfolio_selection_by_program(spark: SparkSession, root: str) -> DataFrame:
    """The same walk within each program, each with its own budget."""
    df = scored_projects(spark, root).where(F.col("score").isNotNull())
    picked = select_under_budget(df, walk_order(), "investment", BUDGET, by=["program"])
    return picked.select("program", "pick_order", "project_name", "score", "investment",
                         "cumulative_spend")


def portfolio_budget_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spend, count and total score of the per-program selection."""
    programs = read_table(spark, root, "portfolio_projects").select("program").distinct()
    picked = portfolio_selection_by_program(spark, root).groupBy("program").agg(
        F.count(F.lit(1)).alias("n_selected"), F.sum("investment").alias("total_investment"),
        F.sum("score").alias("total_score"))
    out = programs.join(picked, "program", "left")
    return out.select("program", F.coalesce("n_selected", F.lit(0)).cast("long").alias("n_selected"),
                      F.coalesce("total_investment", F.lit(0.0)).alias("total_investment"),
                      F.coalesce("total_score", F.lit(0.0)).alias("total_score"),
                      (F.lit(BUDGET) - F.coalesce("total_investment", F.lit(0.0))).alias("remaining"))
