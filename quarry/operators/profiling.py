"""Profiling, validation and exact order statistics.

``exact_quantiles`` gives the interpolated quantile (position ``p (n - 1)``
between order statistics) without holding any group's values in one task:
it numbers the sorted values with the range-split positions and keeps, per
group, only the two values around each wanted position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.common import merge_rows
from quarry.operators.ordering import ordered_prefix


def exact_quantiles(df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``by`` with the interpolated quantiles of ``col``.

    Nulls are ignored; ``n`` holds the number of values.  Groups with no value
    have no row.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    vals = df.where(F.col(col).isNotNull()).select(*by, col, *tiebreak)
    pos = ordered_prefix(vals, by, [F.col(col).asc(), *[F.col(t).asc() for t in tiebreak]],
                         position="_qpos", group_size="_qn")
    aggs = [F.max("_qn").alias("n")]
    for p, name in zip(probs, names):
        h = F.lit(float(p)) * (F.col("_qn") - 1)
        lo = F.floor(h) + 1
        aggs.append(F.max(F.when(F.col("_qpos") == lo, F.col(col))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("_qpos") == lo + 1, F.col(col))).alias(f"_{name}_hi"))
        aggs.append(F.max(F.when(F.col("_qpos") == lo, h - F.floor(h))).alias(f"_{name}_f"))
    agg = pos.groupBy(*by).agg(*aggs)
    out = []
    for name in names:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append(F.when(hi_v.isNull() | (frac == 0), lo_v)
                   .otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return agg.select(*by, F.col("n").cast("long"), *out)


def column_cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, n_distinct, n_null)`` for each column, exact.

    Each column is grouped on its own, so no task holds whole rows.
    """
    counts = []
    for c in cols:
        values = df.groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        counts.append(values.agg(F.count("_v").alias("n_distinct"),
                                 F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).alias("n_null"))
                      .select(F.lit(c).alias("column_name"), "n_distinct", "n_null"))
    return reduce(DataFrame.unionByName, counts)


def count_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: rows equal in ``cols`` to an earlier row; nulls compare equal."""
    cols = list(cols or df.columns)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n_duplicates"))


def profile_table(df: DataFrame, name: str, dup_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows, type and nulls of each column, plus a table row with total nulls and repeats."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f.name).isNull()).alias(f"z{i}") for i, f in enumerate(fields)])
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("_rows").cast("long").alias("n_rows"),
                 F.col(f"z{i}").cast("long").alias("n_null"),
                 F.lit(None).cast("long").alias("n_duplicates"))
        for i, f in enumerate(fields)])))
    total_null = sum((F.col(f"z{i}") for i in range(len(fields))), F.lit(0))
    groups = df.groupBy(*(dup_cols or df.columns)).agg(F.count(F.lit(1)).alias("_c"))
    dups = groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n_duplicates"))
    summary = merge_rows([agg.select(F.col("_rows").cast("long").alias("n_rows"),
                                     total_null.cast("long").alias("n_null")), dups])
    summary = summary.select(F.lit(name).alias("table_name"),
                             F.lit(None).cast("string").alias("column_name"),
                             F.lit(None).cast("string").alias("data_type"),
                             "n_rows", "n_null", "n_duplicates")
    return rows.unionByName(summary)


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
        for c in cols])))
    moments = long.groupBy("column_name").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    qs = exact_quantiles(long, ["column_name"], "x", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    out = moments.join(qs.drop("n"), "column_name", "left")
    return out.select("column_name", F.col("count").cast("long"), "mean", "std", "min",
                      "p25", "p50", "p75", "max")


def check_ranges(df: DataFrame, cols: Sequence[str], low: int, high: int) -> DataFrame:
    """Min, max, nulls, out-of-range and distinct values of each column."""
    agg = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}"),
        F.count_if(F.col(c).isNull()).alias(f"z{i}"),
        F.count_if((F.col(c) < low) | (F.col(c) > high)).alias(f"o{i}"),
        F.countDistinct(c).alias(f"d{i}"))])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"mn{i}").alias("min"),
                 F.col(f"mx{i}").alias("max"), F.col(f"z{i}").cast("long").alias("n_null"),
                 F.col(f"o{i}").cast("long").alias("n_out_of_range"),
                 F.col(f"d{i}").cast("long").alias("n_distinct")) for i, c in enumerate(cols)])))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency and share of each non-null value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    # the total is one row; a constant key joins it without moving the counts to one task
    total = counts.agg(F.sum("n").alias("_total")).withColumn("_k", F.lit(1))
    shared = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return shared.select(col, "n", (F.col("n") / F.col("_total")).alias("share"))
