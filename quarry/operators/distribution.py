"""Distribution statistics behind histograms, box plots, smoothed curves and densities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import ordered_prefix
from quarry.operators.profiling import exact_quantiles


def histogram(df: DataFrame, col: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Counts in ``bins`` equal-width bins shared by all groups, empty bins included.

    Bins are closed below and open above except the last, which is closed.
    The range is one summary row brought to the driver.
    """
    by = list(by)
    vals = df.where(F.col(col).isNotNull())
    row = vals.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return vals.select(*by, F.lit(1).alias("bin"), F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("long").alias("n")).limit(0)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = vals.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    groups = vals.select(*by).distinct() if by else vals.sparkSession.range(1).select()
    grid = groups.select(*by, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(*by, "bin",
                      (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                      (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def box_stats(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers at the last values inside them, and outlier counts."""
    by = list(by)
    q = exact_quantiles(df, by, col, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = df.where(F.col(col).isNotNull()).join(q, by, "inner")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    wh = joined.groupBy(*by).agg(
        F.min(F.when(F.col(col) >= lo_fence, F.col(col))).alias("whisker_low"),
        F.max(F.when(F.col(col) <= hi_fence, F.col(col))).alias("whisker_high"))
    counted = joined.join(wh, by, "inner").groupBy(*by).agg(F.count_if(
        (F.col(col) < F.col("whisker_low")) | (F.col(col) > F.col("whisker_high"))).alias("n_outliers"))
    return q.join(wh, by).join(counted, by).select(*by, "n", "q1", "median", "q3", "whisker_low",
                                                   "whisker_high", F.col("n_outliers").cast("long"))


def rolling_mean_centered(df: DataFrame, col: str, by: Sequence[str], order, half: int = 2,
                          position: str = "position") -> DataFrame:
    """Mean over positions ``i - half .. i + half`` that exist, in sorted order.

    Uses running sums on range-split positions and two equi-joins on
    ``(group, position)``, so a large group is never sorted in one task.
    """
    by = list(by)
    pos = ordered_prefix(df.withColumn("_v", F.col(col).cast("double")), by, order, sums=["_v"],
                         position=position, group_size="_n")
    pos = pos.checkpoint(eager=True)
    cum = pos.select(*[F.col(c).alias(f"_k_{c}") for c in by], F.col(position).alias("_kp"),
                     F.col("cum__v").alias("_kc"))
    hi_pos = F.least(F.col(position) + half, F.col("_n"))
    lo_pos = F.col(position) - half - 1
    with_hi = pos.withColumns({"_hi": hi_pos, "_lo": lo_pos})
    j1 = with_hi.join(cum, [with_hi[c] == cum[f"_k_{c}"] for c in by] +
                      [with_hi["_hi"] == cum["_kp"]], "left").select(
        with_hi["*"], F.col("_kc").alias("_sum_hi"))
    cum2 = cum.select(*[F.col(f"_k_{c}").alias(f"_m_{c}") for c in by], F.col("_kp").alias("_mp"),
                      F.col("_kc").alias("_mc"))
    j2 = j1.join(cum2, [j1[c] == cum2[f"_m_{c}"] for c in by] + [j1["_lo"] == cum2["_mp"]],
                 "left").select(j1["*"], F.coalesce(F.col("_mc"), F.lit(0.0)).alias("_sum_lo"))
    width = F.col("_hi") - F.greatest(F.col("_lo"), F.lit(0))
    out = j2.withColumn("smoothed", (F.col("_sum_hi") - F.col("_sum_lo")) / width)
    return out.drop("_v", "cum__v", "_n", "_hi", "_lo", "_sum_hi", "_sum_lo")


def kde(df: DataFrame, col: str, by: Sequence[str], points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per group on ``points`` grid points.

    Bandwidth ``h = s * n^(-1/5)`` with the sample deviation ``s``; the grid
    spans ``min - cut h`` to ``max + cut h``.  Groups with fewer than two
    values or ``s = 0`` have no rows.  Each value meets the grid of its own
    group only (an equi-join on the group), and the sum is aggregated at once.
    """
    by = list(by)
    vals = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_x"))
    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"),
                                  F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2)))
    lo = F.col("_mn") - cut * F.col("_h")
    hi = F.col("_mx") + cut * F.col("_h")
    grid = stats.select(*by, "_n", "_h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
                        lo.alias("_lo"), hi.alias("_hi"))
    grid = grid.withColumn("x", F.col("_lo") + (F.col("point") - 1) * (F.col("_hi") - F.col("_lo"))
                           / F.lit(points - 1))
    z = (F.col("x") - F.col("_x")) / F.col("_h")
    dens = grid.join(vals, by).groupBy(*by, "point", "x", "_n", "_h").agg(
        F.sum(F.exp(-z * z / 2)).alias("_k"))
    return dens.select(*by, F.col("point").cast("int"), "x",
                       (F.col("_k") / F.col("_n") / (F.col("_h") * F.lit(math.sqrt(2 * math.pi))))
                       .alias("density"))
