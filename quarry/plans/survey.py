"""Digital maturity survey jobs: composite scores, bands, priorities, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profiling
from quarry.plans.reports import Reports
from quarry.sources import read_table

RATINGS = ("data_quality", "automation_level", "analytics_capability", "it_infra_rating")
SCALE = (1, 5)
BAND_CUTS = (2.5, 3.8)
TARGET_MATURITY = 4.0

# Investment weight per department (lower-cased); any other department weighs 1.0.
DEPARTMENT_WEIGHTS = {
    "operations department": 1.5,
    "customer support": 1.3,
    "sales department": 1.2,
    "it department": 1.0,
    "finance department": 1.0,
    "hr department": 0.8,
    "marketing department": 0.9,
    "r&d department": 0.9,
}
DEFAULT_WEIGHT = 1.0


def responses(spark: SparkSession, root: str) -> DataFrame:
    """Survey answers with ratings outside the scale set to null and departments cleaned."""
    df = read_table(spark, root, "maturity_survey")
    lo, hi = SCALE
    return df.withColumns({
        **{c: F.when(F.col(c).between(lo, hi), F.col(c)) for c in RATINGS},
        "department": F.lower(F.trim(F.col("department")))})


def composite_score(cols=RATINGS) -> F.Column:
    """Mean of the ratings, null if any is null."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c)
    return total / F.lit(float(len(cols)))


def threshold_band(col: F.Column, cuts=BAND_CUTS) -> F.Column:
    """'low' up to the first cut, 'medium' up to the second, else 'high'; both cuts inclusive."""
    low, mid = cuts
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(col <= low, "low").when(col <= mid, "medium").otherwise("high"))


def maturity_composite(spark: SparkSession, root: str) -> DataFrame:
    """Composite maturity and its band per response."""
    raw = read_table(spark, root, "maturity_survey")
    lo, hi = SCALE
    df = raw.withColumns({c: F.when(F.col(c).between(lo, hi), F.col(c)) for c in RATINGS})
    comp = composite_score()
    return df.select("response_id", "department", comp.alias("composite"),
                     threshold_band(comp).alias("band"))


def survey_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, nulls, out-of-scale and distinct values of each raw rating."""
    return profiling.check_ranges(read_table(spark, root, "maturity_survey"), RATINGS, *SCALE)


def survey_rating_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each rating per department."""
    return responses(spark, root).groupBy("department").agg(
        *[F.avg(c).alias(c) for c in RATINGS], F.count(F.lit(1)).alias("n_responses"))


def pearson(a: str, b: str) -> F.Column:
    """Pearson r over rows where both are non-null; null when either is constant."""
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def corr_matrix(df: DataFrame, cols) -> DataFrame:
    """``(column_a, column_b, r, n)`` for every ordered pair, diagonal included."""
    cols = list(cols)
    pairs = [(a, b) for a in cols for b in cols]
    agg = df.agg(*[e for i, (a, b) in enumerate(pairs) for e in (
        pearson(a, b).alias(f"r{i}"), F.regr_count(a, b).alias(f"n{i}"))])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 F.col(f"r{i}").alias("r"), F.col(f"n{i}").cast("long").alias("n"))
        for i, (a, b) in enumerate(pairs)])))


def survey_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation between every pair of ratings."""
    return corr_matrix(responses(spark, root), RATINGS)


def weight_of(col: F.Column) -> F.Column:
    """Department weight from the fixed map, the default for any other department."""
    mapping = F.create_map(*[x for k, v in DEPARTMENT_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, col), F.lit(DEFAULT_WEIGHT))


def maturity_report(spark: SparkSession, root: str, reports: Reports | None = None) -> DataFrame:
    """Composite maturity, band, weight and investment priority per department."""
    reports = reports or Reports(spark, "maturity_report")
    reports.write("range_check", survey_range_check(spark, root))
    df = responses(spark, root).withColumn("composite", composite_score())
    per = df.groupBy("department").agg(F.count(F.lit(1)).alias("n_responses"),
                                       F.avg("composite").alias("avg_maturity"))
    w = weight_of(F.col("department"))
    return per.select("department", "n_responses", "avg_maturity",
                      threshold_band(F.col("avg_maturity")).alias("level"), w.alias("weight"),
                      ((F.lit(TARGET_MATURITY) - F.col("avg_maturity")) * w).alias("priority"))
