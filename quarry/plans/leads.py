"""Lead ranking jobs: leak-free history features, ranks, rules and metrics.

Every job takes a folder holding ``lead_train``, ``lead_test`` and
``lead_events`` and returns a DataFrame.  The history (events once each,
strictly before the lead's cutoff) is built by one join and shared by every
feature, so no future event can reach a feature.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import counters, history as hist, metrics, ranking
from quarry.operators.common import merge_rows, scalar
from quarry.operators.modelprep import prepared_features
from quarry.operators.ordering import rank_within_group
from quarry.sources import read_table


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "lead_train"), read_table(spark, root, "lead_test"),
            read_table(spark, root, "lead_events"))


def _history(spark: SparkSession, root: str):
    train, test, events = _tables(spark, root)
    anchors = hist.lead_anchors(train, test)
    return hist.lead_history(anchors, events), anchors


def point_in_time_history(spark: SparkSession, root: str) -> DataFrame:
    """Each lead joined to its past events only, with age in days and event day."""
    h, _ = _history(spark, root)
    return h.select("lead_id", "event_id", "assignment_ts", "event_ts", "age_days", "event_day",
                    "event_type", "ctx_seq", "src_slot", "item_price_log")


def event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-lead counts, distinct values, ages and moments of the history."""
    h, anchors = _history(spark, root)
    return hist.event_summary(h, anchors)


def window_counts(spark: SparkSession, root: str) -> DataFrame:
    """History events per lead in each of the 13 look-back windows."""
    h, anchors = _history(spark, root)
    return hist.window_counts(h, anchors)


def window_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Window counts by action (all windows) and by context (long windows)."""
    h, _ = _history(spark, root)
    return hist.window_category_counts(
        h, {"event_type": hist.ALL_WINDOWS, "ctx_seq": hist.LONG_WINDOWS})


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time history counts by context, slot and context-action pair."""
    h, _ = _history(spark, root)
    return hist.category_stats(h, ["ctx_seq", "src_slot", "ctx_type"]).select(
        "lead_id", "dimension", "value", "n_events")


def category_age(spark: SparkSession, root: str) -> DataFrame:
    """Newest and mean age of history events per category value."""
    h, _ = _history(spark, root)
    return hist.category_stats(h, ["event_type", "ctx_seq", "src_slot", "ctx_type"]).select(
        "lead_id", "dimension", "value", "min_age_days", "mean_age_days")


def last_events(spark: SparkSession, root: str) -> DataFrame:
    """Type, context, slot and token of each lead's three newest events."""
    h, _ = _history(spark, root)
    return hist.last_events(h, 3)


def sequence_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, busiest day, transitions, entropies and price drift per lead."""
    h, anchors = _history(spark, root)
    return hist.sequence_stats(h, anchors)


def _leads(spark: SparkSession, root: str) -> DataFrame:
    train, test, _ = _tables(spark, root)
    return train.drop("target").unionByName(test)


def assignment_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Minute and cyclic hour of each lead's assignment time."""
    leads = _leads(spark, root)
    hour = F.hour("assignment_ts")
    angle = F.lit(2.0 * 3.141592653589793) * hour / F.lit(24.0)
    return leads.select("lead_id", F.minute("assignment_ts").cast("int").alias("minute"),
                        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"))


def counter_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Increments and ratios of every counter family per lead."""
    return counters.counter_window_features(_leads(spark, root))


def funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    """Conversion rates between counter stages per lead and window."""
    return counters.funnel_rates(_leads(spark, root))


def denoise_counters(spark: SparkSession, root: str) -> DataFrame:
    """Rounded noisy page-view counters, their noise and rounded increments."""
    return counters.denoise_counters(_leads(spark, root))


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Events joined to leads, used before the cutoff, future and orphan; fails on a leak."""
    train, test, events = _tables(spark, root)
    anchors = hist.lead_anchors(train, test).select("lead_id", "assignment_ts")
    ev = hist.unique_events(events).select("event_id", "lead_id", "event_ts")
    joined = ev.join(anchors, "lead_id", "left")
    used = F.col("event_ts") < F.col("assignment_ts")
    audit = joined.agg(
        F.count_if(F.col("assignment_ts").isNotNull()).alias("n_joined"),
        F.count_if(used).alias("n_used"),
        F.count_if(F.col("assignment_ts").isNotNull() & ~used).alias("n_future"),
        F.count_if(F.col("assignment_ts").isNull()).alias("n_orphan"))
    # The history used by every feature is built by lead_history; count
    # any of its rows that is not before its cutoff.
    h = hist.lead_history(hist.lead_anchors(train, test), events)
    leaked = h.agg(F.count_if(~(F.col("event_ts") < F.col("assignment_ts"))).alias("n_leaked"))
    out = merge_rows([audit, leaked])
    return out.select(
        "n_joined", "n_used", "n_future", "n_orphan",
        F.when(F.col("n_leaked") == 0, F.col("n_leaked"))
        .otherwise(F.raise_error(F.lit("future events reached the history"))).cast("long")
        .alias("n_leaked"))


def check_lead_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lead ids must be unique across train and test; fails when one repeats."""
    train, test, _ = _tables(spark, root)
    ids = train.select("lead_id").unionAll(test.select("lead_id"))
    per_id = ids.groupBy("lead_id").agg(F.count(F.lit(1)).alias("c"))
    keys = per_id.agg(F.count(F.lit(1)).alias("n_distinct"),
                      F.count_if(F.col("c") > 1).alias("n_repeated"))
    out = merge_rows([train.agg(F.count(F.lit(1)).alias("n_train")),
                      test.agg(F.count(F.lit(1)).alias("n_test")), keys])
    return out.select("n_train", "n_test", "n_distinct",
                      F.when(F.col("n_repeated") == 0, F.col("n_repeated"))
                      .otherwise(F.raise_error(F.lit("lead_id repeats across train and test")))
                      .cast("long").alias("n_repeated"))


def with_time_split(train: DataFrame, days: int = 5) -> DataFrame:
    """Tag training leads ``valid`` on the last ``days`` days, ``train`` before."""
    last = scalar(train, F.max("assignment_date"))
    return train.withColumn("split", F.when(
        F.col("assignment_date") >= F.date_sub(F.lit(last), days - 1), "valid")
        .otherwise("train"))


def lead_split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, date range and positive rate of the train, valid and test splits."""
    train, test, _ = _tables(spark, root)
    tagged = with_time_split(train).select("split", "assignment_date", "target").unionByName(
        test.select(F.lit("test").alias("split"), "assignment_date",
                    F.lit(None).cast("int").alias("target")))
    return tagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_leads"), F.min("assignment_date").alias("first_date"),
        F.max("assignment_date").alias("last_date"),
        F.avg(F.col("target").cast("double")).alias("positive_rate"))


def balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Row weight ``n / (k * n_class)``; the class table is bounded by the class count."""
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    everything = Window.partitionBy()
    weights = per_class.select(label, (F.sum("_n_c").over(everything) / (
        F.count(F.lit(1)).over(everything) * F.col("_n_c"))).alias(out))
    return df.join(F.broadcast(weights), label, "left")


def lead_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced training weight of each lead for the binary label."""
    train, _, _ = _tables(spark, root)
    return balanced_weights(train.select("lead_id", "target"), "target").select("lead_id", "weight")


def rank_within_day(spark: SparkSession, root: str) -> DataFrame:
    """Position of item_views_7d within the lead's day, scaled to (0, 1]."""
    train, _, _ = _tables(spark, root)
    ranked = rank_within_group(train.select("lead_id", "assignment_date", "item_views_7d"),
                               "item_views_7d", ["assignment_date"], ["lead_id"])
    return ranked.select("lead_id", "assignment_date", "rank_score")


def rank_blend(spark: SparkSession, root: str) -> DataFrame:
    """Weighted sum of the daily ranks of three counters."""
    train, _, _ = _tables(spark, root)
    cols = ["item_views_7d", "call_clicks_30d", "user_contacts_14d"]
    blended = ranking.rank_blend(
        train.select("lead_id", "assignment_date", *cols),
        {"item_views_7d": 0.5, "call_clicks_30d": 0.3, "user_contacts_14d": 0.2},
        ["assignment_date"], ["lead_id"])
    return blended.select("lead_id", "blend")


def rule_rerank(spark: SparkSession, root: str) -> DataFrame:
    """Promote, demote and penalise test leads by their history, then rank again."""
    _, test, events = _tables(spark, root)
    anchors = hist.lead_anchors(test.limit(0), test)
    h = hist.lead_history(anchors, events)
    flags = hist.rule_flags(h, anchors)
    base = rank_within_group(test.select("lead_id", "assignment_date", "item_views_7d"),
                             "item_views_7d", ["assignment_date"], ["lead_id"], out="s")
    scored = base.join(flags, "lead_id", "left")
    out = ranking.rule_rerank(scored, "s", ["assignment_date"], ["lead_id"])
    return out.select("lead_id", "assignment_date", "promoted", "demoted", "adjusted", "final_score")


def daily_average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of item_views_7d per day and its mean over days."""
    train, _, _ = _tables(spark, root)
    return metrics.daily_average_precision(
        train.select("assignment_date", "item_views_7d", "target"),
        "target", "item_views_7d", "assignment_date")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False and true positive rates of item_views_7d at each threshold."""
    train, _, _ = _tables(spark, root)
    return metrics.roc_curve(train.select("item_views_7d", "target"), "target", "item_views_7d")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of item_views_7d against the label."""
    train, _, _ = _tables(spark, root)
    return metrics.roc_auc(train.select("item_views_7d", "target"), "target", "item_views_7d")


def event_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-null values and nulls of each event column."""
    _, _, events = _tables(spark, root)
    from quarry.operators.profiling import column_cardinality
    return column_cardinality(events, events.columns)


def approx_leads_per_action(spark: SparkSession, root: str) -> DataFrame:
    """Events and approximate distinct leads and users per event type (HyperLogLog++)."""
    train, test, events = _tables(spark, root)
    users = train.select("lead_id", "user_id").unionByName(test.select("lead_id", "user_id"))
    ev = hist.unique_events(events).select("event_id", "lead_id", "event_type") \
        .where(F.col("event_type").isNotNull())
    joined = ev.join(users, "lead_id", "left")
    return joined.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("lead_id", 0.01).alias("approx_leads"),
        F.approx_count_distinct("user_id", 0.01).alias("approx_users"))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of history age per event type (rank error below 1/1000)."""
    h, _ = _history(spark, root)
    q = F.percentile_approx("age_days", [0.25, 0.5, 0.75], 10000)
    agg = h.where(F.col("event_type").isNotNull()).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("event_type", "n", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def lead_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """The leads' own columns as features for linear and for tree models, fitted on training leads."""
    train, test, _ = _tables(spark, root)
    numeric = ["item_price_log", *(c for c in train.columns if re.fullmatch(r".+_\d+d", c))]
    return prepared_features(train, train.drop("target").unionByName(test), "lead_id", numeric,
                             ["item_category", "seller_type", "platform"])


def lead_rule_validation(spark: SparkSession, root: str) -> DataFrame:
    """Success rates of earlier and of later leads by what their history holds."""
    train, _, events = _tables(spark, root)
    late = F.col("assignment_date") >= F.date_sub(F.lit(scalar(train, F.max("assignment_date"))), 4)
    leads = train.select("lead_id", "target", late.alias("late"))
    h = hist.lead_history(train.select("lead_id", "assignment_ts"), events)
    seen = hist.history_categories(h, ["ctx_seq", "src_slot", "ctx_type"]).select("lead_id", "dimension", "value").distinct()
    every = leads.withColumns({"dimension": F.lit("all"), "value": F.lit("all")})
    return seen.join(leads, "lead_id").unionByName(every).groupBy("dimension", "value").agg(
        F.count_if(~F.col("late")).alias("early_leads"), F.avg(F.when(~F.col("late"), F.col("target"))).alias("early_rate"),
        F.count_if("late").alias("late_leads"), F.avg(F.when(F.col("late"), F.col("target"))).alias("late_rate"))
