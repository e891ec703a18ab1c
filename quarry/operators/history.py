"""Leak-free event-history features for anchored entities (leads).

An *anchor* is one row per lead with a cutoff timestamp.  Its *history* is the
set of its events strictly before the cutoff, each event once.  Every feature
here is an aggregate of the history, so one join feeds all of them and an
event at or after the cutoff can never reach a feature.

All per-lead aggregates are algebraic (counts, sums, min/max, distinct counts)
and get partial aggregation before the shuffle, so a lead holding a large
share of the events does not land on one task with all its raw rows.  The
only order-dependent features are gaps, which are taken within each day and
between days, and last events, a top-k with a map-side limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

#: Events of one lead that a task gets together; a lead with more is dealt to several tasks.
SLICE_EVENTS = 200_000
#: One event in so many is counted to find such leads.
COUNTED = 64

# Look-back windows in days: the long windows of the base feature set and the
# short ones added by the extended set, merged in ascending order.
LONG_WINDOWS = (1.0, 3.0, 7.0, 14.0, 30.0, 90.0)
SHORT_WINDOWS = (0.25, 0.5, 2.0, 5.0, 10.0, 21.0, 60.0)
ALL_WINDOWS = tuple(sorted(LONG_WINDOWS + SHORT_WINDOWS))

# Business rules validated on past leads: context codes and actions.
PROMOTE_CONTEXT = "c03"
RULE_CONTEXTS = ("c05", "c07")
PROMOTE_ACTIONS = ("item_view", "search", "favorite")
DEMOTE_SLOTS = (24.0, 25.0)
CHAT_ACTION = "chat_open"
CALL_ACTION = "call_click"


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds, for ``timestamp_ntz`` columns."""
    s = start if isinstance(start, Column) else F.col(start)
    e = end if isinstance(end, Column) else F.col(end)
    return F.timestamp_diff("MICROSECOND", s, e)


def lead_anchors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack train and test leads: id, user, cutoff, day, own price, train flag."""
    cols = ["lead_id", "user_id", "assignment_ts", "assignment_date", "item_price_log"]
    return (train.select(*cols, F.lit(True).alias("is_train"))
            .unionByName(test.select(*cols, F.lit(False).alias("is_train")))
            .withColumnRenamed("item_price_log", "lead_item_price_log"))


def unique_events(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id; re-sent copies are equal, so any copy will do."""
    return events.dropDuplicates([key])


def point_in_time_join(anchors: DataFrame, events: DataFrame, key: str | Sequence[str] = "lead_id",
                       cutoff: str = "assignment_ts", ts: str = "event_ts") -> DataFrame:
    """Events strictly before their anchor's cutoff, with age and calendar day.

    ``age_days`` is the exact difference in microseconds over a day, always
    positive; an event at the cutoff instant is future and is dropped.  The
    join is an equi-join on ``key`` with a residual time condition, so skew on
    the key is split by adaptive execution.
    """
    a = anchors.alias("a")
    e = events.alias("e")
    same = [F.col(f"e.{k}") == F.col(f"a.{k}") for k in ([key] if isinstance(key, str) else key)]
    joined = e.join(a, [*same, F.col(f"e.{ts}") < F.col(f"a.{cutoff}")], "inner")
    event_cols = [F.col(f"e.{c}") for c in events.columns]
    anchor_cols = [F.col(f"a.{c}") for c in anchors.columns if c not in events.columns]
    return joined.select(*event_cols, *anchor_cols).withColumns({
        "age_days": micros_between(F.col(ts), F.col(cutoff)) / F.lit(MICROS_PER_DAY),
        "event_day": F.to_date(F.col(ts)),
    })


def lead_history(anchors: DataFrame, events: DataFrame) -> DataFrame:
    """The history shared by every lead feature: each event once, strictly before its lead's cutoff.

    Copies of an event are equal, so they meet where their lead does.  A lead with a large
    share of the events is joined in slices.
    """
    counted = events.where(F.pmod(F.xxhash64("event_id"), F.lit(COUNTED)) == 0).groupBy("lead_id").agg(F.count(F.lit(1)).alias("n"))
    slices = F.ceil(F.col("n") * COUNTED / SLICE_EVENTS).cast("int")
    # at most one row for every SLICE_EVENTS events
    large = F.broadcast(counted.select("lead_id", slices.alias("_slices")).where("_slices > 1"))
    number = F.coalesce("_slices", F.lit(1))
    dealt = events.join(large, "lead_id", "left").withColumn("_slice", F.pmod(F.xxhash64("event_id"), number).cast("int"))
    once = dealt.select(*events.columns, "_slice").repartition("lead_id", "_slice").dropDuplicates(["lead_id", "_slice", "event_id"])
    leads = anchors.join(large, "lead_id", "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), number - 1)))
    return point_in_time_join(leads.drop("_slices"), once, ["lead_id", "_slice"]).drop("_slice")


def _attach(anchors: DataFrame, block: DataFrame, fill_zero: Sequence[str] = ()) -> DataFrame:
    """Left-join a per-lead block so that leads without history survive."""
    out = anchors.select("lead_id").join(block, "lead_id", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in fill_zero}) \
        if fill_zero else out


def event_summary(history: DataFrame, anchors: DataFrame) -> DataFrame:
    """Counts, distinct values, age, span, price and slot moments per lead."""
    agg = history.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("ev_count"),
        F.countDistinct("event_type").alias("ev_type_nunique"),
        F.countDistinct("event_day").alias("ev_active_days"),
        F.countDistinct("src_slot").alias("ev_src_nunique"),
        F.countDistinct("ctx_seq").alias("ev_ctx_nunique"),
        F.min("age_days").alias("ev_age_min_days"),
        F.avg("age_days").alias("ev_age_mean_days"),
        F.max("age_days").alias("ev_age_max_days"),
        F.avg("item_price_log").alias("ev_price_mean"),
        F.stddev_samp("item_price_log").alias("ev_price_std"),
        F.min("item_price_log").alias("ev_price_min"),
        F.max("item_price_log").alias("ev_price_max"),
        F.avg("src_slot").alias("ev_src_mean"),
        F.stddev_samp("src_slot").alias("ev_src_std"),
        F.min("src_slot").alias("ev_src_min"),
        F.max("src_slot").alias("ev_src_max"),
    ).withColumn("ev_span_days", F.col("ev_age_max_days") - F.col("ev_age_min_days"))
    out = _attach(anchors, agg, ["ev_count", "ev_type_nunique", "ev_active_days",
                                 "ev_src_nunique", "ev_ctx_nunique"])
    return out.select("lead_id", "ev_count", "ev_type_nunique", "ev_active_days",
                      "ev_src_nunique", "ev_ctx_nunique", "ev_age_min_days",
                      "ev_age_mean_days", "ev_age_max_days", "ev_span_days",
                      "ev_price_mean", "ev_price_std", "ev_price_min", "ev_price_max",
                      "ev_src_mean", "ev_src_std", "ev_src_min", "ev_src_max")


def _window_name(w: float) -> str:
    return "w_" + str(w).replace(".", "_")


def window_counts_wide(history: DataFrame, windows: Sequence[float] = ALL_WINDOWS) -> DataFrame:
    """One row per lead with history: events with ``age_days <= w`` per window."""
    return history.groupBy("lead_id").agg(
        *[F.count_if(F.col("age_days") <= F.lit(w)).alias(_window_name(w)) for w in windows])


def window_counts(history: DataFrame, anchors: DataFrame,
                  windows: Sequence[float] = ALL_WINDOWS) -> DataFrame:
    """``(lead_id, window_days, n_events)`` for every lead and window, zeros kept."""
    wide = _attach(anchors, window_counts_wide(history, windows))
    return wide.select("lead_id", F.inline(F.array(*[
        F.struct(F.lit(float(w)).alias("window_days"),
                 F.coalesce(F.col(_window_name(w)), F.lit(0)).cast("long").alias("n_events"))
        for w in windows])))


def slot_text(col: str | Column = "src_slot") -> Column:
    """A whole-number slot as text, ``24.0`` -> ``'24'``."""
    c = col if isinstance(col, Column) else F.col(col)
    return c.cast("bigint").cast("string")


def category_value(dimension: str) -> Column:
    """The text value of one category dimension of an event."""
    if dimension == "src_slot":
        return slot_text("src_slot")
    if dimension == "ctx_type":
        return F.concat(F.col("ctx_seq"), F.lit("__"), F.col("event_type"))
    if dimension == "type_ctx":
        return F.concat(F.col("event_type"), F.lit("__"), F.col("ctx_seq"))
    return F.col(dimension)


def history_categories(history: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """History in long form: one row per event and non-null ``(dimension, value)``."""
    keep = [c for c in ("lead_id", "is_train", "age_days") if c in history.columns]
    long = history.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), category_value(d).alias("value"))
        for d in dimensions])))
    return long.where(F.col("value").isNotNull())


def in_vocabulary(rows: DataFrame, parts: int = 16) -> DataFrame:
    """Keep the rows whose ``(dimension, value)`` some training lead has too.

    ``rows`` holds one row per lead and value.  Only the few values without a training
    lead are looked up, in ``parts`` parts of the leads, as most leads have the common values.
    """
    seen = rows.groupBy("dimension", "value").agg(F.bool_or("is_train").alias("_seen"))
    unseen = seen.where(~F.col("_seen")).select("dimension", "value", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("lead_id"), F.lit(parts)).cast("int"))
    return dealt.join(unseen, ["dimension", "value", "_part"], "left_anti").drop("_part")


def window_category_counts(history: DataFrame,
                           dimension_windows: dict[str, Sequence[float]]) -> DataFrame:
    """``(lead_id, dimension, value, window_days, n_events)`` with ``n_events > 0``."""
    windows = sorted({w for ws in dimension_windows.values() for w in ws})
    long = history_categories(history, list(dimension_windows))
    wide = in_vocabulary(long.groupBy("lead_id", "is_train", "dimension", "value").agg(
        *[F.count_if(F.col("age_days") <= F.lit(w)).alias(_window_name(w)) for w in windows]))
    rows = wide.select("lead_id", "dimension", "value", F.inline(F.array(*[
        F.struct(F.lit(float(w)).alias("window_days"),
                 F.col(_window_name(w)).cast("long").alias("n_events")) for w in windows])))
    allowed = F.lit(False)
    for d, ws in dimension_windows.items():
        allowed = allowed | ((F.col("dimension") == d) &
                             F.col("window_days").isin([float(w) for w in ws]))
    return rows.where(allowed & (F.col("n_events") > 0))


def category_stats(history: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Per lead, dimension and vocabulary value: count, newest age, mean age."""
    long = history_categories(history, dimensions)
    return in_vocabulary(long.groupBy("lead_id", "is_train", "dimension", "value").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("age_days").alias("min_age_days"),
        F.avg("age_days").alias("mean_age_days"))).select(
            "lead_id", "dimension", "value", "n_events", "min_age_days", "mean_age_days")


def last_events(history: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest history events per lead, position 1 the newest.

    ``row_number() <= n`` is planned as a window group limit, which keeps only
    ``n`` rows per lead in each map task before the shuffle.
    """
    w = Window.partitionBy("lead_id").orderBy(F.col("event_ts").desc(), F.col("event_id").desc())
    ranked = history.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select("lead_id", F.col("position").cast("int").alias("position"),
                         "event_type", "ctx_seq", "src_slot",
                         F.concat(F.col("event_type"), F.lit("__"), F.col("ctx_seq")).alias("token"))


def daily_gaps(history: DataFrame) -> DataFrame:
    """Mean, sample std, min and max of hours between consecutive events, and the busiest day's events, per lead.

    Gaps are summed up within each day first, so no task orders all events of a busy lead.
    """
    previous = F.lag("event_ts").over(Window.partitionBy("lead_id", "event_day").orderBy("event_ts"))
    gaps = history.select("lead_id", "event_day", "event_ts").withColumn("_gap", micros_between(previous, F.col("event_ts")))
    hour = F.lit(MICROS_PER_HOUR)
    days = gaps.groupBy("lead_id", "event_day").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.sum("_gap").alias("sum"),
        F.sum(F.col("_gap") / hour).alias("hours"),
        F.var_pop("_gap").alias("variance"), F.min("_gap").alias("least"), F.max("_gap").alias("most"))
    lead = Window.partitionBy("lead_id")
    between = F.lag("last").over(lead.orderBy("event_day"))
    days = days.withColumn("night", micros_between(between, F.col("first")))
    mean = F.try_divide(F.sum(F.coalesce("sum", F.lit(0)) + F.coalesce("night", F.lit(0))).over(lead), F.sum("n").over(lead) - 1)
    days = days.withColumn("mean", mean)
    within = F.col("n") - 1
    squares = F.coalesce(within * (F.col("variance") + F.pow(F.col("sum") / F.when(within > 0, within) - F.col("mean"), 2)), F.lit(0.0))
    squares += F.coalesce(F.pow(F.col("night") - F.col("mean"), 2), F.lit(0.0))
    number = F.sum("n") - 1
    return days.groupBy("lead_id").agg(
        F.try_divide(F.sum(F.coalesce("hours", F.lit(0.0)) + F.coalesce(F.col("night") / hour, F.lit(0.0))), number).alias("gap_mean"),
        (F.sqrt(F.sum(squares) / F.when(number > 1, number - 1)) / hour).alias("gap_std"),
        (F.min(F.least("least", "night")) / hour).alias("gap_min"), (F.max(F.greatest("most", "night")) / hour).alias("gap_max"),
        F.max("n").alias("peak_day_events"))


def category_entropy(history: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """``-sum p ln p`` per lead for each dimension, as ``ln N - sum c ln c / N``.

    ``dimensions`` maps an output column name to a dimension name.  A lead with
    no non-null value of a dimension gets null.
    """
    long = history_categories(history, list(dimensions.values()))
    counts = long.groupBy("lead_id", "dimension", "value").agg(F.count(F.lit(1)).alias("c"))
    ent = counts.groupBy("lead_id", "dimension").agg(
        (F.log(F.sum("c")) - F.sum(F.col("c") * F.log("c")) / F.sum("c")).alias("h"))
    return ent.groupBy("lead_id").agg(*[
        F.max(F.when(F.col("dimension") == d, F.col("h"))).alias(name)
        for name, d in dimensions.items()])


def price_drift(history: DataFrame) -> DataFrame:
    """Last minus first non-null event price, and last minus the lead's own price."""
    priced = history.where(F.col("item_price_log").isNotNull())
    order = F.struct("event_ts", "event_id")
    agg = priced.groupBy("lead_id").agg(
        F.max_by("item_price_log", order).alias("_last"),
        F.min_by("item_price_log", order).alias("_first"),
        F.first("lead_item_price_log").alias("_own"))
    return agg.select("lead_id", (F.col("_last") - F.col("_first")).alias("price_drift"),
                      (F.col("_last") - F.col("_own")).alias("anchor_drift"))


def transitions(last: DataFrame) -> DataFrame:
    """``previous__last`` of type and of context from the two newest events."""
    return last.where(F.col("position") <= 2).groupBy("lead_id").agg(
        F.concat(F.max(F.when(F.col("position") == 2, F.col("event_type"))), F.lit("__"),
                 F.max(F.when(F.col("position") == 1, F.col("event_type")))).alias("type_transition"),
        F.concat(F.max(F.when(F.col("position") == 2, F.col("ctx_seq"))), F.lit("__"),
                 F.max(F.when(F.col("position") == 1, F.col("ctx_seq")))).alias("ctx_transition"))


def sequence_stats(history: DataFrame, anchors: DataFrame) -> DataFrame:
    """Gaps, busiest day, transitions, entropies and price drift per lead."""
    out = anchors.select("lead_id")
    blocks = [daily_gaps(history), transitions(last_events(history, 2)),
              category_entropy(history, {"type_entropy": "event_type", "ctx_entropy": "ctx_seq",
                                         "src_entropy": "src_slot"}),
              price_drift(history)]
    for b in blocks:
        out = out.join(b, "lead_id", "left")
    return out.select("lead_id", "gap_mean", "gap_std", "gap_min", "gap_max", "peak_day_events",
                      "type_transition", "ctx_transition", "type_entropy", "ctx_entropy",
                      "src_entropy", "price_drift", "anchor_drift")


def rule_flags(history: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per lead, whether its history triggers each business rule."""
    ctx, typ, slot = F.col("ctx_seq"), F.col("event_type"), F.col("src_slot")
    rule_ctx = ctx.isin(list(RULE_CONTEXTS))
    flags = history.groupBy("lead_id").agg(
        F.bool_or(F.coalesce((ctx == PROMOTE_CONTEXT) |
                             (rule_ctx & typ.isin(list(PROMOTE_ACTIONS))), F.lit(False))).alias("promoted"),
        F.bool_or(F.coalesce(slot.isin(list(DEMOTE_SLOTS)), F.lit(False))).alias("demoted"),
        F.bool_or(F.coalesce(rule_ctx & (typ == CHAT_ACTION), F.lit(False))).alias("pen_chat"),
        F.bool_or(F.coalesce(rule_ctx & (typ == CALL_ACTION), F.lit(False))).alias("pen_call"))
    out = _attach(anchors, flags)
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(False))
                            for c in ("promoted", "demoted", "pen_chat", "pen_call")})
