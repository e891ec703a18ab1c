"""Greedy selection under a budget that skips an item that does not fit and goes on.

A single running sum is not enough: after an item is skipped, cheaper items
further down may still fit.  The exact walk is computed in rounds, all groups
at once:

1. drop candidates costing more than their group's remaining budget;
2. number the rest in walk order and take the longest prefix whose running
   cost fits (every item in it fits when reached);
3. the first item past that prefix does not fit: it is skipped, and the walk
   resumes after it with the reduced budget.

For non-negative costs this equals the sequential walk.  Every round takes at
least one item per active group, so the number of rounds is at most the
number of items taken by the busiest group.  Each round's candidates and
state are checkpointed, so the lineage stays short however many rounds run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import ordered_prefix
from quarry.session import checkpoint_dir

_NO_CURSOR = 0
_DONE = 2 ** 62


def select_under_budget(df: DataFrame, order: Sequence[Column], cost: str, budget: float,
                        by: Sequence[str] = ()) -> DataFrame:
    """Rows taken by the walk, with ``pick_order`` and ``cumulative_spend`` per group.

    ``order`` is the walk order (a total order).  Rows with a null or negative
    cost are never taken.
    """
    checkpoint_dir(df.sparkSession)
    key = list(by) or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    walk = ordered_prefix(base.where(F.col(cost).isNotNull() & (F.col(cost) >= 0)), key, order,
                          position="_walk", group_size=None)
    walk = walk.withColumn("_c", F.col(cost).cast("double")).checkpoint(eager=True)
    state = walk.select(*key).distinct().withColumns(
        {"_left": F.lit(float(budget)), "_cursor": F.lit(_NO_CURSOR).cast("long")})
    state = state.checkpoint(eager=True)
    taken: DataFrame | None = None
    while True:
        cand = walk.join(state, key, "inner").where(
            (F.col("_walk") > F.col("_cursor")) & (F.col("_c") <= F.col("_left")))
        cand = cand.drop("_cursor").checkpoint(eager=True)
        if cand.isEmpty():
            break
        pref = ordered_prefix(cand, key, [F.col("_walk").asc()], sums=["_c"], position="_rpos",
                              group_size=None)
        fits = F.col("cum__c") <= F.col("_left")
        got = pref.where(fits).drop("_rpos", "cum__c", "_left").checkpoint(eager=True)
        taken = got if taken is None else taken.unionByName(got)
        state = pref.groupBy(*key).agg(
            (F.max("_left") - F.sum(F.when(fits, F.col("_c")).otherwise(0.0))).alias("_left"),
            F.coalesce(F.min(F.when(~fits, F.col("_walk"))), F.lit(_DONE)).cast("long")
            .alias("_cursor")).checkpoint(eager=True)
    if taken is None:
        out = walk.limit(0).withColumns({"pick_order": F.lit(0), "cumulative_spend": F.lit(0.0)})
    else:
        out = ordered_prefix(taken, key, [F.col("_walk").asc()], sums=["_c"],
                             position="pick_order", group_size=None)
        out = out.withColumnRenamed("cum__c", "cumulative_spend")
    out = out.withColumn("pick_order", F.col("pick_order").cast("int")).drop("_walk", "_c")
    return out if by else out.drop("_all")
