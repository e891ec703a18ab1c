"""Positions and running sums within groups, safe for huge groups.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task.
When one key holds a large share of the table (a busy lead, a day, one of
three sources) that task does the whole job alone.  The helpers here split the
work instead:

1. range-partition on ``(group, order)``, so a large group is cut into
   consecutive slices that live in different partitions;
2. number rows and sum values inside each ``(partition, group)`` slice;
3. add, per slice, the totals of the slices of the same group that come
   before it (a small table with one row per slice).

The sliced rows are checkpointed once to the shared checkpoint folder.  Spark
may draw range bounds again each time a range exchange is planned (it resamples
skewed input with a seed tied to the RDD), so without that cut the numbering
and the slice totals could see different slices.  Callers pass only the
columns they need, which keeps the checkpoint narrow.

Row ``k`` of a group's order then has position ``k`` exactly, whatever the
skew.  Neighbours of a row are found by an equi-join on
``(group, position +- j)``, which hashes evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

_PID = "_slice_pid"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_prefix(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                   sums: Sequence[str] = (), position: str = "position",
                   group_size: str | None = "group_size",
                   totals: bool = False, partitions: int | None = None) -> DataFrame:
    """Add the 1-based ``position`` of each row within ``by`` in ``order``.

    ``order`` must be a total order within each group (add a tie-break
    column).  For each column ``c`` in ``sums`` a running sum ``cum_<c>``
    (current row included) is added, and with ``totals`` the group total
    ``total_<c>``.  ``group_size`` names a column holding the group's row
    count (``None`` leaves it out).
    """
    by = list(by)
    order_cols = [_as_col(c) for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in by], *order_cols)
    ranged = ranged.withColumn(_PID, F.spark_partition_id())

    local = Window.partitionBy(_PID, *by).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumns(
        {"_lpos": F.row_number().over(Window.partitionBy(_PID, *by).orderBy(*order_cols)),
         **{f"_lcum_{c}": F.sum(c).over(local) for c in sums}})
    checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)

    slices = ranged.groupBy(_PID, *by).agg(
        F.count(F.lit(1)).alias("_slice_n"), *[F.sum(c).alias(f"_s_{c}") for c in sums])
    before = (Window.partitionBy(*by).orderBy(_PID)
              .rowsBetween(Window.unboundedPreceding, -1)) if by else \
        Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    slice_cols = {"_off_n": F.coalesce(F.sum("_slice_n").over(before), F.lit(0))}
    for c in sums:
        slice_cols[f"_off_{c}"] = F.sum(f"_s_{c}").over(before)
        if totals:
            slice_cols[f"total_{c}"] = F.sum(f"_s_{c}").over(whole)
    if group_size:
        slice_cols[group_size] = F.sum("_slice_n").over(whole)
    slices = slices.withColumns(slice_cols).drop("_slice_n", *[f"_s_{c}" for c in sums])

    out = ranged.join(slices, [_PID, *by], "inner")
    new_cols = {position: (F.col("_lpos") + F.col("_off_n")).cast("long")}
    for c in sums:
        # a null slice offset means no earlier slice held a value
        new_cols[f"cum_{c}"] = F.when(
            F.col(f"_off_{c}").isNull(), F.col(f"_lcum_{c}")).otherwise(
            F.coalesce(F.col(f"_lcum_{c}"), F.lit(0)) + F.col(f"_off_{c}"))
    out = out.withColumns(new_cols)
    return out.drop(_PID, "_lpos", "_off_n", *[f"_lcum_{c}" for c in sums],
                    *[f"_off_{c}" for c in sums])


def rank_within_group(df: DataFrame, score: str | Column, by: Sequence[str],
                      tiebreak: Sequence[str], out: str = "rank_score",
                      null_first: bool = True) -> DataFrame:
    """Ascending position of ``score`` within ``by`` divided by the group size.

    Ties are broken by ``tiebreak``, so a group of ``n`` rows gets exactly
    ``1/n, 2/n, ..., 1``.  A null score sorts below every number.
    """
    s = _as_col(score)
    key = s.asc_nulls_first() if null_first else s.asc_nulls_last()
    ranked = ordered_prefix(df.withColumn("_rank_score_in", s), by,
                            [key, *[F.col(t).asc() for t in tiebreak]],
                            position="_rank_pos", group_size="_rank_n")
    return ranked.withColumn(out, F.col("_rank_pos") / F.col("_rank_n")).drop(
        "_rank_pos", "_rank_n", "_rank_score_in")


def with_neighbour(df: DataFrame, by: Sequence[str], position: str, offset: int,
                   cols: Sequence[str], prefix: str) -> DataFrame:
    """Attach ``cols`` of the row at ``position + offset`` in the same group.

    Rows without such a neighbour get nulls.  The join is on
    ``(by, position)``, which spreads a large group over many tasks.
    """
    right = df.select(*[F.col(c).alias(f"_nb_{c}") for c in by],
                      (F.col(position) - F.lit(offset)).alias("_nb_pos"),
                      *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    cond = [F.col(c) == F.col(f"_nb_{c}") for c in by] + [F.col(position) == F.col("_nb_pos")]
    joined = df.join(right, cond, "left")
    return joined.drop("_nb_pos", *[f"_nb_{c}" for c in by])
