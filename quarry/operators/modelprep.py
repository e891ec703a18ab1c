"""Model preparation: fitted imputers, scalers and encoders, seeded splits and folds.

Fitting collects only summaries (a median, mean and deviation per numeric
column, a level list per categorical column) to the driver; applying them
is a projection.  Splits order rows by a seeded hash of their id inside each
class with range-split positions, so they are exact, repeatable and
independent of partitioning, and never put a large class in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from quarry.operators.ordering import ordered_prefix
from quarry.operators.profiling import exact_quantiles


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns in schema order, without ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Text columns in schema order, without ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]


def seeded_hash(cols: Sequence[str], seed: int) -> Column:
    """A 64-bit hash of the id columns and the seed, the same on any partitioning."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _split_counts(sizes: dict, fraction: float) -> dict:
    """Per-class test counts: floors plus the largest remainders, so that both
    each class and the total are within 1 of ``fraction`` of their size."""
    exact = {k: v * fraction for k, v in sizes.items()}
    counts = {k: math.floor(x) for k, x in exact.items()}
    target = round(sum(sizes.values()) * fraction)
    extra = target - sum(counts.values())
    order = sorted(exact, key=lambda k: (-(exact[k] - counts[k]), str(k)))
    for k in order[:max(extra, 0)]:
        counts[k] += 1
    return counts


def stratified_split(df: DataFrame, label: str, id_cols: Sequence[str], fraction: float,
                     seed: int) -> DataFrame:
    """Add ``split`` = 'test' for a seeded ``fraction`` of each class, else 'train'."""
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = _split_counts(sizes, fraction)
    pos = ordered_prefix(df.withColumn("_h", seeded_hash(id_cols, seed)), [label],
                         [F.col("_h").asc(), *[F.col(c).asc() for c in id_cols]],
                         position="_p", group_size=None)
    cut = F.create_map(*[x for k, v in counts.items() for x in (F.lit(k), F.lit(v))]) \
        if counts else F.create_map()
    return pos.withColumn("split", F.when(F.col("_p") <= F.coalesce(
        F.try_element_at(cut, F.col(label)), F.lit(0)), "test").otherwise("train")).drop("_h", "_p")


def stratified_folds(df: DataFrame, label: str, id_cols: Sequence[str], k: int, seed: int) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    pos = ordered_prefix(df.withColumn("_h", seeded_hash(id_cols, seed)), [label],
                         [F.col("_h").asc(), *[F.col(c).asc() for c in id_cols]],
                         position="_p", group_size=None)
    return pos.withColumn("fold", ((F.col("_p") - 1) % k).cast("int")).drop("_h", "_p")


@dataclass
class Preprocessor:
    """Numeric fill, z-score and one-hot encoding fitted on training rows."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={v}" for v in self.levels[c]]
        return names

    def fit(self, train: DataFrame) -> "Preprocessor":
        if self.numeric:
            long = train.select(F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                for c in self.numeric])))
            med = exact_quantiles(long, ["column_name"], "x", [0.5], ["median"]).collect()
            self.medians = {r["column_name"]: r["median"] for r in med}
            filled = train.select(*[self._filled(c) for c in self.numeric])
            row = filled.agg(*[e for c in self.numeric for e in (
                F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
            self.means = {c: row[f"m_{c}"] for c in self.numeric}
            self.stds = {c: row[f"s_{c}"] for c in self.numeric}
        for c in self.categorical:
            counts = train.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
            rows = counts.collect()
            best = sorted(rows, key=lambda r: (-r["n"], r[c]))
            self.modes[c] = best[0][c] if best else None
            levels = {r[c] for r in rows}
            self.levels[c] = sorted(levels)
        return self

    def _filled(self, c: str) -> Column:
        med = self.medians.get(c)
        fill = F.lit(0.0) if med is None else F.lit(float(med))
        return F.coalesce(F.col(c).cast("double"), fill).alias(c)

    def feature_columns(self) -> list[Column]:
        cols = []
        for c in self.numeric:
            x = self._filled(c)
            mean = self.means.get(c) or 0.0
            std = self.stds.get(c)
            z = (x - F.lit(mean)) / F.lit(std) if std and std > 0 else x - F.lit(mean)
            cols.append(z.alias(c))
        for c in self.categorical:
            v = F.coalesce(F.col(c), F.lit(self.modes[c])) if self.modes.get(c) is not None else F.col(c)
            for level in self.levels[c]:
                cols.append(F.when(v == level, 1.0).otherwise(0.0).alias(f"{c}={level}"))
        return cols

    def transform_wide(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """One column per feature, plus ``keep``."""
        return df.select(*keep, *self.feature_columns())

    def transform_array(self, df: DataFrame, keep: Sequence[str], out: str = "features") -> DataFrame:
        """Features as an array in feature-name order, plus ``keep``."""
        cols = dict(zip(self.feature_names, self.feature_columns()))
        ordered = [cols[name] for name in sorted(cols)]
        return df.select(*keep, F.array(*ordered).alias(out))

    def sorted_feature_names(self) -> list[str]:
        return sorted(self.feature_names)

    def transform_long(self, df: DataFrame, key: str) -> DataFrame:
        """``(key, feature, value)`` rows."""
        names = self.feature_names
        cols = self.feature_columns()
        return df.select(key, F.inline(F.array(*[
            F.struct(F.lit(n).alias("feature"), c.alias("value")) for n, c in zip(names, cols)])))


def prepared_features(train: DataFrame, rows: DataFrame, key: str, numeric: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """``key, model, feature, value``: features for linear and for tree models, fitted on ``train``.

    Missing numbers become the column's median.  ``linear`` has an indicator for each
    numeric column with a missing value in ``train`` and scales both; a missing text becomes
    the commonest one.  ``trees`` keeps numbers as they are and marks a missing text.  A
    text has a feature of its own, ``column=text``, if ``train`` has it.
    """
    def long(df: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
        return df.select(key, F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(kind).alias("x")) for c in columns])))

    def features(df: DataFrame, *found: tuple) -> DataFrame:
        made = [F.when(on, F.struct(F.lit(model).alias("model"), name.alias("feature"), value.cast("double").alias("value")))
                for model, on, name, value in found]
        return df.select(key, F.explode(F.filter(F.array(*made), lambda x: x.isNotNull())).alias("f")).select(key, "f.*")

    column, x, yes = F.col("column"), F.col("x"), F.lit(True)
    learned = long(train, numeric, "double")
    filled = F.coalesce(x, F.col("median"), F.lit(0.0))
    # one row for each column from here on
    medians = exact_quantiles(learned, ["column"], "x", [0.5], ["median"]).drop("n")
    scales = learned.join(F.broadcast(medians), "column", "left").groupBy("column").agg(
        F.first("median").alias("median"), F.avg(filled).alias("mean"), F.stddev_pop(filled).alias("deviation"),
        F.avg(x.isNull().cast("double")).alias("missing"))
    spread = F.sqrt(F.col("missing") * (1 - F.col("missing")))
    scaled = long(rows, numeric, "double").join(F.broadcast(scales), "column")
    numbers = features(
        scaled, ("trees", yes, column, filled),
        ("linear", yes, column, (filled - F.col("mean")) / F.when(F.col("deviation") > 0, F.col("deviation")).otherwise(1.0)),
        ("linear", F.col("missing") > 0, F.concat(column, F.lit("_missing")),
         (x.isNull().cast("double") - F.col("missing")) / F.when(spread > 0, spread).otherwise(1.0)))

    levels = long(train, texts, "string").where(x.isNotNull()).groupBy("column", "x").agg(F.count(F.lit(1)).alias("n"))
    modes = levels.groupBy("column").agg(F.min(F.struct(-F.col("n"), "x"))["x"].alias("mode"))
    known = levels.select("column", x.alias("text"), F.lit(True).alias("known"))
    named = long(rows, texts, "string").join(F.broadcast(modes), "column", "left").withColumn("text", F.coalesce("x", "mode"))
    named = named.join(known, ["column", "text"], "left")
    value = F.concat(column, F.lit("="), F.col("text"))
    return numbers.unionByName(features(
        named, ("linear", F.col("known"), value, F.lit(1)), ("trees", F.col("known") & x.isNotNull(), value, F.lit(1)),
        ("trees", x.isNull(), F.concat(column, F.lit("_missing")), F.lit(1))))


ROWS_PER_PARTITION = 100_000


def sized_for_fitting(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` cut from its lineage with one partition per ``rows_per_partition`` rows.

    Iterative learners launch a job per iteration; on a small table most of
    that time is per-task overhead, so the partition count follows the data.
    """
    n = df.count()
    return df.repartition(max(1, math.ceil(n / rows_per_partition))).checkpoint(eager=True)


def perfectly_correlated(df: DataFrame, cols: Sequence[str], tol: float = 1e-9) -> list[tuple]:
    """``(column, earliest correlated earlier column, r)`` for columns with ``|r| >= 1 - tol``.

    One aggregate computes every pairwise Pearson r over pairwise-complete rows.
    """
    cols = list(cols)
    pairs = [(a, b) for i, b in enumerate(cols) for a in cols[:i]]
    if not pairs:
        return []
    row = df.agg(*[F.try_divide(F.regr_sxy(F.col(b).cast("double"), F.col(a).cast("double")),
                                F.sqrt(F.regr_sxx(F.col(b).cast("double"), F.col(a).cast("double")) *
                                       F.regr_syy(F.col(b).cast("double"), F.col(a).cast("double"))))
                   .alias(f"r{i}") for i, (a, b) in enumerate(pairs)]).first()
    found = []
    for j, b in enumerate(cols):
        for i, (a, bb) in enumerate(pairs):
            if bb != b:
                continue
            r = row[f"r{i}"]
            if r is not None and not math.isnan(r) and abs(r) >= 1 - tol:
                found.append((b, a, float(r)))
                break
    return found
