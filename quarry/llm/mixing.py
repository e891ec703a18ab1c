"""Mixing sources to target weights with pivotal dependent rounding.

A source's documents all get the same expected number of copies, target over
size.  The fractional part is rounded by the pivotal method: two documents at a
time pass words to each other at random until one of them is in or out, so the
words taken stay the same in sum and the chances stay the same for each
document.  Groups of documents are rounded first, and what each group leaves
over, one undecided document, is grouped again, up a tree of few levels.

Everything is a DataFrame plan; no group exceeds a few hundred rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

GROUP = 32
WORD = "[^\\x20\\x09-\\x0D]+"
_DOC = "struct<doc_id: long, size: long, share: double>"


def source_targets(sized: DataFrame, cycle: int = 3, most: float = 3.0) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``, ``documents``.

    Sources in code-point order (null last) weigh 1 to ``cycle`` in turn and share
    as many words as there are.  No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    # windows over one row for each source
    sources = sources.withColumn(
        "weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % cycle + 1)
    cap = most * F.col("source_size")
    fullest = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    # words for each unit of weight, if all sources that fill up earlier are at their cap
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    sources = sources.withColumns({"level": level, "place": F.row_number().over(fullest)})
    fits = F.when(F.col("level") * F.col("weight") <= cap, F.col("place"))
    level = F.min_by("level", fits).over(every)
    return sources.select("source", "source_size", "documents",
                          F.least(cap, F.coalesce(level * F.col("weight"), cap)).alias("target"))


def _by_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach a row for each source, the null source included."""
    sources = sources.withColumnRenamed("source", "_source")
    return docs.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _uniform(*cols: Column | str) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 52)) / float(1 << 52)


def _settle(state: Column, doc: Column, seed: int) -> Column:
    """One pivotal step between the undecided document and the next one.

    Mass is counted in words, so ``size * share`` is the same in sum before and after.
    A step can settle both documents at once; a settled one leaves as it is.
    """
    one = state["open"]
    a, b = one["size"] * one["share"], doc["size"] * doc["share"]
    room_a, room_b = one["size"] - a, doc["size"] - b
    up, down = F.least(room_a, b), F.least(a, room_b)
    gain = F.when(_uniform(one["doc_id"], doc["doc_id"], F.lit(seed)) * (up + down) < down, up).otherwise(-down)

    def with_words(x: Column, words: Column, is_full: Column, is_empty: Column) -> Column:
        share = F.when(is_full, 1.0).when(is_empty, 0.0).otherwise(words / x["size"])
        return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), share.alias("share")).cast(_DOC)

    new_a = with_words(one, a + gain, (gain > 0) & (up == room_a), (gain <= 0) & (down == a))
    new_b = with_words(doc, b - gain, (gain <= 0) & (down == room_b), (gain > 0) & (up == b))
    decided = (new_a["share"] == 0) | (new_a["share"] == 1)

    def leaves(x: Column, other: Column) -> Column:
        return F.struct(F.concat(state["done"], F.array(x)).alias("done"), other.alias("open"))

    return F.when(one.isNull(), F.struct(state["done"].alias("done"), doc.alias("open"))).when(
        one["share"].isin(0.0, 1.0), leaves(one, doc)).when(doc["share"].isin(0.0, 1.0), leaves(doc, one)).otherwise(
        F.struct(F.concat(state["done"], F.array(F.when(decided, new_a).otherwise(new_b))).alias("done"),
                 F.when(decided, new_b).otherwise(new_a).alias("open")))


def pivotal_rounding(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Round each ``share`` (0 to 1) of ``source``, ``doc_id``, ``size`` to 0 or 1.

    Within a source the words ``size * share`` keep their sum, so one document of
    each source keeps a fractional share.  The same rows give the same result,
    however they are partitioned.
    """
    checkpoint_dir(docs.sparkSession)
    decided, level = [], 0
    groups = docs.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    while True:
        doc = F.struct("doc_id", "size", "share").cast(_DOC)
        # hashing deals each source evenly, so that groups stay near GROUP documents
        dealt = _by_source(docs, groups).select(
            "source", doc.alias("doc"), "groups",
            F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + level)), "groups").alias("part"))
        start = F.struct(F.array().cast(f"array<{_DOC}>").alias("done"), F.lit(None).cast(_DOC).alias("open"))
        level_seed = seed + level
        rounded = dealt.groupBy("source", "part").agg(F.max("groups").alias("groups"), F.aggregate(
            F.array_sort(F.collect_list("doc")), start, lambda s, d: _settle(s, d, level_seed)).alias("state"))
        rounded = rounded.checkpoint()
        decided.append(rounded.select("source", F.explode("state.done").alias("doc")))
        left = rounded.select("source", "groups", "state.open.*")
        # a source with a single group ends with one document
        decided.append(left.where("groups = 1").select("source", F.struct("doc_id", "size", "share").cast(_DOC).alias("doc")))
        docs = left.where("groups > 1").drop("groups")
        groups = docs.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
        level += 1
        if docs.isEmpty():
            break
    return reduce(DataFrame.unionByName, decided).select("source", "doc.*")


def mix_sources(docs: DataFrame, cycle: int = 3, most: int = 3, seed: int = 1) -> DataFrame:
    """How many copies of each document a mix by source weight takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  A document's size is its
    number of words (null text: 0); null is a source of its own.  Returns
    ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` (whole ones),
    ``part`` and ``taken``, the words taken with repeats.  ``part`` is 0 but for one
    document of each source, whose first ``part`` words fill the target up.
    Repeated rows are documents of their own.
    """
    checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size")).checkpoint()
    targets = source_targets(sized, cycle, most).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + 1e-12)
    share = F.greatest(rate - whole, F.lit(0.0))
    targets = targets.withColumns({"whole": whole, "share": F.when(share > 1e-12, share).otherwise(0.0)})

    joined = _by_source(sized, targets)
    open_ = (F.col("size") > 0) & (F.col("share") > 0)
    rounded = pivotal_rounding(joined.where(open_).select("source", "doc_id", "size", "share"), seed)
    rounded = _by_source(rounded, targets.drop("share"))
    even = joined.where(~open_).withColumn("share", F.lit(0.0))
    part = F.when(F.col("share") < 1, F.round(F.col("size") * F.col("share"))).otherwise(0).cast("long")
    copies = (F.col("whole") + F.floor("share")).cast("int")
    cols = ["doc_id", "size", "source_size", "target", copies.alias("copies"), part.alias("part")]
    return rounded.select(*cols).unionByName(even.select(*cols)).withColumn(
        "taken", F.col("size") * F.col("copies") + F.col("part"))
