"""Recipe jobs: binary ingredient terms, corpus statistics and frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.common import merge_rows
from quarry.sources import read_table


def term_runs(entry: F.Column) -> F.Column:
    """Terms of one ingredient entry: trimmed, lower-cased, inner spaces as '_',
    then the runs of two or more letters, digits or '_'."""
    joined = F.regexp_replace(F.lower(F.trim(entry)), r"\s+", "_")
    return F.regexp_extract_all(joined, F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def recipe_terms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct terms of each recipe."""
    rec = read_table(spark, root, "recipes")
    entries = rec.select("recipe_id", F.explode("ingredients").alias("e")).where(F.col("e").isNotNull())
    terms = entries.select("recipe_id", F.explode(term_runs(F.col("e"))).alias("term"))
    return terms.distinct()


def recipe_corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Documents, labels, vocabulary, mean list length and term-matrix density."""
    rec = read_table(spark, root, "recipes")
    terms = recipe_terms(spark, root)
    docs = rec.agg(F.count(F.lit(1)).alias("n_docs"), F.countDistinct("cuisine").alias("n_labels"),
                   F.avg(F.size("ingredients").cast("double")).alias("mean_items"))
    vocab = terms.agg(F.countDistinct("term").alias("vocab_size"), F.count(F.lit(1)).alias("_cells"))
    row = merge_rows([docs, vocab])
    return row.select("n_docs", "n_labels", "vocab_size", "mean_items",
                      F.try_divide(F.col("_cells").cast("double"),
                                   F.when(F.col("vocab_size") > 0, F.col("n_docs") * F.col("vocab_size")))
                      .alias("density"))


def top_recipe_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The terms found in the most recipes."""
    freq = recipe_terms(spark, root).groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    top = freq.orderBy(F.col("n_docs").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("n_docs").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "n_docs")
