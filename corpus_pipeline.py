"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns documents
again, with the same columns; the last one returns the packed pieces.  ``run``
writes each stage's result to the shared checkpoint folder and reads it back, so
a lost executor costs one stage at most.

Rows without ``doc_id`` pass the toxicity stage and are left out by the next
one, and of several rows with one ``doc_id`` one stays there.  Null texts are
empty; they are neither toxic nor anybody's duplicate.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_sources
from quarry.llm.neardup import near_duplicates
from quarry.llm.packing import packed_pieces
from quarry.llm.substrings import remove_repeated_passages
from quarry.llm.tokens import default_tokenizer
from quarry.llm.toxicity import drop_toxic, fit_toxicity
from quarry.session import scratch_path
from quarry.sources import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones finds clean."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group (five-word shingles, similarity 0.8)."""
    kept = near_duplicates(docs, shingle=5, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that stand earlier; one with no word left goes."""
    cut = remove_repeated_passages(docs, length=50).where("n_removed = 0 OR n_removed < n_words").select(
        "doc_id", F.col("text").alias("_kept"), "n_removed")
    kept = docs.drop("text", "n_chars").join(
        cut.withColumnsRenamed({"n_removed": "_removed"}), "doc_id").withColumnRenamed("_kept", "text")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in as many copies as the mix by source weight takes; texts without words stay out."""
    taken = mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(
        F.max("copies").alias("_copies"), F.max("part").alias("_part"))
    whole = F.array_repeat(F.lit(-1).cast("long"), F.col("_copies"))
    parts = F.concat(whole, F.when(F.col("_part") > 0, F.array("_part")).otherwise(F.array().cast("array<long>")))
    copies = docs.join(taken, "doc_id").withColumn("_words", F.explode(parts))
    first = F.array_join(F.slice(F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), "[\\x20\\x09-\\x0D]+"), F.lit(1), F.col("_words").cast("int")), " ")
    copies = copies.withColumn("text", F.when(F.col("_words") < 0, F.col("text")).otherwise(first))
    return copies.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 4096, one row for each piece of a document."""
    return packed_pieces(docs, default_tokenizer(), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
