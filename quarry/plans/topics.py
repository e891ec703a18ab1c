"""Topic models of recipes over their binary ingredient terms (latent Dirichlet allocation)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import lda
from quarry.plans.recipes import recipe_terms
from quarry.session import checkpoint_dir
from quarry.sources import read_table

TOPICS = 5
PASSES = 100
SEED = 42
SWEEP = tuple(range(2, 10))
TOP_TERMS = 8


@dataclass
class TopicModels:
    """Terms, packed documents and, for each number of topics, the term counts of each topic."""

    vocabulary: list[str]
    blocks: DataFrame
    topics: list[np.ndarray]


def documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per recipe with at least one term: its distinct terms."""
    return recipe_terms(spark, root).groupBy("recipe_id").agg(F.collect_list("term").alias("terms"))


def fit_topics(spark: SparkSession, root: str, sizes: Sequence[int] = (TOPICS,), passes: int = PASSES) -> TopicModels:
    """Variational topic models over binary term counts, with document and term priors 1 / topics."""
    checkpoint_dir(spark)
    docs = documents(spark, root).checkpoint()
    counter = CountVectorizer(inputCol="terms", outputCol="counts", binary=True, minDF=1.0, vocabSize=(1 << 31) - 1)
    vocabulary = sorted(counter.fit(docs).vocabulary)
    blocks = lda.pack(docs.withColumnRenamed("recipe_id", "id"), vocabulary)
    return TopicModels(vocabulary, blocks, lda.fit(blocks, len(vocabulary), sizes, passes, SEED))


def recipe_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic mixture of each recipe with at least one term."""
    model = fit_topics(spark, root)
    return lda.mixtures(model.blocks, model.topics[0]).withColumnRenamed("id", "recipe_id")


def topic_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The eight heaviest terms of each topic, weights normalised over the vocabulary."""
    model = fit_topics(spark, root)
    mat = model.topics[0].T
    mat = mat / mat.sum(axis=0, keepdims=True)
    vocab = model.vocabulary
    rows = [(int(t), vocab[i], float(mat[i, t])) for t in range(mat.shape[1]) for i in range(len(vocab))]
    weights = spark.createDataFrame(rows, "topic int, term string, weight double")
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = weights.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= TOP_TERMS)
    return ranked.select("topic", "rank", "term", "weight")


def topic_count_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Training log-likelihood bound and perplexity for two to nine topics."""
    model = fit_topics(spark, root, SWEEP)
    occurrences = model.blocks.agg(F.sum(F.size("ids") * F.col("length")).alias("n")).first()["n"]
    found = lda.log_likelihood(model.blocks, model.topics)
    rows = [(k, ll, float(np.exp(-ll / occurrences))) for k, ll in zip(SWEEP, found)]
    return spark.createDataFrame(rows, "k int, log_likelihood double, perplexity double")


def summary(mix: DataFrame) -> DataFrame:
    top = F.array_max("mixture")
    entropy = F.aggregate("mixture", F.lit(0.0), lambda acc, p: acc - p * F.log(p + F.lit(1e-12)))
    return mix.select("recipe_id", "mixture",
                      (F.array_position("mixture", top) - 1).cast("int").alias("dominant_topic"),
                      top.alias("dominant_p"), entropy.alias("entropy"))


def recipe_topic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dominant topic, its probability and mixture entropy per recipe."""
    s = summary(recipe_topics(spark, root))
    cuisine = read_table(spark, root, "recipes").select("recipe_id", "cuisine")
    return s.join(cuisine, "recipe_id", "left").select("recipe_id", "cuisine", "dominant_topic",
                                                      "dominant_p", "entropy")


def cuisine_topic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean mixture and dominant-topic shares per cuisine."""
    s = summary(recipe_topics(spark, root))
    cuisine = read_table(spark, root, "recipes").select("recipe_id", "cuisine")
    s = s.join(cuisine, "recipe_id").where(F.col("cuisine").isNotNull())
    long = s.select("cuisine", "dominant_topic", F.posexplode("mixture").alias("topic", "p"))
    return long.groupBy("cuisine", "topic").agg(
        F.avg("p").alias("mean_p"),
        F.avg((F.col("dominant_topic") == F.col("topic")).cast("double")).alias("share_dominant")) \
        .select("cuisine", F.col("topic").cast("int"), "mean_p", "share_dominant")


def representative_recipes(spark: SparkSession, root: str) -> DataFrame:
    """The recipe most strongly in each topic, and how many recipes each topic dominates."""
    s = summary(recipe_topics(spark, root))
    long = s.select("recipe_id", "dominant_topic", F.posexplode("mixture").alias("topic", "p"))
    best = long.groupBy("topic").agg(
        F.max_by(F.struct("recipe_id", "p"), F.struct(F.col("p"), -F.col("recipe_id"))).alias("b"),
        F.count_if(F.col("dominant_topic") == F.col("topic")).alias("n_dominated"))
    return best.select(F.col("topic").cast("int"), "b.recipe_id", "b.p", "n_dominated")
