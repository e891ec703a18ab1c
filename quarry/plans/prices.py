"""Price-list jobs: unify catalogues, key products, match names and compare prices.

Inputs: ``store_prices`` (one row per listed name, one price column per shop)
and ``chain_prices`` (one row per offer of two chains, prices as printed).
An *offer* is one priced (source, store, row); the stores list is source
'stores' with the shop columns as stores, each chain is its own source and store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text
from quarry.operators import distribution, matching, profiling
from quarry.plans.reports import Reports
from quarry.sources import read_table

STORES_SOURCE = "stores"
SHOP_COLUMNS = tuple(f"shop_{i}" for i in range(1, 8))
NGRAM_SIZES = (1, 2, 3, 4, 5)
THRESHOLDS = tuple(range(10, 100, 5))
MATCH_PCT = 50
MATCH_N = 3


def _stores(spark, root):
    return read_table(spark, root, "store_prices")


def _chains(spark, root):
    return read_table(spark, root, "chain_prices")


def named_rows(spark: SparkSession, root: str) -> DataFrame:
    """``(source, row, name)`` for every name row of both lists."""
    stores = _stores(spark, root).select(F.lit(STORES_SOURCE).alias("source"),
                                         F.col("_c0").alias("row"), "name")
    chains = _chains(spark, root).select(F.col("chain").alias("source"), F.col("_c0").alias("row"),
                                         "name")
    return stores.unionByName(chains)


def offers(spark: SparkSession, root: str) -> DataFrame:
    """Long table of priced offers: source, store, row, name, price, maker."""
    stores = _stores(spark, root)
    long = stores.unpivot(["_c0", "name"], list(SHOP_COLUMNS), "store", "price")
    long = long.select(F.lit(STORES_SOURCE).alias("source"), "store", F.col("_c0").alias("row"),
                       "name", F.col("price").cast("double"), F.lit(None).cast("string").alias("maker"))
    chains = _chains(spark, root).select(
        F.col("chain").alias("source"), F.col("chain").alias("store"), F.col("_c0").alias("row"),
        "name", text.clean_price("price").alias("price"), "maker")
    return long.unionByName(chains).where(F.col("price").isNotNull())


def keyed_offers(spark: SparkSession, root: str) -> DataFrame:
    return offers(spark, root).withColumn("product_key", text.product_key("name"))


def unify_price_offers(spark: SparkSession, root: str, reports: Reports | None = None) -> DataFrame:
    """One long table of priced offers from the wide store list and the chain lists."""
    reports = reports or Reports(spark, "unify_price_offers")
    reports.write("input_profile", price_list_profile(spark, root))
    return reports.write("offers", offers(spark, root))


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Printed chain prices parsed into numbers."""
    return _chains(spark, root).select("chain", F.col("_c0").alias("row"),
                                       F.col("price").alias("price_text"),
                                       text.clean_price("price").alias("price"))


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Names normalised for comparison."""
    return named_rows(spark, root).select("source", "row", text.normalize_name("name").alias("norm_name"))


def extract_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Doses and pack counts of each name."""
    return named_rows(spark, root).select("source", "row", text.doses("name").alias("doses"),
                                          text.counts("name").alias("counts"))


def product_key(spark: SparkSession, root: str) -> DataFrame:
    """Order-free product key of each name."""
    return named_rows(spark, root).select("source", "row", text.product_key("name").alias("product_key"))


def char_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Padded character 3-grams of each normalised name."""
    return named_rows(spark, root).select(
        "source", "row", text.char_ngrams(text.normalize_name("name"), MATCH_N).alias("grams"))


def items(spark: SparkSession, root: str) -> DataFrame:
    """One offer per source and product key, the earliest listed (smallest row, then store)."""
    o = keyed_offers(spark, root)
    best = o.groupBy("source", "product_key").agg(
        F.min_by(F.struct("store", "row", "name", "price"), F.struct("row", "store")).alias("o"))
    return best.select("source", "product_key", "o.store", "o.row", "o.name", "o.price")


def dedup_offers_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Items for matching: one offer per source and product key."""
    return items(spark, root)


def top_makers(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The commonest manufacturers in the chain lists."""
    counts = _chains(spark, root).where(F.col("maker").isNotNull()).groupBy("maker").agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("maker").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("maker").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "maker", "n")


def price_list_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, types and nulls of the raw lists, and rows repeating another but for ``_c0``."""
    out = None
    for name in ("store_prices", "chain_prices"):
        df = read_table(spark, root, name)
        prof = profiling.profile_table(df, name, dup_cols=[c for c in df.columns if c != "_c0"])
        out = prof if out is None else out.unionByName(prof)
    return out


def store_medians(spark: SparkSession, root: str) -> DataFrame:
    """Median offer price per shared key and store; a key is shared by two or more sources."""
    o = keyed_offers(spark, root)
    shared = o.groupBy("product_key").agg(F.countDistinct("source").alias("_ns")).where(
        F.col("_ns") >= 2).select("product_key")
    o = o.join(shared, "product_key", "left_semi")
    return profiling.exact_quantiles(o, ["product_key", "store"], "price", [0.5], ["median"])


def _compare(medians: DataFrame) -> DataFrame:
    agg = medians.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("n_stores"), F.min("median").alias("min_price"),
        F.max("median").alias("max_price"),
        F.min_by("store", F.struct("median", "store")).alias("cheapest_store"))
    return agg.select("product_key", "n_stores", "min_price", "max_price",
                      (F.col("max_price") - F.col("min_price")).alias("gap"),
                      F.try_divide(F.lit(100.0) * (F.col("max_price") - F.col("min_price")),
                                   F.when(F.col("min_price") != 0, F.col("min_price"))).alias("gap_pct"),
                      "cheapest_store")


def compare_chain_prices(spark: SparkSession, root: str, reports: Reports | None = None) -> DataFrame:
    """Median prices of products sold in at least two lists, their spread and cheapest store."""
    reports = reports or Reports(spark, "compare_chain_prices")
    reports.write("input_profile", price_list_profile(spark, root))
    reports.write("offers", offers(spark, root))
    reports.write("key_overlap_regions", key_overlap_regions(spark, root))
    reports.write("match_threshold_sweep", match_threshold_sweep(spark, root))
    out = reports.write("price_spread", _compare(store_medians(spark, root)))
    reports.write("top_price_gaps", _top_gaps(out))
    return out


def _top_gaps(cmp: DataFrame, k: int = 15) -> DataFrame:
    top = cmp.where(F.col("gap_pct").isNotNull()).orderBy(
        F.col("gap_pct").desc(), F.col("product_key").asc()).limit(k)
    w = Window.orderBy(F.col("gap_pct").desc(), F.col("product_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_key", "min_price",
                      "max_price", "gap_pct", "cheapest_store")


def top_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen shared products with the widest relative price gap."""
    return _top_gaps(_compare(store_medians(spark, root)))


def cheapest_store_summary(spark: SparkSession, root: str) -> DataFrame:
    """How often each store is cheapest, and its mean median over shared keys."""
    med = store_medians(spark, root)
    cheap = _compare(med).groupBy(F.col("cheapest_store").alias("store")).agg(
        F.count(F.lit(1)).alias("times_cheapest"))
    per = med.groupBy("store").agg(F.avg("median").alias("mean_median_price"))
    out = per.join(cheap, "store", "left")
    return out.select("store", F.coalesce("times_cheapest", F.lit(0)).cast("long").alias("times_cheapest"),
                      "mean_median_price")


def key_overlap_regions(spark: SparkSession, root: str) -> DataFrame:
    """Keys per exact combination of sources (the exclusive Venn regions)."""
    keys = keyed_offers(spark, root).select("product_key", "source").distinct()
    per_key = keys.groupBy("product_key").agg(F.array_sort(F.collect_set("source")).alias("_s"))
    return per_key.groupBy("_s").agg(F.count(F.lit(1)).alias("n_keys")).select(
        F.array_join("_s", "+").alias("sources"), F.size("_s").cast("int").alias("n_sources"), "n_keys")


def assortment_share(spark: SparkSession, root: str) -> DataFrame:
    """Distinct priced products per store and its share of the sum over stores."""
    per = keyed_offers(spark, root).groupBy("store").agg(
        F.countDistinct("product_key").alias("n_products"))
    return per.withColumn("share", F.col("n_products") / F.sum("n_products").over(Window.partitionBy()))


def gram_items(spark: SparkSession, root: str, n: int) -> DataFrame:
    """Items with the n-gram set of their normalised name."""
    return items(spark, root).withColumn("grams", text.char_ngrams(text.normalize_name("name"), n))


def ngram_jaccard_join(spark: SparkSession, root: str) -> DataFrame:
    """Cross-source item pairs whose name 3-gram sets reach Jaccard 0.5."""
    it = gram_items(spark, root, MATCH_N)
    pairs = matching.jaccard_pairs(it, "source", "product_key", "grams", MATCH_PCT)
    return pairs.select("left_source", "left_key", "right_source", "right_key",
                        matching.jaccard_value().alias("jaccard"),
                        (F.col("left_key") == F.col("right_key")).alias("is_match"))


def minhash_name_matching(spark: SparkSession, root: str) -> DataFrame:
    """Approximate cross-list matching by MinHash LSH on name 3-grams, verified exactly."""
    it = gram_items(spark, root, MATCH_N)
    pairs = matching.minhash_pairs(it, "source", "product_key", "grams", MATCH_PCT)
    return pairs.select("left_source", "left_key", "right_source", "right_key",
                        matching.jaccard_value().alias("jaccard"),
                        (F.col("left_key") == F.col("right_key")).alias("is_match"))


def match_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 of the n-gram matcher for 5 gram sizes and 18 thresholds."""
    return _threshold_sweep(items(spark, root).select("source", "product_key", "name").checkpoint())


def _threshold_sweep(found: DataFrame) -> DataFrame:
    n_true = matching.true_pair_count(found, "source", "product_key").first()["n_true"]
    norm = text.normalize_name("name")
    counts = matching.similarity_counts(
        found.withColumns({f"grams{n}": text.char_ngrams(norm, n) for n in NGRAM_SIZES}), "source", "product_key",
        [f"grams{n}" for n in NGRAM_SIZES])
    # every setting counts the pairs from its threshold on
    reached = counts.withColumn("pct", F.explode(F.array(*[F.lit(p) for p in THRESHOLDS])))
    reached = reached.groupBy(F.substring("grams", 6, 1).cast("int").alias("n"), "pct").agg(
        F.sum(F.when(F.col("percent") >= F.col("pct"), F.col("equal")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("percent") >= F.col("pct"), F.col("pairs") - F.col("equal")).otherwise(0)).alias("fp"))
    out = reached.withColumn("threshold", F.col("pct") / 100.0)
    out = out.withColumn("fn", F.lit(n_true).cast("long") - F.col("tp"))
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    out = out.withColumns({"precision": p, "recall": r})
    out = out.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    w = Window.partitionBy("n").orderBy(F.col("f1").desc(), F.col("precision").desc(),
                                        F.col("recall").desc(), F.col("threshold").asc())
    return out.withColumn("best_for_n", F.row_number().over(w) == 1).select(
        F.col("n").cast("int"), "threshold", "tp", "fp", "fn", "precision", "recall", "f1", "best_for_n")


def fuzzy_price_comparison(spark: SparkSession, root: str, reports: Reports | None = None) -> DataFrame:
    """Each product with its one best match by name in every other list, and their median prices.

    The gram size and threshold are those with the best F1 against equal keys.  The sweep,
    the chosen setting and the items without a match are written beside the result.
    """
    reports = reports or Reports(spark, "fuzzy_price_comparison")
    found = items(spark, root).select("source", "product_key", "name").checkpoint()
    sweep = reports.write("match_threshold_sweep", _threshold_sweep(found))
    chosen = reports.write("chosen_setting", sweep.orderBy(
        F.desc("f1"), F.desc("precision"), F.desc("recall"), "n", "threshold").limit(1).select("n", "threshold")).first()
    grams = found.withColumn("grams", text.char_ngrams(text.normalize_name("name"), chosen["n"]))
    pairs = matching.best_matches(grams, "source", "product_key", "grams", round(100 * chosen["threshold"])).checkpoint()

    matched = pairs.select(F.col("left_source").alias("source"), F.col("left_key").alias("product_key")).unionByName(
        pairs.select(F.col("right_source").alias("source"), F.col("right_key").alias("product_key")))
    reports.write("unmatched_items", found.join(matched, ["source", "product_key"], "left_anti"))
    prices = profiling.exact_quantiles(keyed_offers(spark, root), ["source", "product_key"], "price", [0.5], ["price"]).checkpoint()
    for side in ("left", "right"):
        pairs = pairs.join(prices.select(F.col("source").alias(f"{side}_source"), F.col("product_key").alias(f"{side}_key"),
                                         F.col("price").alias(f"{side}_price")), [f"{side}_source", f"{side}_key"])
    low = F.least("left_price", "right_price")
    gap = F.try_divide(100 * (F.greatest("left_price", "right_price") - low), low)
    return pairs.select("left_source", "left_key", "right_source", "right_key", "jaccard", "left_price", "right_price", gap.alias("gap_pct"))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Offer prices in 35 equal bins shared by all sources."""
    return distribution.histogram(offers(spark, root), "price", 35, ["source"])


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outliers of offer prices per source."""
    return distribution.box_stats(offers(spark, root), "price", ["source"])


def sorted_price_smoothing(spark: SparkSession, root: str) -> DataFrame:
    """Centred five-point moving average of each source's sorted prices."""
    o = offers(spark, root).select("source", "store", "row", "price")
    sm = distribution.rolling_mean_centered(
        o, "price", ["source"], [F.col("price").asc(), F.col("store").asc(), F.col("row").asc()])
    return sm.select("source", "position", "price", "smoothed")


def price_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of offer prices per source on a 200-point grid."""
    return distribution.kde(offers(spark, root), "price", ["source"], points=200)
