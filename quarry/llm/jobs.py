"""Whole jobs over a folder of tables: each applies one operator to its full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bit_codes import nearest_neighbours
from quarry.llm.exact_topk import top_k_search
from quarry.llm.language_model import score_texts
from quarry.llm.licenses import find_licenses
from quarry.llm.mixing import mix_sources
from quarry.llm.neardup import near_duplicates
from quarry.llm.packing import packed_pieces
from quarry.llm.repeated_lines import drop_repeated_lines
from quarry.llm.substrings import remove_repeated_passages
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.tokens import default_tokenizer
from quarry.llm.toxicity import fit_toxicity, score_toxicity
from quarry.session import scratch_path
from quarry.sources import read_table


def fold(folds: int = 5) -> Column:
    """A document's fold, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs.where(fold() != 0), read_table(spark, root, "labels").where(fold() != 0))
    found = score_toxicity(docs, model)
    return found.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token ids and sum up each one as read back."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, default_tokenizer(), end_id=1)
    found = read_token_files(spark.read.parquet(path))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def highest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_k_search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document states."""
    return find_licenses(read_table(spark, root, "documents"))


def nearest_by_cosine(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids, one row for each piece."""
    found = packed_pieces(read_table(spark, root, "documents"), default_tokenizer(), end_id=2)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from the documents outside fold 1."""
    found = score_texts(read_table(spark, root, "documents"), learned=fold() != 1)
    return found.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                        "score", "bits_per_byte")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages of 20 words that stand earlier."""
    found = remove_repeated_passages(read_table(spark, root, "documents"), length=20)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix by source weight takes."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "part")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=3, percent=85)


def lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten or more documents share."""
    found = drop_repeated_lines(read_table(spark, root, "documents"), min_docs=10, min_chars=1)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
