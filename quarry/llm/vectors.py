"""Vectors in blocks: which rows can be compared, and query blocks of a bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries that are compared in one pass over the candidates.
QUERY_BLOCK = 8192
#: Scores that a task holds at once.
SCORES = 1 << 22


def usable(vector: str) -> Column:
    """True for a vector whose components are all present and finite."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def query_blocks(queries: DataFrame, block: int = QUERY_BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of about ``block`` queries at a time, all of one length.

    A block is small enough to be sent to every executor, whatever the number of
    queries; each block costs one pass over the candidates.
    """
    queries = queries.select(F.col("vec_id"), F.col("vector"), F.size("vector").alias("size"))
    for row in sorted(queries.groupBy("size").count().collect()):  # vector lengths, not vectors
        parts = -(-row["count"] // block)
        for k in range(parts):
            rows = queries.where((F.col("size") == row["size"]) & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == k))
            found = rows.select("vec_id", "vector").orderBy("vec_id").toArrow().combine_chunks()
            if found.num_rows:
                yield found["vec_id"].to_numpy(), matrix(found["vector"].combine_chunks(), row["size"])


def candidate_chunks(batches: Iterator[pa.RecordBatch], size: int, queries: int) -> Iterator[pa.RecordBatch]:
    """Rows with vectors of ``size`` components, so few at a time that their scores fit in memory."""
    step = max(1, SCORES // max(1, queries))
    for batch in batches:
        batch = batch.filter(pa.array(batch.column("vector").value_lengths().to_numpy(zero_copy_only=False) == size))
        for a in range(0, batch.num_rows, step):
            yield batch.slice(a, step)


def own_rows(candidates: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (candidate, query) where both are the same vector; ``queries`` is sorted."""
    at = np.minimum(np.searchsorted(queries, candidates), len(queries) - 1)
    same = np.flatnonzero(queries[at] == candidates)
    return same, at[same]


def best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    grouped = query[order]
    new = np.concatenate([[True], grouped[1:] != grouped[:-1]]) if len(order) else np.zeros(0, bool)
    place = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    return order[place < k]
