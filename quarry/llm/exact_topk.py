"""Exact top-k search by distributed histogram selection.

Every candidate is scored against every query of a block.  Tasks only return
histograms of the scores; their sum shows which bin holds a query's k-th score,
and the next pass looks into that bin with finer bins.  Once the bin is narrow,
a last pass returns the candidates at or above it, and ties are broken by id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vectors import QUERY_BLOCK, best, candidate_chunks, matrix, own_rows, query_blocks, usable

BINS = 256


def _scores(rows: pa.RecordBatch, queries: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles are exact here up to 2^53, beyond that integers are used."""
    x = matrix(rows.column("vector"), queries.shape[1])
    most = np.abs(x).max(initial=0) * np.abs(queries).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (x @ queries.T).astype(np.int64)
    return x.astype(np.int64) @ queries.astype(np.int64).T


def _search(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, largest: float) -> DataFrame:
    spark = candidates.sparkSession
    size = queries.shape[1]
    sent = spark.sparkContext.broadcast((ids, queries))
    bound = np.ceil(np.sqrt((queries**2).sum(1)) * largest).astype(np.int64) + 1
    low, width = -bound, 2 * bound // BINS + 1  # the bins of each query: BINS of this width from low
    high = low + BINS * width  # their upper edge; the last finer bin may reach past it
    above = np.zeros(len(ids), np.int64)  # scores at or above high
    open_ = np.ones(len(ids), bool)

    while (open_ & (width > 0)).any():
        edges = (low, high, np.maximum(width, 1), open_)

        def histograms(batches: Iterator[pa.RecordBatch], edges=edges) -> Iterator[pa.RecordBatch]:
            own_ids, vectors = sent.value
            low, high, width, wanted = edges
            at = np.flatnonzero(wanted)
            total = np.zeros((len(at), BINS + 1), np.int64)
            for rows in candidate_chunks(batches, size, len(at)):
                scores = _scores(rows, vectors[at])
                bins = (scores - low[at]) // width[at]
                bins[(scores < low[at]) | (scores >= high[at])] = BINS
                c, q = own_rows(rows.column("vec_id").to_numpy(), own_ids[at])
                bins[c, q] = BINS
                total += np.bincount((bins + np.arange(len(at)) * (BINS + 1)).ravel(),
                                     minlength=total.size).reshape(total.shape)
            q, b = np.nonzero(total[:, :BINS])
            yield pa.RecordBatch.from_pydict({"q": pa.array(at[q]), "bin": pa.array(b), "n": pa.array(total[q, b])})

        counted = candidates.mapInArrow(histograms, "q LONG, bin LONG, n LONG").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        found = counted.toArrow()  # at most BINS rows for each query of the block
        histogram = np.zeros((len(ids), BINS), np.int64)
        histogram[found["q"].to_numpy(), found["bin"].to_numpy()] = found["n"].to_numpy()
        from_top = above[:, None] + np.cumsum(histogram[:, ::-1], 1)[:, ::-1]  # scores in this bin or above
        reached = from_top >= k
        kth = np.where(reached.any(1), BINS - 1 - np.argmax(reached[:, ::-1], 1), 0)
        rows = np.arange(len(ids))
        low = np.where(open_, low + kth * width, low)
        high = np.where(open_, np.minimum(high, low + width), high)
        above = np.where(open_, from_top[rows, kth] - histogram[rows, kth], above)
        # a bin is fine enough if it holds one score only, or few rows
        open_ &= (width > 1) & (from_top[rows, kth] > 4 * k)
        width = np.where(open_, (width - 1) // BINS + 1, width)

    def winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, vectors = sent.value
        parts: list[tuple[np.ndarray, ...]] = []
        for rows in candidate_chunks(batches, size, len(own_ids)):
            cand = rows.column("vec_id").to_numpy()
            scores = _scores(rows, vectors)
            chosen = scores >= low
            chosen[own_rows(cand, own_ids)] = False
            c, q = np.nonzero(chosen)
            parts.append((q, scores[c, q], cand[c]))
            if sum(len(p[0]) for p in parts) > 1 << 20:
                parts = [_keep(parts, k)]
        if parts:
            q, score, cand = _keep(parts, k)
            yield pa.RecordBatch.from_pydict(
                {"query_id": pa.array(own_ids[q]), "vec_id": pa.array(cand), "score": pa.array(score)})

    return candidates.mapInArrow(winners, "query_id LONG, vec_id LONG, score LONG")


def _keep(parts: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    q, score, ids = (np.concatenate(x) for x in zip(*parts))
    at = best(q, score, ids, k)
    return q[at], score[at], ids[at]


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                 block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest integer inner products of each query with every other vector.

    Both tables have ``vec_id`` and ``vector``.  Components become
    ``floor(scale * x)``; scores must fit in a long.  Vectors that are null or hold
    null or non-finite components take no part, rows without ``vec_id`` neither, and
    only vectors of the same length are compared.  A query is never its own result.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``.
    """
    def ready(df: DataFrame) -> DataFrame:
        scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return df.where(usable("vector") & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))

    candidates = ready(vectors)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    largest = candidates.agg(F.max(norm)).first()[0] or 0.0
    found = [_search(candidates, ids, q, k, largest) for ids, q in query_blocks(ready(queries), block)]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id LONG, rank INT, vec_id LONG, score LONG")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
