"""Approximate nearest neighbours with randomly rotated one-bit codes.

Each vector is scaled to length one, rotated at random and reduced to the signs
of its components, plus one correction scalar: the inner product of the vector
with its own code.  From bits and scalar the cosine with any query is estimated
without bias, with a known error bound.  Only vectors whose upper bound reaches
the k-th best lower bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vectors import QUERY_BLOCK, best, candidate_chunks, matrix, own_rows, query_blocks, usable

#: Standard errors on either side of an estimate.
CONFIDENCE = 3.0


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def bit_codes(vectors: DataFrame, seed: int = 7) -> DataFrame:
    """The index: ``vec_id``, ``vector``, packed ``bits`` and the ``own`` inner product of vector and code."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                x = matrix(rows.column("vector"), size)
                turned = (x / np.sqrt((x * x).sum(1))[:, None]) @ rotation(size, seed)
                bits = np.packbits(turned > 0, axis=1)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": rows.column("vec_id"), "vector": rows.column("vector"),
                    "bits": pa.array([b.tobytes() for b in bits], pa.binary()),
                    "own": pa.array(np.abs(turned).sum(1) / np.sqrt(size))})

    return vectors.mapInArrow(encode, "vec_id LONG, vector ARRAY<DOUBLE>, bits BINARY, own DOUBLE")


def _search(index: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, seed: int) -> DataFrame:
    size = queries.shape[1]
    lengths = np.sqrt((queries * queries).sum(1))
    turned = ((queries / lengths[:, None]) @ rotation(size, seed)).astype(np.float32)
    sent = index.sparkSession.sparkContext.broadcast((ids, queries, lengths, turned))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, queries, lengths, turned = sent.value
        kept = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        floor = np.full(len(own_ids), -np.inf, np.float32)  # k-th best cosine so far
        for rows in candidate_chunks(batches, size, len(own_ids)):
            cand = rows.column("vec_id").to_numpy()
            packed = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint8).reshape(len(cand), -1)
            signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
            own = rows.column("own").to_numpy().astype(np.float32)[:, None]
            estimate = signs @ turned.T / (np.float32(np.sqrt(size)) * own)
            error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - own**2)) / own / np.sqrt(max(1, size - 1))
            estimate[own_rows(cand, own_ids)] = -np.inf
            if len(cand) > k:
                lower = estimate - error
                np.maximum(floor, np.partition(lower, len(cand) - k, axis=0)[len(cand) - k], out=floor)
            c, q = np.nonzero((estimate + error >= floor) & (estimate > -np.inf))
            x, exact = matrix(rows.column("vector"), size), np.empty(len(c))
            norms = np.sqrt((x * x).sum(1))
            for a in range(0, len(c), 1 << 16):
                i, j = c[a:a + (1 << 16)], q[a:a + (1 << 16)]
                exact[a:a + (1 << 16)] = (x[i] * queries[j]).sum(1) / (norms[i] * lengths[j])
            merged = [np.concatenate(p) for p in zip(kept, (q, exact, cand[c]))]
            at = best(*merged, k)
            kept = tuple(p[at] for p in merged)
            full = np.bincount(kept[0], minlength=len(own_ids)) == k
            worst = np.full(len(own_ids), np.inf)
            np.minimum.at(worst, kept[0], kept[1])
            # a little slack, as estimates are in single precision
            floor[full] = np.maximum(floor[full], worst[full].astype(np.float32) - np.float32(1e-5))
        yield pa.RecordBatch.from_pydict(
            {"query_id": pa.array(own_ids[kept[0]]), "vec_id": pa.array(kept[2]), "score": pa.array(kept[1])})

    return index.mapInArrow(nearest, "query_id LONG, vec_id LONG, score DOUBLE")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, seed: int = 7,
                       block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` nearest other vectors of each query by cosine, found through one-bit codes.

    Both tables have ``vec_id`` and ``vector``.  Every vector is indexed; ones that
    are null, zero or hold null or non-finite components take no part, rows without
    ``vec_id`` neither, and only vectors of the same length are compared.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine of the
    original vectors in double precision; ties go to the smaller ``vec_id``.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.where(usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))

    index = bit_codes(ready(vectors), seed)
    found = [_search(index, ids, q, k, seed) for ids, q in query_blocks(ready(queries), block)]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id LONG, rank INT, vec_id LONG, score DOUBLE")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
