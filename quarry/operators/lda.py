"""Latent Dirichlet allocation by variational passes over all documents.

A document is a set of terms.  Documents with equally many terms are packed into
blocks once, and a task infers all documents of a block together.  Each pass is one
job: every partition sums up what its documents say of each topic and term, and the
sums are added up in a tree.  Models with different numbers of topics learn in the
same passes.  Only the topics themselves (topics times terms) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_PER_PARTITION = 10_000
#: Terms in a block, so that a task works within the processor's cache.
BLOCK_TERMS = 1 << 15
#: Mean change of a document's topic counts below which its inference ends.
TOLERANCE = 1e-3
#: A model has converged when a pass moves less than this share of every topic.
SETTLED = 1e-6


def _digamma_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``y`` and ``r`` with digamma(x) = log(y) + r, for positive numbers."""
    y = x + 6
    a, b, c = x * (x + 5), (x + 1) * (x + 4), (x + 2) * (x + 3)
    v = 1 / (y * y)
    series = v * (1 / 12 - v * (1 / 120 - v * (1 / 252 - v / 240)))
    return y, -(2 * x + 5) * (1 / a + 1 / b + 1 / c) - 0.5 / y - series


def digamma(x: np.ndarray) -> np.ndarray:
    y, r = _digamma_parts(x)
    return np.log(y) + r


def log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    v = 1 / (y * y)
    stirling = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + (1 / 12 - v * (1 / 360 - v * (1 / 1260 - v / 1680))) / y
    return stirling - np.log(x * (x + 5)) - np.log((x + 1) * (x + 4)) - np.log((x + 2) * (x + 3))


def pack(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Blocks of the documents ``id, terms``: ``ids`` and, term by term, the numbers of their ``terms``."""
    known = docs.sparkSession.sparkContext.broadcast(pa.array(vocabulary, pa.string()))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, ids = batch.column("terms"), batch.column("id")
            lengths = lists.value_lengths().to_numpy()
            terms = pc.index_in(lists.flatten(), value_set=known.value).to_numpy()
            starts = np.cumsum(lengths) - lengths
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                step = max(1, BLOCK_TERMS // int(length))
                for own in (same[a:a + step] for a in range(0, len(same), step)):
                    block = terms[starts[own] + np.arange(length)[:, None]].astype(np.int32)
                    yield pa.RecordBatch.from_pydict({
                        "ids": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), ids.take(pa.array(own))),
                        "length": pa.array([length], pa.int32()), "terms": pa.array([block.tobytes()], pa.binary())})

    parts = max(1, math.ceil(docs.count() / DOCS_PER_PARTITION))
    dealt = docs.select("id", "terms").repartition(parts, "id").sortWithinPartitions(F.size("terms"), "id")
    return dealt.mapInArrow(packed, f"ids ARRAY<{dict(docs.dtypes)['id']}>, length INT, terms BINARY").checkpoint()


def _infer(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Topic counts (prior included) of documents, a column of ``terms`` each, given the weights of each topic's terms.

    A document's result depends on its own terms alone.
    """
    topics, size = len(weights), terms.shape[1]
    prior = 1 / topics
    found = np.empty((topics, size))
    beta = weights[:, terms]
    counts = np.full((topics, size), prior + len(terms) / topics)
    left, moving = np.arange(size), np.ones(size, bool)
    while len(left):
        y, r = _digamma_parts(counts)
        theta = y * np.exp(r)
        share = 1 / np.einsum("kln,kn->ln", beta, theta)
        fresh = prior + theta * np.einsum("kln,ln->kn", beta, share)
        done = moving & (np.abs(fresh - counts).mean(axis=0) < TOLERANCE)
        counts = fresh
        found[:, left[done]] = counts[:, done]
        moving &= ~done
        if 4 * np.count_nonzero(moving) < 3 * len(left):
            left, beta, counts = left[moving], beta[:, :, moving], counts[:, moving]
            moving = np.ones(len(left), bool)
    return found


def _weights(topics: np.ndarray) -> np.ndarray:
    return np.maximum(np.exp(digamma(topics) - digamma(topics.sum(axis=1, keepdims=True))), 1e-100)


def _terms(row) -> np.ndarray:
    return np.frombuffer(row["terms"], np.int32).reshape(row["length"], -1)


def _moved(before: np.ndarray, after: np.ndarray) -> float:
    """The largest share of a topic that a pass moved between terms."""
    return np.abs(after / after.sum(axis=1, keepdims=True) - before / before.sum(axis=1, keepdims=True)).sum(axis=1).max()


def fit(blocks: DataFrame, terms: int, sizes: Sequence[int], passes: int, seed: int) -> list[np.ndarray]:
    """For each number of topics in ``sizes``, the term counts of each topic (a row each).

    The priors of documents and terms are 1 / topics.  Every pass covers all documents;
    a model learns for ``passes`` passes or until it has converged.
    """
    models = [np.random.default_rng(seed).gamma(100, 0.01, (k, terms)) for k in sizes]
    rows = blocks.select("length", "terms").rdd
    moving = list(range(len(models)))
    for _ in range(passes):
        weights = [_weights(models[i]) for i in moving]

        def learn(part: Iterable, weights: list = weights) -> Iterator[list[np.ndarray]]:
            sums = [np.zeros_like(w) for w in weights]
            for row in part:
                own = _terms(row)
                for total, w in zip(sums, weights):
                    theta = np.exp(digamma(_infer(own, w)))
                    share = 1 / np.einsum("kln,kn->ln", w[:, own], theta)
                    for k, t in enumerate(theta):
                        total[k] += np.bincount(own.ravel(), (share * t).ravel(), terms)
            yield sums

        sums = rows.mapPartitions(learn).treeReduce(lambda a, b: [x + y for x, y in zip(a, b)])
        before = [models[i] for i in moving]
        for i, w, s in zip(moving, weights, sums):
            models[i] = 1 / len(w) + w * s
        moving = [i for i, m in zip(moving, before) if _moved(m, models[i]) >= SETTLED]
        if not moving:
            break
    return models


def mixtures(blocks: DataFrame, topics: np.ndarray) -> DataFrame:
    """``id, mixture``: the share of each topic in each document."""
    weights = blocks.sparkSession.sparkContext.broadcast(_weights(topics))

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["length", "terms"]).to_pylist()):
                counts = _infer(_terms(row), weights.value)
                shares = pa.array((counts / counts.sum(axis=0)).T.ravel())
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("ids").slice(i, 1).flatten(),
                    "mixture": pa.FixedSizeListArray.from_arrays(shares, len(counts)).cast(pa.list_(pa.float64()))})

    kind = dict(blocks.dtypes)["ids"].removeprefix("array<").removesuffix(">")
    return blocks.mapInArrow(mix, f"id {kind}, mixture ARRAY<DOUBLE>")


def log_likelihood(blocks: DataFrame, models: Sequence[np.ndarray]) -> list[float]:
    """The variational lower bound of the documents' log-likelihood under each model."""
    weights = [_weights(m) for m in models]

    def bound(part: Iterable) -> Iterator[np.ndarray]:
        sums = np.zeros(len(weights))
        for row in part:
            own = _terms(row)
            for i, w in enumerate(weights):
                counts, prior = _infer(own, w), 1 / len(w)
                total = counts.sum(axis=0)
                log_theta = digamma(counts) - digamma(total)
                sums[i] += np.log(np.einsum("kln,kn->ln", w[:, own], np.exp(log_theta))).sum()
                sums[i] += ((prior - counts) * log_theta + log_gamma(counts) - math.lgamma(prior)).sum() - log_gamma(total).sum()
        yield sums

    found = blocks.select("length", "terms").rdd.mapPartitions(bound).treeReduce(np.add)
    out = []
    for docs, m in zip(found, models):
        prior, total = 1 / len(m), m.sum(axis=1)
        log_beta = digamma(m) - digamma(total)[:, None]
        of_topics = ((prior - m) * log_beta + log_gamma(m) - math.lgamma(prior)).sum()
        of_topics += (math.lgamma(prior * m.shape[1]) - log_gamma(total)).sum()
        out.append(float(docs + of_topics))
    return out
