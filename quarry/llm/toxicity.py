"""Toxic texts by class-conditional Kneser-Ney models.

Two models spell words byte by byte, one learned from toxic and one from
ordinary texts.  Both discount their own counts and fall back to the same
distribution, estimated from the counts of both classes, so an expression that
is rare in either class says little.  A text is judged by the difference of its
two log-likelihoods, divided by its number of words and calibrated on labelled
texts left out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mix, slices, split_words

#: Bytes of an n-gram.
ORDER = 6
#: Labelled texts of each class that the model learns from at most, chosen by a hash of their id.
LEARN_FROM = 20_000
DISCOUNT = 0.75
#: Shared counts that a class's own counts are weighed against.
PRIOR = 50.0
#: Words whose two log-likelihoods differ by less speak for neither class; they mostly tell the language.
EVIDENCE = 3.0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, each word between a start and an end byte, and each byte's position in its word."""
    words = words.cast(pa.large_binary())
    raw = words.to_pylist()
    text = np.frombuffer(b"\x01" + b"\x02\x01".join(raw) + b"\x02", np.uint8)
    lengths = np.fromiter(map(len, raw), np.int64, len(raw)) + 2
    starts = np.cumsum(lengths) - lengths
    return text, np.arange(len(text)) - np.repeat(starts, lengths)


def _grams(text: np.ndarray, place: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``order - 1`` bytes before each byte (within its word) and of these with the byte."""
    context = np.full(len(text), order, np.uint64)
    for back in range(order - 1, 0, -1):
        earlier = np.zeros(len(text), np.uint64)
        earlier[back:] = text[:-back].astype(np.uint64) + np.uint64(1)
        context = context * _STEP + np.where(place >= back, earlier, np.uint64(0))
    context = mix(context)
    return context, mix(context * _STEP + text)


def _gram_counts(labelled: DataFrame) -> DataFrame:
    """How often each n-gram occurs in toxic and in ordinary texts, for all orders."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                words = split_words(rows.column("text"), lower=True)
                if not len(words.distinct):
                    continue
                toxic = np.repeat(rows.column("toxic").to_numpy(), words.counts).astype(np.float64)
                own = np.bincount(words.codes, toxic, len(words.distinct))
                every = np.bincount(words.codes, minlength=len(words.distinct))
                text, place = _spelled(words.distinct)
                word = np.cumsum(place == 0) - 1
                for order in range(1, ORDER + 1):
                    context, gram = _grams(text, place, order)
                    real = place > 0
                    found, first, at = np.unique(gram[real], return_index=True, return_inverse=True)
                    lower = _grams(text, place, order - 1)[1][real][first] if order > 1 else np.zeros(len(found), np.uint64)
                    t = np.bincount(at, own[word[real]], len(found))
                    n = np.bincount(at, every[word[real]].astype(np.float64), len(found))
                    yield pa.RecordBatch.from_pydict({
                        "ord": pa.array(np.full(len(found), order, np.int32)), "gram": pa.array(found.view(np.int64)),
                        "context": pa.array(context[real][first].view(np.int64)),
                        "lower": pa.array(lower.view(np.int64)), "toxic": pa.array(t), "plain": pa.array(n - t)})

    grams = labelled.mapInArrow(count, "ord INT, gram LONG, context LONG, lower LONG, toxic DOUBLE, plain DOUBLE")
    return grams.groupBy("ord", "gram", "context", "lower").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))


@dataclass
class ToxicityModel:
    """Log-likelihood differences (toxic less ordinary) by n-gram, and for new n-grams by context."""

    grams: np.ndarray
    gram_values: np.ndarray
    contexts: np.ndarray
    context_values: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(keys):
            return np.zeros(len(wanted), bool), np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return keys[at] == wanted, values[at]

    def differences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the log-likelihood differences of each text, and its number of words."""
        words = split_words(texts, lower=True)
        if not len(words.distinct):
            return np.zeros(len(texts)), words.counts
        text, place = _spelled(words.distinct)
        context, gram = _grams(text, place, ORDER)
        known, value = self._find(self.grams, self.gram_values, gram)
        seen, fallback = self._find(self.contexts, self.context_values, context)
        value = np.where(known, value, np.where(seen, fallback, 0.0)) * (place > 0)
        per_word = np.add.reduceat(value, np.flatnonzero(place == 0))
        per_word[np.abs(per_word) < EVIDENCE] = 0
        total = np.concatenate([[0.0], np.cumsum(per_word[words.codes])])
        return total[words.starts[1:]] - total[words.starts[:-1]], words.counts

    def scores(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(sums, counts) @ self.weights, -30, 30)))


def _features(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """An intercept and the difference for each word, in tenths."""
    return np.column_stack([np.ones(len(sums)), 10 * sums / np.maximum(counts, 1)])


def _model_tables(found: pa.Table) -> tuple[np.ndarray, ...]:
    """Kneser-Ney with a shared lower order, from the n-gram counts of both classes."""
    shared = np.zeros(0)
    keys = np.zeros(0, np.uint64)
    orders = found["ord"].to_numpy()
    for order in range(1, ORDER + 1):
        rows = found.filter(pa.array(orders == order))
        gram, context, lower = (rows[c].to_numpy().view(np.uint64) for c in ("gram", "context", "lower"))
        toxic, plain = rows["toxic"].to_numpy(), rows["plain"].to_numpy()
        contexts, at = np.unique(context, return_inverse=True)

        def by_context(x: np.ndarray) -> np.ndarray:
            return np.bincount(at, x, len(contexts))

        both = toxic + plain
        below = shared[np.searchsorted(keys, lower)] if order > 1 else np.full(len(gram), 1 / 256)
        total, kinds = by_context(both), by_context(np.ones(len(gram)))
        own = (np.maximum(both - DISCOUNT, 0) + DISCOUNT * kinds[at] * below) / total[at]
        if order < ORDER:
            by_gram = np.argsort(gram)
            keys, shared = gram[by_gram], own[by_gram]
    logs, fallback = [], []
    for counts in (toxic, plain):
        n, kinds = by_context(counts), by_context((counts > 0).astype(np.float64))
        left = (DISCOUNT * kinds + PRIOR) / (n + PRIOR)
        logs.append(np.log(np.maximum(counts - DISCOUNT, 0) / (n[at] + PRIOR) + left[at] * own))
        fallback.append(np.log(left))
    order = np.argsort(gram)
    return gram[order], (logs[0] - logs[1])[order], contexts, fallback[0] - fallback[1]


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression of weighted rows by Newton steps, with a little ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - 1e-2 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: int = LEARN_FROM) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``.

    At most ``learn_from`` texts of each class are used, so the model's size is
    bounded.  One text in four only calibrates, weighted so that each class counts
    as often as it is labelled, whatever the sample's size.  Null labels and null texts teach
    nothing; with one class alone, every text gets the same low or high score.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    labelled_as = dict(labels.groupBy("toxic").count().collect())
    chosen = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(learn_from) for c in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1])
    # at most 2 * learn_from ids
    labelled = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    calibrates: Column = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4)) == 0
    tables = _model_tables(_gram_counts(labelled.where(~calibrates)).toArrow().combine_chunks())
    model = ToxicityModel(*tables, np.zeros(2))
    sent = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                sums, counts = sent.value.differences(rows.column("text"))
                yield pa.RecordBatch.from_pydict(
                    {"total": pa.array(sums), "n": pa.array(counts), "toxic": rows.column("toxic")})

    known = labelled.where(calibrates).mapInArrow(measure, "total DOUBLE, n LONG, toxic INT").toArrow()
    y = known["toxic"].to_numpy().astype(np.float64)
    if len(y) and 0 < y.mean() < 1:
        stands_for = np.array([max(1.0, labelled_as.get(c, 0) / learn_from) for c in (0, 1)])
        model.weights = _calibrate(_features(known["total"].to_numpy(), known["n"].to_numpy()), y, stands_for[y.astype(int)])
    else:
        model.weights = np.array([5.0 if len(y) and y.mean() == 1 else -5.0, 0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of the whole text of each row.

    Null and empty texts are scored as texts without toxic words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = sent.value.scores(*sent.value.differences(rows.column("text")))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id LONG, score DOUBLE")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = sent.value.scores(*sent.value.differences(rows.column("text")))
                yield rows.filter(pa.array(found < threshold))

    return docs.mapInArrow(clean, docs.schema)
