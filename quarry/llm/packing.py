"""Packing token sequences into windows of a fixed length, with next to no padding.

Texts are cut into whole windows first.  What is left of each text is measured
in units of a sixty-fourth of a window, and every way to fill a window with a
few such lengths is listed.  Non-negative least squares finds how often each
way has to be repeated to use up the histogram of lengths.  The rounded counts
place most texts; the residue and the cut-off ends shorter than a unit are
packed greedily, one after the other, and cut where a window is full.

Only the histogram, which has at most 64 rows, is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder
from quarry.llm.words import slices
from quarry.operators.ordering import ordered_prefix
from quarry.session import scratch_path

UNITS = 64
#: Lengths that one combination may hold.
DEPTH = 6


def combinations(units: int = UNITS, depth: int = DEPTH) -> np.ndarray:
    """Every multiset of at most ``depth`` lengths (1 to ``units - 1``) that adds up to ``units``, as counts."""
    found: list[list[int]] = []

    def extend(parts: list[int], left: int, most: int) -> None:
        if left == 0:
            found.append(parts)
        elif len(parts) < depth:
            least = -(-left // (depth - len(parts)))
            for x in range(min(left, most), least - 1, -1):
                extend([*parts, x], left - x, x)

    extend([], units, units - 1)
    out = np.zeros((len(found), units), np.float64)
    for row, parts in zip(out, found):
        np.add.at(row, parts, 1)
    return out


def nnls(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|`` (the active-set method of Lawson and Hanson)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            own = np.flatnonzero(active)
            z = np.linalg.lstsq(a[:, own], b, rcond=None)[0]
            if z.min(initial=1.0) > 0:
                x[:] = 0
                x[own] = z
                break
            low = z <= 0
            step = np.min(x[own][low] / np.maximum(x[own][low] - z[low], 1e-300))
            x[own] += step * (z - x[own])
            active[own[(x[own] <= tolerance) & low]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def solve_counts(histogram: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """How often to use each combination: rounded down, so no length is used more often than it occurs."""
    if not histogram.any():
        return np.zeros(len(ways), np.int64)
    counts = np.floor(nnls(ways.T, histogram.astype(np.float64)) + 1e-6).astype(np.int64)
    while (over := counts @ ways - histogram).max() > 0:  # least squares may overshoot a length
        length = int(np.argmax(over))
        used = np.flatnonzero((ways[:, length] > 0) & (counts > 0))
        counts[used[np.argmax(counts[used])]] -= 1
    return counts


def slots(histogram: np.ndarray, ways: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Runs of texts of one length and where they go.

    ``(length, first, last, window, offset)``: the texts ``first`` to ``last``
    of this length go to consecutive windows from ``window`` on, each at
    ``offset`` (in units).
    """
    out, used, window = [], np.zeros(len(histogram), np.int64), 0
    for way, n in zip(ways[counts > 0].astype(int), counts[counts > 0].tolist()):
        offset = 0
        for length in np.repeat(np.arange(len(way)), way).tolist():
            first = int(used[length])
            out.append((length, first, first + n - 1, window, offset))
            used[length] += n
            offset += length
        window += n
    return out


def token_table(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n`` and the ids (little-endian unsigned 32-bit) of each text with its end id.

    ``row`` numbers the rows, so repeated documents stay apart.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows in slices(batch):
                ids, lengths = encoder(tokenizer).encode(rows.column("text"), end_id)
                offsets = pa.py_buffer(np.concatenate([[0], 4 * np.cumsum(lengths)]).astype(np.int32))
                raw = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(np.arange(row, row + len(lengths))), "doc_id": rows.column("doc_id"),
                    "n": pa.array(lengths.astype(np.int64)), "ids": raw})
                row += len(lengths)

    return docs.select("doc_id", "text").mapInArrow(encode, "row LONG, doc_id LONG, n LONG, ids BINARY")


def pack(tokens: DataFrame, window: int = 4096) -> DataFrame:
    """Place every id of ``tokens`` (``row`` unique, ``n``) in a window.

    Returns ``row`` and its ``pieces``: ``start`` and ``length`` in the text,
    ``sequence_id`` and ``offset`` in the sequence.
    Sequences are filled without gaps; at most the last one is shorter than the
    window.  An empty table gives an empty result.
    """
    unit = window // UNITS
    texts = tokens.select("row", "n").withColumns({
        "full": F.floor(F.col("n") / window), "bin": F.floor(F.col("n") % window / unit)})
    # positions within each length, and running counts of whole windows, over narrow rows
    placed = ordered_prefix(texts, ["bin"], ["row"], position="k", group_size=None)
    histogram = np.zeros(UNITS, np.int64)
    for row in texts.groupBy("bin").count().collect():  # at most 64 rows
        histogram[row["bin"]] = row["count"]
    histogram[0] = 0
    ways = combinations()
    counts = solve_counts(histogram, ways)
    runs = slots(histogram, ways, counts)
    spark = tokens.sparkSession
    table = spark.createDataFrame(runs or [(-1, 0, 0, 0, 0)], "bin INT, first LONG, last LONG, seq LONG, at INT")

    # a few hundred runs at most: 64 lengths solved by at most 64 combinations of up to six lengths
    placed = placed.join(F.broadcast(table), (placed["bin"] == table["bin"]) & (placed["k"] - 1 >= table["first"])
                         & (placed["k"] - 1 <= table["last"]), "left").drop(table["bin"])
    inside = F.col("seq").isNotNull()
    placed = placed.select(
        "row", "n", "full", (F.col("full") * window).alias("rest"),
        F.when(inside, F.col("bin") * unit).otherwise(0).alias("fixed"),
        (F.col("seq") + F.col("k") - 1 - F.col("first")).alias("seq"), (F.col("at") * unit).alias("at"))
    placed = placed.withColumn("loose", F.col("n") - F.col("rest") - F.col("fixed")).withColumn("all", F.lit(0))
    placed = ordered_prefix(placed, ["all"], ["row"], sums=["full", "loose"], position="k", group_size=None)

    solved = int(counts.sum())
    totals = tokens.select(F.sum(F.floor(F.col("n") / window)).alias("full")).first()
    base = solved + int(totals["full"] or 0)
    piece = "struct<start: long, length: long, sequence_id: long, offset: long>"
    line = F.col("cum_loose") - F.col("loose")  # ids packed greedily before this text
    head = F.least(F.col("loose"), window - line % window)
    start = F.col("rest") + F.col("fixed")

    def struct(start, length, sequence, offset):
        return F.struct(start.cast("long").alias("start"), length.cast("long").alias("length"),
                        sequence.cast("long").alias("sequence_id"), offset.cast("long").alias("offset")).cast(piece)

    whole = F.transform(F.sequence(F.lit(0), F.col("full").cast("int")), lambda i: struct(
        i * window, F.when(i < F.col("full"), window).otherwise(0), solved + F.col("cum_full") - F.col("full") + i, F.lit(0)))
    pieces = F.concat(whole, F.array(
        struct(F.col("rest"), F.col("fixed"), F.coalesce("seq", F.lit(0)), F.coalesce("at", F.lit(0))),
        struct(start, head, base + F.floor(line / window), line % window),
        struct(start + head, F.col("loose") - head, base + F.floor(line / window) + 1, F.lit(0))))
    return placed.select("row", F.filter(pieces, lambda p: p["length"] > 0).alias("pieces"))


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """Encode and pack whole texts; one row for each piece, with its ``ids``.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and has its end
    id alone.  Columns: ``doc_id``, ``start`` and ``length`` of the piece in its
    document of ``doc_tokens`` ids, ``sequence_id``, ``offset`` there, and ``ids`` as
    little-endian unsigned 32-bit integers.  Repeated rows are packed one by one.
    The ids are written once to the shared folder and read twice.
    """
    path = scratch_path(docs.sparkSession, "tokens")
    token_table(docs, tokenizer, end_id).write.parquet(path)
    tokens = docs.sparkSession.read.parquet(path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            per_doc = lists.value_lengths().to_numpy(zero_copy_only=False)
            piece = {f.name: c.to_numpy(zero_copy_only=False) for f, c in zip(lists.type.value_type, lists.flatten().flatten())}
            sizes = batch.column("n")
            raw = pa.py_buffer(b"".join(batch.column("ids").to_pylist()))
            first = np.repeat(np.cumsum(sizes) - sizes, per_doc) + piece["start"]
            doc = pa.array(np.repeat(np.arange(len(sizes)), per_doc))
            # pieces of a text follow each other, so their ends are the offsets of one binary column
            order = np.argsort(first, kind="stable")
            ends = pa.py_buffer(np.append(0, 4 * np.cumsum(piece["length"][order])).astype(np.int32))
            ids = pa.Array.from_buffers(pa.binary(), len(first), [None, ends, raw])
            yield pa.RecordBatch.from_arrays(
                [c.take(pa.array(order)) for c in (batch.column("doc_id").take(doc), pa.array(piece["start"]),
                 pa.array(piece["length"]), sizes.take(doc), pa.array(piece["sequence_id"]), pa.array(piece["offset"]))]
                + [ids], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return tokens.join(pack(tokens, window), "row").select("doc_id", "n", "ids", "pieces").mapInArrow(
        cut, "doc_id LONG, start LONG, length LONG, doc_tokens LONG, sequence_id LONG, offset LONG, ids BINARY")
