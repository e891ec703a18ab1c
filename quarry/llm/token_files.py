"""Token-id shards compressed by a grammar, with random access to each document.

A shard holds the ids of consecutive documents.  Re-Pair replaces the most
frequent pairs of neighbouring ids by new symbols (nonterminals), again and
again, and stores the rules with their expansion lengths.  Any document, or any
range of ids of it, is then decoded without touching the rest of the shard.

Shards are rows of a Parquet table with a binary payload, so Spark commits them
as it commits any table: on any file system, once, whatever executors are lost.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder
from quarry.llm.words import slices

#: Replacement stops when no pair occurs this often in the shard, or a pass shortens it by less than this share.
MIN_PAIRS, MIN_GAIN = 16, 0.02
#: A pass makes half of the rules that still fit, or this many.
MIN_RULES = 2048
_HEAD = struct.Struct("<4sIIIIQ")
_TABLE_BITS = 20
SHARD_SCHEMA = "part INT, shard INT, before LONG, n_docs INT, n_ids LONG, payload BINARY"


def _slot(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    step = pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)
    return (pairs * step) >> pairs.dtype.type(bits - _TABLE_BITS)


def _frequent_pairs(pairs: np.ndarray, room: int) -> np.ndarray:
    """The most frequent pairs, at most ``room`` and one for each slot of the look-up table."""
    pairs = np.sort(pairs)
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    counts = np.diff(np.append(first, len(pairs)))
    often = counts >= MIN_PAIRS
    values, counts = pairs[first[often]], counts[often]
    values = values[np.argsort(-counts, kind="stable")]
    _, lead = np.unique(_slot(values), return_index=True)
    return values[np.sort(lead)][:room]


def compress(ids: np.ndarray, lengths: np.ndarray, vocabulary: int) -> bytes:
    """Re-Pair over one shard; ``lengths`` are the documents' numbers of ids.

    Pairs never reach over a document's end.  Each pass counts all pairs, makes
    rules for the frequent ones and replaces them from left to right.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)  # ends a document
    last[np.cumsum(lengths)[lengths > 0] - 1] = True
    rules: list[np.ndarray] = []
    passes: list[int] = []
    top = vocabulary
    # symbols stay two bytes wide where they can
    limit, wide = (1 << 16, np.uint32) if vocabulary < 1 << 16 else (1 << 31, np.uint64)
    half = wide(4 * wide(0).itemsize)
    while len(symbols) > 1 and top < limit:
        pairs = (symbols[:-1].astype(wide) << half) | symbols[1:].astype(wide)
        room = min(limit - top, max(MIN_RULES, (limit - top) // 2), 1 << (_TABLE_BITS - 4))
        chosen = _frequent_pairs(pairs[~last[:-1]], room)
        if not len(chosen):
            break
        table = np.full(1 << _TABLE_BITS, -1, np.int32)
        table[_slot(chosen)] = np.arange(len(chosen))
        rule = table[_slot(pairs)]
        at = np.flatnonzero((rule >= 0) & ~last[:-1])
        at = at[chosen[rule[at]] == pairs[at]]
        # of candidates that overlap, take every other one from the left
        new_run = np.concatenate([[True], np.diff(at) != 1])
        at = at[(at - at[new_run][np.cumsum(new_run) - 1]) % 2 == 0]
        rules.append(chosen)
        symbols[at] = top + rule[at]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        gain = len(at) / len(symbols)
        symbols, last = symbols[keep], last[keep]
        top += len(chosen)
        passes.append(len(chosen))
        if gain < MIN_GAIN:
            break
    flat = np.concatenate(rules) if rules else np.zeros(0, wide)
    left, right = (flat >> half).astype("<u4"), (flat & wide((1 << int(half)) - 1)).astype("<u4")
    ends = np.flatnonzero(last) + 1
    doc_ends = np.zeros(len(lengths), "<u4")
    doc_ends[lengths > 0] = ends
    doc_ends = np.maximum.accumulate(doc_ends)
    expansion = np.ones(top, np.int64)
    first = vocabulary
    for n in passes:
        part = slice(first - vocabulary, first - vocabulary + n)
        expansion[first:first + n] = expansion[left[part]] + expansion[right[part]]
        first += n
    width = "<u2" if top <= 1 << 16 else "<u4"
    head = _HEAD.pack(b"RPR1", vocabulary, len(flat), len(passes), len(lengths), len(symbols))
    return b"".join([head, np.array(passes, "<u4").tobytes(), left.tobytes(), right.tobytes(),
                     expansion[vocabulary:].astype("<u4").tobytes(), lengths.astype("<u4").tobytes(),
                     doc_ends.astype("<u4").tobytes(), symbols.astype(width).tobytes()])


class Shard:
    """A compressed shard, opened for reading."""

    def __init__(self, payload: bytes):
        magic, self.vocabulary, n_rules, n_passes, n_docs, n_symbols = _HEAD.unpack_from(payload)
        if magic != b"RPR1":
            raise ValueError("not a token shard")
        at = _HEAD.size

        def take(n: int, kind: str = "<u4") -> np.ndarray:
            nonlocal at
            out = np.frombuffer(payload, kind, n, at)
            at += out.nbytes
            return out

        self.passes = take(n_passes)
        self.left, self.right, self.expansion = take(n_rules), take(n_rules), take(n_rules)
        self.lengths, self.doc_ends = take(n_docs), take(n_docs)
        self.symbols = take(n_symbols, "<u2" if self.vocabulary + n_rules <= 1 << 16 else "<u4")

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """Undo the passes, the last one first."""
        out = symbols.astype(np.int64)
        first = self.vocabulary + int(self.passes.sum())
        for n in self.passes[::-1].tolist():
            first -= n
            made = out >= first
            where = np.cumsum(made + 1) - made - 1
            rule = out[made] - self.vocabulary
            wide = np.empty(len(out) + int(made.sum()), np.int64)
            wide[where] = out
            wide[where[made]], wide[where[made] + 1] = self.left[rule], self.right[rule]
            out = wide
        return out

    def all_ids(self) -> np.ndarray:
        return self._expand(self.symbols)

    def document(self, k: int, start: int = 0, length: int | None = None) -> np.ndarray:
        """Ids ``start .. start + length`` of document ``k``; only the symbols that cover them are expanded."""
        symbols = self.symbols[self.doc_ends[k - 1] if k else 0:self.doc_ends[k]].astype(np.int64)
        stop = int(self.lengths[k]) if length is None else min(int(self.lengths[k]), start + length)
        size = np.ones(len(symbols), np.int64)
        made = symbols >= self.vocabulary
        size[made] = self.expansion[symbols[made] - self.vocabulary]
        ends = np.cumsum(size)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[a - 1]) if a else 0
        return self._expand(symbols[a:b])[start - skipped:stop - skipped]


def _payload(ids: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray, vocabulary: int) -> bytes:
    return struct.pack("<I", len(doc_ids)) + doc_ids.astype("<i8").tobytes() + compress(ids, lengths, vocabulary)


def open_shard(payload: bytes) -> tuple[np.ndarray, Shard]:
    """The documents' ids and the shard of one row's payload."""
    (n,) = struct.unpack_from("<I", payload)
    return np.frombuffer(payload, "<i8", n, 4), Shard(payload[4 + 8 * n:])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, vocabulary: int = 49408) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and has the end
    id alone, and rows without ``doc_id`` have no place in the order and are left
    out.  Rows are dealt by ranges of ``doc_id``, so one task writes the shards of
    one range, each from about 8 MB of text.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for rows in slices(batch):
                ids, lengths = encoder(tokenizer).encode(rows.column("text"), end_id)
                keys = rows.column("doc_id").to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                    "before": pa.array([before], pa.int64()), "n_docs": pa.array([len(keys)], pa.int32()),
                    "n_ids": pa.array([len(ids)], pa.int64()),
                    "payload": pa.array([_payload(ids, lengths, keys, vocabulary)], pa.binary())})
                shard, before = shard + 1, before + len(ids)

    (docs.select("doc_id", "text").where("doc_id IS NOT NULL")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "none").parquet(path))


def read_token_files(df: DataFrame) -> DataFrame:
    """One row for each document of a table of shards, from the decoded ids.

    Columns: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    # one row for each written range, so this window sees as many rows as there were tasks
    parts = df.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, before, payload in zip(*(batch.column(c).to_pylist() for c in ("base", "before", "payload"))):
                doc_ids, shard = open_shard(payload)
                lengths = shard.lengths.astype(np.int64)
                starts = np.cumsum(lengths) - lengths
                ends = pa.py_buffer(np.append(0, 4 * np.cumsum(lengths)).astype(np.int32))
                ids = pa.Array.from_buffers(
                    pa.binary(), len(lengths), [None, ends, pa.py_buffer(shard.all_ids().astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(base + before + starts), ids], ["doc_id", "start", "ids"])

    return (df.join(F.broadcast(parts), "part").select("base", "before", "payload")
            .mapInArrow(documents, "doc_id LONG, start LONG, ids BINARY"))
