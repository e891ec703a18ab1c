"""Repeated passages across and within documents, found by difference-cover anchors.

A passage of ``length`` words that occurs twice shares an aligned anchor: with a
difference cover modulo 13, any two positions have a common shift of at most 12
words that takes both to a cover position.  So only four of thirteen positions
are hashed, over the ``length - 12`` words from there.  Only windows around a
repeated anchor are then extended to their full length and compared, and every
window that starts earlier somewhere else loses its words.

Hashes travel packed, one row for each slice of text and bucket, and a hash is
sent once for each slice, so a passage that stands in a third of all documents
stays a short list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mix, ngram_hashes, slices, split_words

PERIOD = 13
#: Every difference modulo 13 is a difference of two of these.
COVER = (0, 1, 3, 9)
_ENTRY = "bucket INT, keys BINARY, docs BINARY, places BINARY"
_FOUND = "part INT, docs BINARY, places BINARY"


def one_text_per_id(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, spread by ``doc_id``; of several texts with one id the last in order stays.

    Later joins on ``doc_id`` need no further shuffle of the texts.
    """
    return docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("text").alias("text"))


def _to_documents(docs: np.ndarray, places: np.ndarray, parts: int) -> pa.Table:
    """Pack found places by the part that their document belongs to."""
    part = (mix(docs.astype(np.int64).view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(cuts))
    own = [order[cuts[k]:cuts[k + 1]] for k in used]
    return pa.table({"part": pa.array(used.astype(np.int32)), "docs": pa.array([docs[k].tobytes() for k in own], pa.binary()),
                     "places": pa.array([places[k].tobytes() for k in own], pa.binary())})


def _by_document(found: DataFrame) -> DataFrame:
    """One row for each document with all its places."""
    def gather(table: pa.Table) -> pa.Table:
        docs = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)
        places = np.frombuffer(b"".join(table["places"].to_pylist()), np.int32)
        order = np.argsort(docs, kind="stable")
        docs, places = docs[order], places[order]
        first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
        offsets = pa.array(np.append(first, len(docs)).astype(np.int32))
        return pa.table({"doc_id": docs[first], "at": pa.ListArray.from_arrays(offsets, pa.array(places))})

    return found.groupBy("part").applyInArrow(gather, "doc_id LONG, at ARRAY<INT>")


def _dealt(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack entries by bucket; the columns keep their order within each."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    parts = [order[cuts[b]:cuts[b + 1]] for b in used]
    columns = [pa.array([x[p].tobytes() for p in parts], pa.binary())
               for x in (keys, docs.astype(np.int64), places.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *columns], ["bucket", "keys", "docs", "places"])


def _located(words, doc_ids: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word: hash of ``span`` words from it, whether they fit in its text, its text's id and its place."""
    hashes, counts = words.hashes(), words.counts
    places = np.arange(len(hashes)) - np.repeat(words.starts[:-1], counts)
    grams = np.zeros(len(hashes), np.uint64)
    found = ngram_hashes(hashes, span)
    grams[:len(found)] = found
    return grams, places + span <= np.repeat(counts, counts), np.repeat(doc_ids, counts), places


def _repeated_anchors(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """``doc_id`` and the places of anchors that occur more than once anywhere."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                keys, fits, ids, places = _located(
                    split_words(rows.column("text")), rows.column("doc_id").to_numpy(), length - PERIOD + 1)
                chosen = fits & np.isin(places % PERIOD, COVER)
                keys, ids, places = keys[chosen], ids[chosen], places[chosen]
                _, first, at, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                again = n[at] > 1
                # every anchor goes out once; places known to repeat within the slice follow without keys
                yield _dealt(keys[first], ids[first], places[first], buckets)
                if again.any():
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array([int(keys[0] % np.uint64(buckets))], pa.int32()), "keys": pa.array([b""]),
                        "docs": pa.array([ids[again].tobytes()]), "places": pa.array([places[again].astype(np.int32).tobytes()])})

    def repeated(table: pa.Table) -> pa.Table:
        known, keys, ids, places = _unpack(table)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        return _to_documents(*(np.concatenate(x) for x in zip(known, (ids[again], places[again]))), buckets)

    return _by_document(docs.mapInArrow(anchors, _ENTRY).groupBy("bucket").applyInArrow(repeated, _FOUND))


def _unpack(table: pa.Table) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Entries that are settled (sent without keys), then keys, documents and places of the others."""
    keys, docs, places = (table[c].to_pylist() for c in ("keys", "docs", "places"))

    def joined(parts: list[bytes], kind: type, settled: bool) -> np.ndarray:
        return np.frombuffer(b"".join(p for p, k in zip(parts, keys) if (not k) == settled), kind)

    return ((joined(docs, np.int64, True), joined(places, np.int32, True)),
            np.frombuffer(b"".join(keys), np.uint64), joined(docs, np.int64, False), joined(places, np.int32, False))


def _repeated_windows(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """``doc_id`` and the starts of windows whose words also start earlier."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                # in order of id, so that a slice's first occurrence is its earliest
                rows = pa.Table.from_batches([rows]).sort_by("doc_id").combine_chunks().to_batches()[0]
                words = split_words(rows.column("text"))
                keys, fits, ids, places = _located(words, rows.column("doc_id").to_numpy(), length)
                anchors = rows.column("at")
                base = np.repeat(words.starts[:-1], anchors.value_lengths().to_numpy(zero_copy_only=False))
                near = np.zeros(len(keys) + 1, np.int64)  # windows from 12 words before an anchor up to it
                at = anchors.flatten().to_numpy(zero_copy_only=False)
                np.add.at(near, base + np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(near, base + at + 1, -1)
                chosen = fits & (np.cumsum(near)[:-1] > 0)
                keys, ids, places = keys[chosen], ids[chosen], places[chosen]
                if not len(keys):
                    continue
                _, first = np.unique(keys, return_index=True)
                later = np.ones(len(keys), bool)
                later[first] = False
                yield _dealt(keys[first], ids[first], places[first], buckets)
                if later.any():
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array([int(keys[0] % np.uint64(buckets))], pa.int32()), "keys": pa.array([b""]),
                        "docs": pa.array([ids[later].tobytes()]), "places": pa.array([places[later].astype(np.int32).tobytes()])})

    def later(table: pa.Table) -> pa.Table:
        known, keys, ids, places = _unpack(table)
        order = np.lexsort((places, ids, keys))
        again = np.zeros(len(keys), bool)
        again[order[1:][keys[order][1:] == keys[order][:-1]]] = True
        return _to_documents(*(np.concatenate(x) for x in zip(known, (ids[again], places[again]))), buckets)

    return _by_document(docs.mapInArrow(windows, _ENTRY).groupBy("bucket").applyInArrow(later, _FOUND))


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Take out each word covered by a window of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    document; windows are judged on the input.  Returns ``doc_id``, ``text`` (as it
    was, or the kept words joined by one space), ``n_words``, ``n_removed`` and
    ``kept_sha256`` of the kept words joined by one space.  Null and empty texts
    have no words.  Rows without ``doc_id`` are left out, and of several texts with
    one ``doc_id`` the last in order counts.
    """
    if length < PERIOD:
        raise ValueError(f"length must be {PERIOD} or more")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = one_text_per_id(docs)
    around = texts.join(_repeated_anchors(texts, length, buckets), "doc_id")
    repeated = _repeated_windows(around, length, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                out: list[tuple] = []
                for text, starts in zip(rows.column("text").to_pylist(), rows.column("at")):
                    words, removed = (text or "").encode().split(), 0
                    if starts.is_valid:
                        covered = np.zeros(len(words) + 1, np.int64)
                        places = starts.values.to_numpy()
                        np.add.at(covered, places, 1)
                        np.add.at(covered, places + length, -1)
                        kept = np.cumsum(covered)[:-1] == 0
                        removed = len(words) - int(kept.sum())
                        words = list(compress(words, kept))
                    joined = b" ".join(words)
                    out.append((joined.decode() if removed else text, len(words) + removed, removed,
                                hashlib.sha256(joined).hexdigest()))
                text, n, removed, digest = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(text, pa.string()), pa.array(n, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(digest, pa.string())],
                    ["doc_id", "text", "n_words", "n_removed", "kept_sha256"])

    return texts.join(repeated, "doc_id", "left").select("doc_id", "text", "at").mapInArrow(
        cut, "doc_id LONG, text STRING, n_words LONG, n_removed LONG, kept_sha256 STRING")
