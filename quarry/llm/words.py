"""Words of whole texts as arrays: split, hashed and joined into n-grams.

Texts are split at ASCII white space inside Arrow, and every distinct word of a
slice is hashed once.  Work on words is therefore NumPy work on integer codes,
and a slice never holds more than a fixed number of bytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(20240).integers(1, 1 << 63, 256).astype(np.uint64)


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    A row is never cut: a single text above the limit is a slice of its own.
    """
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    cell = np.cumsum(size, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(cell)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(a, b - a)


@dataclass
class Words:
    """The words of some texts: word ``i`` is ``distinct[codes[i]]``.

    The words of text ``t`` are those at ``starts[t]`` to ``starts[t + 1]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, computed once per distinct word."""
        return word_hashes(self.distinct)[self.codes]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: its bytes' random values, weighted by position, then mixed."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    if not len(words) or data is None:
        return np.zeros(len(words), np.uint64)
    bounds = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    lengths = np.diff(bounds)
    text = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    starts = bounds[:-1] - bounds[0]
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _STEP | np.uint64(4), np.uint64), dtype=np.uint64)
    values = _BYTES[text] * powers[np.arange(len(text)) - np.repeat(starts, lengths)]
    out = np.zeros(len(words), np.uint64)
    if len(text):
        out[lengths > 0] = np.add.reduceat(values, starts[lengths > 0])
    return mix(out + lengths.astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words (runs without space or the characters 9 to 13) of each text; null is no text.

    ``lower`` changes the letters A-Z only.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(real)])[bounds]
    flat = flat.filter(pa.array(real))  # a new array: lower-casing a slice of one misreads its offsets
    coded = (pc.ascii_lower(flat) if lower else flat).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), starts.astype(np.int64), coded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(33))) * _M2
    return x ^ (x >> np.uint64(33))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position; shorter by ``n - 1``."""
    m = max(0, len(hashes) - n + 1)
    out = np.zeros(m, np.uint64)
    for i in range(n):
        out = mix(out + _STEP) + hashes[i:i + m] if n <= 4 else out * _STEP + hashes[i:i + m]
    return mix(out)


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
