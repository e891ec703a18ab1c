"""Token ids of whole texts with a word-bounded tokenizer.

The tokenizers used here never join characters across white space, so a text's
ids are the ids of its words in turn.  Each distinct word is encoded once per
Python worker and kept in a table of bounded size; texts are then put together
by array look-ups.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from quarry.llm.words import gather_ranges, split_words, word_hashes

#: Words a worker remembers (about 25 bytes each); later new words are encoded again when met.
REMEMBERED_WORDS = 4_000_000
#: Words encoded in one call, and what stands between them.
GROUP, MARK = 100, "~"


def default_tokenizer() -> str:
    """The word-level vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts word by word; see the module's docstring."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel units
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids.

        Many words go into one call, with a mark between them that is one token of
        its own; words that hold the mark themselves are encoded alone.
        """
        marked = np.fromiter((MARK in w for w in words), bool, len(words))
        joined = [f" {MARK} ".join("" if m else w for w, m in zip(words[i:i + GROUP], marked[i:i + GROUP]))
                  for i in range(0, len(words), GROUP)]
        found = [np.array(e.ids, np.int32)
                 for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        end = np.array([self.mark], np.int32)
        ids = np.concatenate([x for ids in found for x in (ids, end)]) if found else end[:0]
        ends = np.flatnonzero(ids == self.mark)
        lengths = np.diff(ends, prepend=-1) - 1
        ids = ids[ids != self.mark]
        if marked.any():
            alone = self.tokenizer.encode_batch_fast([w for w, m in zip(words, marked) if m], add_special_tokens=False)
            at = np.cumsum(lengths)[marked]
            lengths[marked] = [len(e.ids) for e in alone]
            ids = np.insert(ids, np.repeat(at, lengths[marked]), [i for e in alone for i in e.ids])
        return lengths.astype(np.int32), ids

    def _entries(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and length of each word's ids in the returned array of ids."""
        keys = word_hashes(words)
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        new = np.flatnonzero(~known)
        lengths, starts = np.zeros(len(keys), np.int32), np.zeros(len(keys), np.int64)
        lengths[known], starts[known] = self.lengths[at[known]], self.starts[at[known]]
        ids = self.ids
        if len(new):
            lengths[new], fresh = self._encode(words.take(pa.array(new)).to_pylist())
            starts[new] = len(ids) + np.cumsum(lengths[new]) - lengths[new]
            ids = np.concatenate([ids, fresh])
            if len(self.keys) + len(new) <= REMEMBERED_WORDS:
                order = np.argsort(keys[new])
                where = np.searchsorted(self.keys, keys[new][order])
                self.keys = np.insert(self.keys, where, keys[new][order])
                self.starts = np.insert(self.starts, where, starts[new][order])
                self.lengths = np.insert(self.lengths, where, lengths[new][order])
                self.ids = ids
        return starts, lengths, ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the number of ids of each text."""
        words = split_words(texts)
        starts, lengths, ids = self._entries(words.distinct)
        per_word = lengths[words.codes]
        flat = ids[gather_ranges(starts[words.codes], per_word)]
        bounds = np.concatenate([[0], np.cumsum(per_word, dtype=np.int64)])[words.starts]
        counts = np.diff(bounds) + 1
        out = np.full(int(counts.sum()), end_id, np.int32)
        keep = np.ones(len(out), bool)
        keep[np.cumsum(counts) - 1] = False
        out[keep] = flat
        return out, counts


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, which remembers words across tasks."""
    return WordEncoder(path)
