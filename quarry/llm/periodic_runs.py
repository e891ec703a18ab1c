"""Runs of words that repeat with a period, found through a grammar of the text.

The words of some documents are compressed in turns: equal neighbours become one
block, then pairs of neighbours, one from each half of a random division of the
symbols, become one symbol.  Equal passages are compressed alike but for their
edges.  So two places are compared by climbing to the highest level on which they
agree and back down, one step for each level, whatever the length of what agrees.

A run with period ``p`` covers a place of a grid, on which word ``i`` equals word
``i + p``; extending both to either side gives the whole run.  The grids of all
periods together have about ``n log n`` places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import gather_ranges, slices, split_words

SLICE_BYTES = 4 << 20
PLACES = 1 << 21  # places of grids looked at together


@dataclass
class Level:
    """One level of the grammar: its symbols, each a block or a pair of the level below.

    ``first[k]`` is the place below at which symbol ``k`` starts, and ``parent[k]`` the
    place above of which it is part.
    """

    symbols: np.ndarray
    first: np.ndarray | None = None
    blocks: bool = False
    parent: np.ndarray | None = None


def _named(keys: np.ndarray, known: int) -> tuple[np.ndarray, int]:
    """A new symbol for each distinct rule, and how many symbols there are then."""
    coded = pa.array(keys).dictionary_encode()
    return coded.indices.to_numpy() + np.int32(known), known + len(coded.dictionary)


def compress(codes: np.ndarray, seed: int = 7) -> list[Level]:
    """The levels of the grammar, from the codes themselves up to a level without equal symbols."""
    rng = np.random.default_rng(seed)
    levels, known, blocks = [Level(codes.astype(np.int32))], int(codes.max(initial=-1)) + 1, True
    while True:
        symbols = levels[-1].symbols
        if len(symbols) < 2 or np.bincount(symbols).max() < 2:
            return levels
        starts = np.ones(len(symbols), bool)
        if blocks:
            np.not_equal(symbols[1:], symbols[:-1], out=starts[1:])
        else:
            left = rng.integers(0, 2, known, np.uint8).astype(bool)[symbols]
            starts[1:] = ~left[:-1] | left[1:]
        first = np.append(np.flatnonzero(starts), len(symbols)).astype(np.int32)
        size = np.diff(first)
        joined = np.flatnonzero(size > 1)
        if len(joined):
            above = symbols[first[:-1]]
            second = size[joined] if blocks else symbols[first[joined] + 1]
            above[joined], known = _named((above[joined].astype(np.int64) << 32) | second, known)
            levels[-1].parent = np.cumsum(starts, dtype=np.int32) - np.int32(1)
            levels.append(Level(above, first, blocks))
        blocks = not blocks


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from the places ``a`` and ``b`` on, to the right (``step`` 1) or left (-1).

    Each pair of places must meet an unequal pair before either end of the text.
    """
    who, p, q = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
    stopped = []
    for below, above in zip(levels, [*levels[1:], None]):
        same = below.symbols[p] == below.symbols[q]
        rest = [(who[~same], p[~same], q[~same])]
        who, p, q = who[same], p[same], q[same]
        if len(who):
            up_p, up_q = below.parent[p], below.parent[q]
            if step > 0:
                at_edge = (above.first[up_p] == p) & (above.first[up_q] == q)
                left_p, left_q = above.first[up_p + 1] - p, above.first[up_q + 1] - q
            else:
                at_edge = (above.first[up_p + 1] - 1 == p) & (above.first[up_q + 1] - 1 == q)
                left_p, left_q = p - above.first[up_p] + 1, q - above.first[up_q] + 1
            # equal symbols inside of blocks or pairs are passed first, up to the next edge
            ends = ~at_edge & (left_p != left_q)
            shared = np.minimum(left_p, left_q)[ends] * step
            rest.append((who[ends], p[ends] + shared, q[ends] + shared))
            passed = np.where(at_edge, 0, step)
            who, p, q = who[~ends], (up_p + passed)[~ends], (up_q + passed)[~ends]
        stopped.append([np.concatenate(x) for x in zip(*rest)])
        if not len(who):
            break
    who, p, q = stopped.pop()
    while stopped:
        level, below = levels[len(stopped)], levels[len(stopped) - 1]
        size = np.minimum(level.first[p + 1] - level.first[p], level.first[q + 1] - level.first[q]) if level.blocks else 1
        p, q = (level.first[x] if step > 0 else level.first[x + 1] - 1 for x in (p, q))
        passed = np.where(below.symbols[p] == below.symbols[q], size, 0) * step
        who, p, q = (np.concatenate(x) for x in zip((who, p + passed, q + passed), stopped.pop()))
    out = np.empty(len(a), np.int64)
    out[who] = (p - a[who]) * step
    return out


def _grids(starts: np.ndarray, counts: np.ndarray, shortest: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that each run of a text covers one of its period's places and the word a period on."""
    periods = np.where(counts >= shortest, counts // times, 0)
    text, period = np.repeat(np.arange(len(counts)), periods), gather_ranges(np.ones_like(periods), periods)
    stride = np.maximum(shortest - period, (times - 1) * period)
    places = (counts[text] - period - 1) // stride + 1
    cell = np.cumsum(places) // PLACES
    cuts = np.flatnonzero(np.diff(cell)) + 1
    for x, y in zip([0, *cuts], [*cuts, len(cell)]):
        nth = gather_ranges(np.zeros(y - x, np.int64), places[x:y])
        yield (np.repeat(starts[text[x:y]], places[x:y]) + nth * np.repeat(stride[x:y], places[x:y]),
               np.repeat(period[x:y], places[x:y]))


def periodic_runs(codes: np.ndarray, starts: np.ndarray, shortest: int = 24, times: int = 3) -> np.ndarray:
    """All runs of some texts, as rows ``text, start, length, period``, by text, start and period.

    The words of text ``t`` are ``codes[starts[t]:starts[t + 1]]``.  A run is a stretch
    with that smallest period, as long as ``shortest`` words and ``times`` periods at
    least, that no neighbouring word extends.
    """
    counts = np.diff(starts)
    # a code of its own before each text and at the end keeps runs inside of their text
    walls = starts + np.arange(len(starts))
    walled = np.zeros(len(codes) + len(starts), np.int32)
    walled[walls] = int(codes.max(initial=-1)) + 1 + np.arange(len(starts))
    is_word = np.ones(len(walled), bool)
    is_word[walls] = False
    walled[is_word] = codes
    levels = None
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _grids(walls[:-1] + 1, counts, shortest, times):
        same = walled[place] == walled[place + period]
        place, period = place[same], period[same]
        levels = levels or compress(walled)
        right = agreement(levels, place, place + period, 1)
        left = agreement(levels, place - 1, place + period - 1, -1)
        length = left + right + period
        fits = length >= np.maximum(shortest, times * period)
        found.append(np.unique(np.stack([place - left, length, period], 1)[fits], axis=0))
    start, length, period = np.unique(np.concatenate(found), axis=0).T
    # a stretch is found for multiples of its period too; the smallest comes first
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    text = np.searchsorted(walls, start) - 1
    runs = np.stack([text, start - walls[text] - 1, length, period], 1)
    return runs[np.lexsort((period, start))]


def collapse_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """Find the periodic runs of each text and keep one period of each.

    ``docs`` needs ``doc_id`` and ``text``.  Words are runs of anything but ASCII white
    space.  Returns ``doc_id``, ``runs`` (``start``, the word's number from 0, ``length``
    and ``period``, by start and period) and ``text``: the words that are not in any run
    past its first period, joined by one space.  Null and empty texts have no runs and
    an empty text.  Rows are independent of each other, so repeated ones come back
    repeated.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, limit=SLICE_BYTES):
                words = split_words(rows.column("text"))
                text, start, length, period = periodic_runs(words.codes, words.starts, shortest, times).T
                change = np.zeros(len(words.codes) + 1, np.int64)
                np.add.at(change, words.starts[text] + start + period, 1)
                np.add.at(change, words.starts[text] + start + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                offsets = np.concatenate([[0], np.cumsum(kept)])[words.starts]
                lists = pa.LargeListArray.from_arrays(offsets, words.distinct.take(pa.array(words.codes[kept])))
                spans = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(run))
                of_text = np.searchsorted(text, np.arange(len(words.starts))).astype(np.int32)
                joined = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(of_text, spans), joined], ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id LONG, runs ARRAY<STRUCT<start: LONG, length: LONG, period: LONG>>, text STRING")


def strongest_run(runs: str | Column = "runs") -> Column:
    """The run with most repeats (length over period); of equal ones the first, then the shortest period."""
    # doubles tell different quotients apart for texts of up to a hundred million words
    best = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length"))))
    return F.when(best.isNotNull(), F.struct((-best["col2"]).alias("start"), best["length"].alias("length"),
                                             (-best["col3"]).alias("period")))
