"""Periodic runs against a search by brute force.  All texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from quarry.llm.periodic_runs import agreement, collapse_runs, compress, periodic_runs, strongest_run

SCHEMA = "doc_id LONG, text STRING, runs INT, period INT"  # the last two clash with inner names


def _runs(words: list, shortest: int, times: int) -> list[tuple]:
    """Each maximal stretch on which words ``p`` apart agree, for the smallest ``p``."""
    found: dict = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(shortest, times * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def _repetitive(rng: np.random.Generator, n: int) -> np.ndarray:
    words = rng.integers(0, rng.integers(1, 6), n)
    for _ in range(3 if n > 3 else 0):
        start = int(rng.integers(0, n - 1))
        period = int(rng.integers(1, (n - start) // 3 + 2))
        for i in range(start + period, int(rng.integers(start, n)) + 1):
            words[i] = words[i - period]
    return words


def test_agreement_of_places_equals_a_walk_along_both():
    rng = np.random.default_rng(1)
    codes = np.concatenate([[90], _repetitive(rng, 400), [91]]).astype(np.int32)
    levels = compress(codes)
    assert len(levels[-1].symbols) < len(codes) / 3
    a, b = rng.integers(1, 401, 2000), rng.integers(1, 401, 2000)
    a, b = a[a != b], b[a != b]
    for step in (1, -1):
        for x, y, n in zip(a, b, agreement(levels, a, b, step)):
            here, there = codes[x:][:n] if step > 0 else codes[x - n + 1:x + 1], codes[y:][:n] if step > 0 else codes[y - n + 1:y + 1]
            assert (here == there).all() and codes[x + step * n] != codes[y + step * n]


def test_runs_equal_brute_force():
    rng, total = np.random.default_rng(3), 0
    for shortest, times in ((24, 3), (6, 3), (6, 2)) * 12:
        texts = [_repetitive(rng, int(n)) for n in rng.integers(0, 160, 6)]
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        expected = [(t, *run) for t, words in enumerate(texts) for run in _runs(list(words), shortest, times)]
        found = periodic_runs(np.concatenate(texts).astype(np.int32), starts, shortest, times)
        assert [tuple(r) for r in found.tolist()] == expected
        total += len(expected)
    assert total > 200


def test_texts_keep_one_period_of_each_run(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{c}" for c in _repetitive(rng, 200)) for _ in range(20)]
    texts += [None, "", " \n ", "one  two", "é\x1c " * 30000, " ".join(str(i % 4000) for i in range(13000)), texts[0]]
    rows = [(None if i == 3 else i % 25, t, 1, 1) for i, t in enumerate(texts)]
    expected = []
    for i, t, *_ in rows:
        words = (t or "").encode().split()
        if len(words) > 1000:
            p = len(set(words))
            runs = [(0, len(words), p)]
        else:
            runs = _runs(words, 24, 3)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected.append((i, runs, b" ".join(w for k, w in enumerate(words) if k not in dropped).decode(), best))
    found = collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumn("best", strongest_run()).collect()
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["text"], r["best"] and tuple(r["best"])) for r in found]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
