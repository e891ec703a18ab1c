"""Matching by names against a comparison of all pairs.  The names are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest

from quarry.functions import text
from quarry.plans import prices


@pytest.fixture(scope="module")
def names():
    rng = random.Random(5)
    made = ["".join(rng.choices("abc ", k=rng.randint(0, 9))) for _ in range(60)]
    return sorted({(source, f"{name}-{i % 3}", name) for i, (name, source) in enumerate(itertools.product(made, "xyz")) if rng.random() < 0.6})


@pytest.fixture(scope="module")
def items(spark, names):
    rows = spark.createDataFrame(names, "source STRING, key STRING, name STRING")
    return rows.withColumn("grams", text.char_ngrams("name", 2)).checkpoint()


def _grams(name: str) -> set:
    padded = f" {name} "
    return {padded[i:i + 2] for i in range(len(padded) - 1)}


def _jaccard(a: str, b: str) -> float:
    return len(_grams(a) & _grams(b)) / len(_grams(a) | _grams(b))


def test_products_have_one_match_in_each_other_list(spark, small_dir):
    rows = prices.fuzzy_price_comparison(spark, small_dir).collect()
    assert rows and all(r["left_source"] < r["right_source"] for r in rows)
    sides = [(r["left_source"], r["left_key"], r["right_source"]) for r in rows] + [(r["right_source"], r["right_key"], r["left_source"]) for r in rows]
    assert len(set(sides)) == len(sides)
    for r in rows:
        low, high = sorted((r["left_price"], r["right_price"]))
        assert r["gap_pct"] == pytest.approx(100 * (high - low) / low)
