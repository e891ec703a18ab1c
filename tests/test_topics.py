"""Topic models: every recipe counts in every pass, and all topic counts learn in the same passes."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.operators import lda
from quarry.plans import topics


@pytest.fixture(scope="module")
def kitchen(spark, tmp_path_factory):
    """Recipes of two cuisines that share no ingredient; every list occurs several times."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        cuisine = ("north", "south")[i % 2]
        picked = sorted(rng.choice(8, 5, replace=False))
        rows += [(3 * i + j, cuisine, [f"{cuisine} {n}" for n in picked]) for j in range(3)]
    root = str(tmp_path_factory.mktemp("kitchen"))
    spark.createDataFrame(rows, "recipe_id long, cuisine string, ingredients array<string>").write.parquet(f"{root}/recipes.parquet")
    return root, rows


def test_recipes_with_the_same_terms_have_the_same_mixture(spark, kitchen):
    root, rows = kitchen
    found = {r["recipe_id"]: r["mixture"] for r in topics.recipe_topics(spark, root).collect()}
    assert set(found) == {r[0] for r in rows}
    by_terms = {}
    for i, _, terms in rows:
        assert len(found[i]) == topics.TOPICS and abs(sum(found[i]) - 1) < 1e-9
        assert np.allclose(by_terms.setdefault(tuple(terms), found[i]), found[i], rtol=0, atol=1e-9)


def test_topic_counts_share_their_passes(spark, kitchen):
    root, rows = kitchen
    context = spark.sparkContext
    context.setJobGroup("sweep", "topic counts")
    found = {r["k"]: r for r in topics.topic_count_sweep(spark, root).collect()}
    jobs = len(context.statusTracker().getJobIdsForGroup("sweep"))
    context.setJobGroup("others", "")
    assert jobs < 2 * topics.PASSES
    assert sorted(found) == list(topics.SWEEP)
    for r in found.values():
        assert math.isclose(r["perplexity"], math.exp(-r["log_likelihood"] / (5 * len(rows))))
    # two cuisines of eight ingredients each
    assert 8 < found[2]["perplexity"] < 12


def test_gamma_functions():
    x = np.array([0.1, 0.5, 1.0, 3.7, 50.0, 4000.0])
    assert np.allclose(lda.log_gamma(x), [math.lgamma(v) for v in x], atol=1e-9)
    assert np.allclose(lda.digamma(x + 1) - lda.digamma(x), 1 / x, atol=1e-9)
