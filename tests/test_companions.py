"""Products bought together, and titles recommended from ratings."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from quarry.operators import pairs
from quarry.plans import recommendations


@pytest.mark.parametrize("block", [2, 3, 2048])
def test_counts_over_blocks_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(pairs, "BLOCK_ITEMS", block)
    monkeypatch.setattr(pairs, "CELL_ROWS", 8)
    rng = np.random.default_rng(3)
    baskets = {g: set(rng.choice(list("abcdefgh"), rng.integers(1, 8)).tolist()) for g in range(20)}
    rows = [(g, i) for g, items in baskets.items() for i in [*items, *items]] + [(None, "a"), (1, None)]
    together = Counter(p for items in baskets.values() for p in permutations(items, 2))
    total = Counter(i for items in baskets.values() for i in items)
    found = pairs.counted_together(spark.createDataFrame(rows, "g long, i string"), "g", "i").collect()
    assert {(r.item, r.companion): (r.together, r.total) for r in found} == {p: (n, total[p[0]]) for p, n in together.items()}
    assert len(found) == len(together)


def test_no_rows(spark):
    assert pairs.counted_together(spark.createDataFrame([], "g long, i string"), "g", "i").count() == 0
    empty = spark.createDataFrame([], "userId long, movieId long, rating float, timestamp long")
    assert recommendations.recommended_titles(empty, empty)[0].count() == 0


def test_best_open_titles_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK_ROWS", 4)
    rng = np.random.default_rng(5)
    users, titles = rng.integers(-3, 4, (9, 2)).astype(float), rng.integers(-3, 4, (11, 2)).astype(float)
    rated = {(u, t) for u in range(9) for t in range(11) if rng.random() < 0.4} | {(0, t) for t in range(11)}
    found = recommendations.best_open_titles(
        spark.createDataFrame([(u, v.tolist()) for u, v in enumerate(users)], "userId long, taste array<double>"),
        spark.createDataFrame([(100 + t, t, v.tolist()) for t, v in enumerate(titles)], "movieId long, title int, taste array<double>"),
        spark.createDataFrame(sorted(rated), "userId long, title int"), 3).collect()
    expected = {}
    for u in range(9):
        best = sorted((-float(users[u] @ titles[t]), 100 + t) for t in range(11) if (u, t) not in rated)[:3]
        expected |= {(u, rank): (title, -score) for rank, (score, title) in enumerate(best, 1)}
    assert {(r.userId, r.rank): (r.movieId, r.predicted_rating) for r in found} == expected
