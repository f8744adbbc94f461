"""Spread-out starting articles: repeatable, never copies, and better than random ones."""

from __future__ import annotations

import numpy as np

from storyloom.operators.kmeans import prepare_vectors
from storyloom.operators.seeding import spread_seeds

SCHEMA = "id long, term string, weight double"


def _inputs(spark, rows, parts):
    x = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    docs = x.select("id").distinct().union(spark.createDataFrame([(-1,)], "id long"))
    return prepare_vectors(x, docs, [])


def _grouped_articles(rng, groups=20, size=50, words=20, length=100):
    counts = np.zeros((groups * size, groups * words))
    for i in range(groups * size):
        np.add.at(counts[i], rng.integers(0, words, length) + i // size * words, 1)
    return counts / np.sqrt((counts**2).sum(axis=1))[:, None]


def _inertia(x, starts):
    """Euclidean k-means to the end, from the given rows."""
    centres, labels = x[starts], None
    while True:
        d = (x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * x @ centres.T
        if labels is not None and (d.argmin(1) == labels).all():
            return d.min(1).sum()
        labels = d.argmin(1)
        centres = np.stack([x[labels == c].mean(0) if (labels == c).any() else centres[c] for c in range(len(centres))])


def test_starts_give_tighter_clusters_than_random_articles(spark):
    rng = np.random.default_rng(0)
    x = _grouped_articles(rng)
    rows = [(int(i), f"w{j}", float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    xv, dv = _inputs(spark, rows, 3)
    spread = [spread_seeds(xv, dv, 20, seed).toPandas().sort_values("cluster") for seed in range(5)]
    assert all(list(s["cluster"]) == list(range(20)) and s["id"].nunique() == 20 for s in spread)
    assert len({tuple(s["id"]) for s in spread}) > 1
    mine = np.median([_inertia(x, s["id"].to_numpy()) for s in spread])
    random = np.median([_inertia(x, rng.choice(len(x), 20, replace=False)) for _ in range(20)])
    assert mine < random
    again = spread_seeds(*_inputs(spark, rows[::-1], 5), 20, 3).toPandas().sort_values("cluster")
    assert list(again["id"]) == list(spread[3]["id"])


def test_copies_share_one_start(spark):
    rows = [(i, f"w{i % 7}", 1.0) for i in range(60)]
    xv, dv = _inputs(spark, rows, 2)
    found = spread_seeds(xv, dv, 20).collect()
    assert sorted(r["id"] % 7 for r in found) == list(range(7))
    assert sorted(r["cluster"] for r in found) == list(range(7))
    assert spread_seeds(xv.limit(0), dv.filter("nx = 0"), 20).count() == 0
