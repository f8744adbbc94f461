"""Per-group k-means: fixed points per day, and the same answer on both paths."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storyloom.operators import features as fe
from storyloom.operators import kmeans as km
from storyloom.plans import jobs
from storyloom.sources import tables as tb


def _day_vectors(spark, folder):
    tagged = tb.scan_tagged(spark, folder).select("id", F.to_date("date").alias("day"), "nouns")
    arts = fe.by_article(tagged)
    weights = fe.l2_normalize(fe.term_counts(arts, by=["day"]), by=["day"])
    return arts, weights


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_clusters_are_fixed_points(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    result = jobs.daily_story_clusters(spark, folder).collect()
    _, weights = _day_vectors(spark, folder)
    vec = defaultdict(dict)
    for r in weights.collect():
        vec[r["id"]][r["term"]] = r["weight"]
    by_day = defaultdict(list)
    for r in result:
        by_day[r["day"]].append(r)
    assert len(result) == len({r["id"] for r in result})
    for rows in by_day.values():
        terms = sorted({t for r in rows for t in vec[r["id"]]})
        col = {t: j for j, t in enumerate(terms)}
        x = np.zeros((len(rows), max(len(terms), 1)))
        for i, r in enumerate(rows):
            for t, w in vec[r["id"]].items():
                x[i, col[t]] = w
        labels = np.array([r["cluster"] for r in rows])
        assert len(set(labels.tolist())) <= min(20, len(rows))
        centers = {c: x[labels == c].mean(axis=0) for c in set(labels.tolist())}
        for i, r in enumerate(rows):
            d = {c: np.linalg.norm(x[i] - m) for c, m in centers.items()}
            assert d[r["cluster"]] <= min(d.values()) + 1e-9
            assert r["distance"] == pytest.approx(d[r["cluster"]], abs=1e-6)


def test_in_task_and_distributed_paths_agree(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    arts, weights = _day_vectors(spark, folder)
    xv, dv = km.prepare_vectors(weights, arts.select("day", "id"), ["day"])
    seeds = km.first_seeds(dv, 5, ["day"])
    for metric, prune in ((km.EUCLIDEAN, None), (km.COSINE, None), (km.COSINE, 0.05)):
        in_task = km.kmeans_in_groups(xv, dv, seeds, ["day"], metric, 50, prune=prune).collect()
        rounds = km.kmeans_in_groups(xv, dv, seeds, ["day"], metric, 50, max_cells=0,
                                     prune=prune).collect()
        a = {r["id"]: (r["day"], r["cluster"], r["distance"]) for r in in_task}
        b = {r["id"]: (r["day"], r["cluster"], r["distance"]) for r in rounds}
        assert a.keys() == b.keys()
        for key, (day, cluster, distance) in a.items():
            assert (day, cluster) == b[key][:2]
            assert distance == pytest.approx(b[key][2], abs=1e-6)


def test_more_rounds_store_no_more_tables(spark, monkeypatch):
    # Numbers on a line, as unit vectors of growing angle, whose clusters move slowly.
    angle = np.linspace(0, np.pi / 2, 60)
    rows = [(0, i, t, float(w)) for i, a in enumerate(angle) for t, w in (("x", np.cos(a)), ("y", np.sin(a)))]
    x = spark.createDataFrame(rows, "g int, id long, term string, weight double")
    xv, dv = km.prepare_vectors(x, x.select("g", "id").distinct(), ["g"])
    seeds = km.first_seeds(dv, 3, ["g"])
    stored, store = [], km.materialize
    monkeypatch.setattr(km, "materialize", lambda df, name: stored.append(name) or store(df, name))
    moved, counts = [], []
    for rounds in (1, 6):
        stored.clear()
        found = km.kmeans_in_groups(xv, dv, seeds, ["g"], km.EUCLIDEAN, rounds, max_cells=0)
        moved.append({r["id"]: r["cluster"] for r in found.collect()})
        counts.append(len(stored))
    assert moved[0] != moved[1]
    assert counts[0] == counts[1]


def _vectors_of_articles(n: int, n_terms: int, k: int):
    """Random unit vectors of five terms each, and ``k`` of them as centroids."""
    rng = np.random.default_rng(5)
    codes = np.concatenate([np.sort(rng.choice(n_terms, 5, replace=False)) for _ in range(n)])
    weights = rng.random((n, 5)) + 0.1
    weights = (weights / np.linalg.norm(weights, axis=1, keepdims=True)).ravel()
    x = np.zeros((n, n_terms))
    x[np.repeat(np.arange(n), 5), codes] = weights
    return np.arange(0, 5 * n + 1, 5), codes, weights, x, x[:k].T.copy()


@pytest.mark.parametrize("metric", [km.EUCLIDEAN, km.COSINE])
def test_rounds_measure_only_clusters_that_may_win(monkeypatch, metric):
    n, k = 600, 60
    starts, codes, weights, x, seeds = _vectors_of_articles(n, 40, k)
    measured, ranking = [], km._ranking
    monkeypatch.setattr(km, "_ranking", lambda dots, *rest: measured.append(dots.size) or ranking(dots, *rest))
    labels, centroids = km._rounds(starts, codes, weights, seeds.copy(), metric, 300, None)
    monkeypatch.undo()
    expected, now, rounds = None, seeds, 0
    while True:
        new = km._nearest(starts, codes, weights, now, metric)
        rounds += 1
        if expected is not None and (new == expected).all():
            break
        expected = new
        members = np.eye(k)[new]
        now = km._centroids(x.T @ members, members.sum(axis=0), now, metric, None)
    assert (labels == expected).all()
    assert np.allclose(centroids, now)
    assert rounds > 4 and sum(measured) < n * k * rounds / 2


def test_rounds_end_where_no_cluster_may_win():
    # Two articles without a common term, each a cluster from the start.
    for metric in (km.EUCLIDEAN, km.COSINE):
        labels, centroids = km._rounds(np.arange(3), np.arange(2), np.ones(2), np.eye(2), metric, 300, None)
        assert labels.tolist() == [0, 1] and (centroids == np.eye(2)).all()


def test_weights_of_articles_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def weight(term):
        computed.add(1)
        return 0.6 if term == "a" else 0.8

    x = spark.createDataFrame([(i, t) for i in range(50) for t in "ab"], "id long, term string")
    x = x.withColumn("weight", weight.asNondeterministic()("term"))
    xv, dv = km.prepare_vectors(x, spark.range(60), [])
    assert xv.count() == 100
    assert sorted(round(r["nx"], 9) for r in dv.collect()) == [0.0] * 10 + [1.0] * 50
    assert computed.value == 100


def test_blocks_of_articles_get_the_same_nearest_centroids(spark):
    x = spark.range(40).select(
        (F.col("id") % 2).cast("int").alias("g"), "id", F.explode(F.array(*[
            F.struct((F.col("id") * m % 7).cast("string").alias("term"), F.lit(w).alias("weight")) for m, w in ((0, 0.6), (3, 0.8))
        ])).alias("v")).select("g", "id", "v.*").where("id % 7 != 0")
    docs = spark.range(42).select((F.col("id") % 2).cast("int").alias("g"), "id")
    centroids = spark.createDataFrame([(0, 1, "3", 1.0), (0, 4, "0", 0.5), (0, 4, "5", 0.5)],
                                      "g int, cluster int, term string, weight double")
    clusters = spark.createDataFrame([(0, 1), (0, 4), (0, 6)], "g int, cluster int")
    xv, dv = km.prepare_vectors(x, docs, ["g"])
    expected = {r["id"]: (r["cluster"], round(r["distance"], 6))
                for r in km.assign(xv, dv, centroids, clusters, ["g"], km.EUCLIDEAN).collect()}
    got = km.nearest_centroids(x, docs, centroids, clusters, ["g"], block=4).collect()
    assert {r["id"] for r in got} == set(range(42)) and len(got) == 42
    # The second group has no centroids.
    assert all(r["cluster"] is None and r["distance"] is None for r in got if r["g"] == 1)
    assert {r["id"]: (r["cluster"], round(r["distance"], 6)) for r in got if r["g"] == 0} == expected


def test_stored_weights_do_not_pass_through_the_driver(spark):
    x = spark.range(30).select(F.lit(0).alias("g"), "id", (F.col("id") % 5).cast("string").alias("term"), F.lit(1.0).alias("weight"))
    xv, dv = km.prepare_vectors(x, x.select("g", "id"), ["g"])
    assert xv.count() == dv.count() == 30
    found = km.kmeans_in_groups(xv, dv, km.first_seeds(dv, 3, ["g"]), ["g"])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(found.collect()) == 30
    sent, depth = [], None
    for line in plan.splitlines():
        at = len(line) - len(line.lstrip(" :+-*()0123456789"))
        if depth is not None and at <= depth:
            depth = None
        if depth is None and "BroadcastExchange" in line:
            depth = at
        if depth is not None:
            sent.append(line)
    assert sent and not any(" weight#" in line or "[weight#" in line for line in sent)
