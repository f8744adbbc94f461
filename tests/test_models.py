"""Clustering, scoring and projection jobs against dense NumPy versions.

The NumPy versions below rebuild the day's vectors from the Parquet file
with the same token rule and run the textbook algorithms on a dense matrix,
which is exact at test sizes and independent of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from storyloom.plans import jobs

TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")
DAY = dt.datetime(2020, 5, 1)
TIE = 1e-9


def day_matrix(folder: str):
    """ids (ascending), terms and the L2-normalized count matrix of the day."""
    t = pq.read_table(os.path.join(folder, "tagged_news.parquet"), columns=["id", "date", "nouns"])
    rows = [
        (r["id"], r["nouns"])
        for r in t.to_pylist()
        if DAY <= r["date"] < DAY + dt.timedelta(days=1)
    ]
    rows.sort()
    docs = [TOKEN.findall((n or "").lower()) for _, n in rows]
    terms = sorted({w for d in docs for w in d})
    col = {w: j for j, w in enumerate(terms)}
    x = np.zeros((len(rows), len(terms)))
    for i, d in enumerate(docs):
        for w in d:
            x[i, col[w]] += 1
    norms = np.linalg.norm(x, axis=1)
    x[norms > 0] /= norms[norms > 0, None]
    return np.array([i for i, _ in rows]), terms, x


def nearest(scores: np.ndarray, smaller_is_better: bool) -> np.ndarray:
    """Index of the best column per row; values within TIE count as equal, lowest wins."""
    best = scores.min(axis=1) if smaller_is_better else scores.max(axis=1)
    close = np.abs(scores - best[:, None]) <= TIE
    return close.argmax(axis=1)


def lloyd(x: np.ndarray, k: int, metric: str, max_rounds: int = 300):
    seeds = [i for i in range(len(x)) if np.any(x[i] != 0)][:k]
    c = x[seeds].copy()
    labels = None
    for _ in range(max_rounds):
        if metric == "euclidean":
            d = np.sqrt(np.maximum(((x[:, None, :] - c[None, :, :]) ** 2).sum(-1), 0))
            new = nearest(d, True)
        else:
            new = nearest(x @ c.T, False)
        if labels is not None and np.array_equal(new, labels):
            break
        labels = new
        for j in range(k):
            members = x[labels == j]
            if len(members) == 0:
                continue
            if metric == "euclidean":
                c[j] = members.mean(axis=0)
            else:
                s = members.sum(axis=0)
                n = np.linalg.norm(s)
                if n > 0:
                    c[j] = s / n
    if metric == "euclidean":
        dist = np.linalg.norm(x - c[labels], axis=1)
    else:
        dist = 1 - (x * c[labels]).sum(axis=1)
    return labels, dist


def silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(np.maximum(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1), 0))
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("metric,job", [
    ("euclidean", jobs.kmeans_fixed_seeds),
    ("cosine", jobs.spherical_kmeans_fixed_seeds),
])
def test_fixed_seed_kmeans_matches_dense_lloyd(spark, folder, metric, job):
    ids, _, x = day_matrix(folder)
    labels, dist = lloyd(x, 20, metric)
    got = {r["id"]: (r["cluster"], r["distance"]) for r in job(spark, folder).collect()}
    assert sorted(got) == sorted(ids.tolist())
    for i, ident in enumerate(ids.tolist()):
        assert got[ident][0] == labels[i]
        assert got[ident][1] == pytest.approx(dist[i], abs=1e-6)


def test_inertia_and_silhouette_match_dense(spark, folder):
    ids, _, x = day_matrix(folder)
    labels, dist = lloyd(x, 20, "euclidean")
    inertia = jobs.clustering_inertia(spark, folder).first()
    assert inertia["euclidean"] == pytest.approx(float((dist ** 2).sum()), abs=1e-6)
    assert inertia["n_articles"] == len(ids)
    sil = jobs.silhouette_exact(spark, folder).first()
    assert sil["silhouette"] == pytest.approx(silhouette(x, labels), abs=1e-6)
    assert sil["n_clusters"] == len(set(labels.tolist()))


def test_pca_matches_dense_svd(spark, folder):
    ids, terms, x = day_matrix(folder)
    centered = x - x.mean(axis=0)
    _, s, vt = np.linalg.svd(centered, full_matrices=False)
    v = vt[:3].T.copy()
    for j in range(3):
        mags = np.round(np.abs(v[:, j]), 12)
        top = min(np.flatnonzero(mags == mags.max()), key=lambda t: terms[t])
        if v[top, j] < 0:
            v[:, j] *= -1
    coords = centered @ v
    got = {r["id"]: (r["pc1"], r["pc2"], r["pc3"]) for r in jobs.pca_project(spark, folder).collect()}
    for i, ident in enumerate(ids.tolist()):
        assert got[ident] == pytest.approx(tuple(coords[i]), abs=1e-6)
    var = {r["component"]: r for r in jobs.pca_explained_variance(spark, folder).collect()}
    total = (centered ** 2).sum() / (len(x) - 1)
    for j in range(3):
        expected = s[j] ** 2 / (len(x) - 1)
        assert var[j + 1]["variance"] == pytest.approx(expected, rel=1e-6)
        assert var[j + 1]["ratio"] == pytest.approx(expected / total, rel=1e-6)
