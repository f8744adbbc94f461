"""Everything that describes a day's clusters, against plain Python on made-up articles."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from math import sqrt

import pytest

from storyloom.operators import kmeans as km
from storyloom.operators import summary as su
from storyloom.plans import summarize as sm

SCHEMA = "id long, date timestamp_ntz, title string, nouns string"


def _articles():
    rng = random.Random(6)
    words = [f"w{i:02}" for i in range(25)]
    start = dt.datetime(2020, 5, 1)
    rows = []
    for i in range(60):
        topic = words[i % 5 * 5 : i % 5 * 5 + 5]
        nouns = " ".join(rng.choices(topic, k=rng.randint(1, 12)) + rng.choices(words, k=2))
        rows.append((i * 3, start + dt.timedelta(hours=rng.randint(0, 5)), f"title {i}", nouns))
    return rows + [(500, start, None, None), (501, start, "empty", ""), (502, start, "short", "a b")]


@pytest.fixture(scope="module")
def day(spark):
    """Articles by id, clusters by id, token counts and unit vectors by id, and their tables."""
    rows = _articles()
    corpus = sm.build_corpus(spark.createDataFrame(rows, SCHEMA))
    clustering = sm.cluster_fixed_seeds(corpus, 6)
    cluster = {r["id"]: r["cluster"] for r in clustering.assignments.collect()}
    counts = {r[0]: Counter(t for t in (r[3] or "").split() if len(t) > 1) for r in rows}
    vectors = {i: {t: n / sqrt(sum(m * m for m in c.values())) for t, n in c.items()} for i, c in counts.items()}
    return {r[0]: r for r in rows}, cluster, counts, vectors, corpus, clustering


def _sums(cluster, vectors):
    sums = defaultdict(Counter)
    for i, vector in vectors.items():
        for term, weight in vector.items():
            sums[cluster[i]][term] += weight
    return sums


def _top(terms):
    return [t for t, _ in sorted(terms.items(), key=lambda e: (-round(e[1], 9), e[0]))[:5]]


def test_sizes_counts_and_centroids(day):
    rows, cluster, counts, vectors, corpus, clustering = day
    sizes = Counter(cluster.values())
    assert set(cluster) == set(rows)
    got = {r["cluster"]: r["n_articles"] for r in su.cluster_sizes(clustering.assignments).collect()}
    assert got == {**sizes, None: len(rows)}
    got = {(r["cluster"], r["term"]): r["count"] for r in su.cluster_term_counts(corpus.counts, clustering.assignments).collect()}
    assert got == {(c, t): n for c, terms in _sums(cluster, counts).items() for t, n in terms.items()}
    got = {(r["cluster"], r["term"]): (r["weight"], r["n_members"]) for r in su.cluster_centroids(corpus.xv, clustering.assignments).collect()}
    want = {(c, t): (w / sizes[c], sizes[c]) for c, terms in _sums(cluster, vectors).items() for t, w in terms.items()}
    assert got.keys() == want.keys()
    assert all(got[k] == (pytest.approx(want[k][0]), want[k][1]) for k in want)


def test_summary_has_labels_distances_and_members(day):
    rows, cluster, counts, vectors, corpus, clustering = day
    keywords = {c: " ".join(_top(terms)) for c, terms in _sums(cluster, counts).items()}
    sums = _sums(cluster, vectors)
    topics = {c: " ".join(_top(terms)) for c, terms in sums.items()}
    sizes = Counter(cluster.values())
    summary = {r["id"]: r for r in sm.summarize_news(corpus, 6).collect()}
    assert set(summary) == set(rows)
    for i, r in summary.items():
        c = cluster[i]
        mean = {t: w / sizes[c] for t, w in sums[c].items()}
        apart = sqrt(sum((vectors[i].get(t, 0) - w) ** 2 for t, w in mean.items()))
        assert (r["date"], r["title"], r["cluster"]) == (*rows[i][1:3], c)
        assert (r["keywords"], r["topic"]) == (keywords.get(c, ""), topics.get(c, ""))
        assert r["distance"] == pytest.approx(apart, abs=1e-7)
    terms = {(r["cluster"], r["rank"]): (r["term"], r["weight"]) for r in su.topic_terms(corpus.weights, clustering.assignments).collect()}
    want = {(c, i): (t, pytest.approx(s[t])) for c, s in sums.items() for i, t in enumerate(_top(s), 1)}
    assert terms == want


def test_members_are_ranked_newest_first(day):
    rows, cluster, _, _, corpus, clustering = day
    got = {r["id"]: (r["cluster"], r["rank"]) for r in su.rank_members(corpus.articles, clustering.assignments).collect()}
    want = {}
    for c in set(cluster.values()):
        members = sorted((i for i in rows if cluster[i] == c), key=lambda i: (rows[i][1], i), reverse=True)
        want |= {i: (c, rank) for rank, i in enumerate(members, 1)}
    assert got == want
    chosen = su.cluster_members(corpus.articles, clustering.assignments, 0).collect()
    assert {tuple(r) for r in chosen} == {rows[i][:3] for i in rows if cluster[i] == 0}


def test_dissimilar_seeds_are_unlike_each_other(day):
    _, _, _, vectors, corpus, _ = day
    seeds = [r["id"] for r in km.dissimilar_seeds(corpus.xv, corpus.dv, 4, 0.5).orderBy("cluster").collect()]
    assert len(set(seeds)) == 4 and all(vectors[i] for i in seeds)
    for a in seeds:
        for b in seeds:
            assert a == b or sum(w * vectors[b].get(t, 0) for t, w in vectors[a].items()) <= 0.5
