"""Daily stories: hand-worked coverage, rising terms and digests, and laws on whole tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from storyloom.plans import jobs

DAY = date(2020, 5, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_emerging_terms_match_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    terms = defaultdict(set)
    for r in jobs.tokenize_nouns(spark, folder).collect():
        terms[r["id"]].add(r["token"])
    articles, holding = Counter(), defaultdict(Counter)
    for r in jobs._dated(spark, folder).collect():
        articles[r["day"]] += 1
        holding[r["day"]].update(terms[r["id"]])
    expected = []
    for day, n in articles.items():
        week = [day - timedelta(days=i) for i in range(1, 8)]
        before = sum(articles[d] for d in week)
        if not before:
            continue
        seen = Counter()
        for d in week:
            seen.update(holding.get(d, {}))
        rises = [(Fraction(seen[t], before) - Fraction(c, n), t) for t, c in holding[day].items()]
        top = sorted(r for r in rises if r[0] < 0)[:10]
        expected += [
            (day, i, t, holding[day][t], holding[day][t] / n, seen[t] / before)
            for i, (_, t) in enumerate(top, 1)
        ]
    assert sorted(map(tuple, jobs.daily_emerging_terms(spark, folder).collect())) == sorted(expected)


def test_digest_and_coverage_hold_every_article(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    digest = jobs.daily_news_digest(spark, folder).collect()
    assert len({(r["day"], r["cluster"]) for r in digest}) == len(digest)
    assert sum(r["n_articles"] for r in digest) == jobs.prepare_daily_corpus(spark, folder).count()
    shares = defaultdict(float)
    for r in jobs.source_story_coverage(spark, folder).collect():
        shares[r["day"]] += r["article_share"]
        assert 1 <= r["n_stories"] <= min(r["n_articles"], r["day_stories"])
    assert np.allclose(list(shares.values()), 1)


def test_best_start_is_no_looser_than_fixed_seeds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    best = jobs.kmeans_best_of_ten(spark, folder).collect()
    fixed = jobs.kmeans_fixed_seeds(spark, folder).collect()
    assert sorted(r["id"] for r in best) == sorted(r["id"] for r in fixed)
    assert sum(r["distance"] ** 2 for r in best) <= sum(r["distance"] ** 2 for r in fixed)
