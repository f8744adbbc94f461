"""Missing nouns, term pairs, agreement of clusterings, and stories as a whole, on made-up and stored news."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from storyloom.functions import text as tx
from storyloom.operators.network import keyword_network
from storyloom.plans import jobs

DAY = dt.date(2020, 5, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_nouns_match_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    particles = tx.PARTICLES + tx.CASES + tx.TOPICS + [a + b for a in tx.CASES for b in tx.TOPICS]
    used, holding = defaultdict(set), defaultdict(set)
    for r in jobs.clean_article_text(spark, folder).collect():
        for word in (r["plain"] or "").split():
            ends = [p for p in particles if word.endswith(p) and len(word) - len(p) >= 2]
            if ends and re.fullmatch("[가-힣]+", word):
                end = max(ends, key=len)
                used[word[: -len(end)]].add(end)
                holding[word[: -len(end)]].add(r["id"])
    known = {r["noun"] for r in jobs.load_noun_lexicon(spark, folder).collect()}
    expected = {(s, len(p), len(holding[s])) for s, p in used.items() if len(p) >= 3 and s not in known}
    assert {tuple(r) for r in jobs.find_missing_nouns(spark, folder).collect()} == expected


def test_terms_that_always_meet_are_tied(spark):
    rows = [(1, "aa", 1), (1, "bb", 3), (2, "aa", 1), (2, "bb", 1), (3, "cc", 1), (4, "cc", 2)]
    counts = spark.createDataFrame(rows, "id long, term string, count long")
    n_docs = spark.createDataFrame([(4,)], "N long")
    rows = {tuple(r)[:4]: r["strength"] for r in keyword_network(counts, n_docs).collect()}
    assert set(rows) == {("aa", 1, "bb", 2), ("bb", 1, "aa", 2)}
    assert all(math.isclose(s, 8 * math.log(2)) for s in rows.values())
