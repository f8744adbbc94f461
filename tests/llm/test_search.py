"""Ranked documents and nearest vectors, against brute force on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from pyspark.sql import functions as F

from storyloom.llm import lexical_search
from storyloom.llm.lexical_search import rank_documents
from storyloom.llm.vector_search import nearest_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return TERM.findall(lower)


def ranked(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = {key: Counter(terms_of(text)) for key, text in docs if terms_of(text)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        scores = []
        for key, tf in counts.items():
            m = 10 + 90 * sum(tf.values()) * n // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                for t in set(terms_of(text)) if t in tf
            ), key))
        best = [s for s in sorted(scores) if s[0] < 0][:k]
        found |= {(item, i + 1, key, -score) for i, (score, key) in enumerate(best)}
    return found


def made_up_documents() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcÉß7", k=rng.randint(1, 3))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(80)]
    texts += texts[:30] * 2 + [None, "", " ., ", "A_b-C\x7fd", "aa " * 40_000]
    return [(i * 7, text) for i, text in enumerate(texts)]


def test_ranks_match_brute_force_with_ties_and_small_tiles(spark, monkeypatch):
    docs = made_up_documents()
    items = [(i % 9, text) for i, (_, text) in enumerate(docs[:12])] + [(None, "aa b"), (77, None), (78, "zzz")]
    frames = (
        spark.createDataFrame([(k, t, 1, 2) for k, t in docs] + [(None, "aa", 1, 2)],
                              "doc_id long, text string, rank int, score int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    want = ranked(docs, items, 5)
    for block, tile in ((500_000, 4_096), (30, 7)):
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
        monkeypatch.setattr(lexical_search, "TILE_TERMS", tile)
        monkeypatch.setattr(lexical_search, "TILE_ITEMS", tile)
        got = rank_documents(frames[0], "doc_id", "text", frames[1], "item_id", "text", 5).collect()
        assert {tuple(row) for row in got} == want
        assert len(got) == sum(len(ranked(docs, [item], 5)) for item in items)


def test_no_documents_or_no_items_give_no_ranks(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    assert rank_documents(none, "doc_id", "text", some.toDF("item", "text"), "item", "text").count() == 0
    assert rank_documents(some, "doc_id", "text", none.toDF("item", "text"), "item", "text").count() == 0


def test_nearest_vectors_find_nine_of_ten_neighbours(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24))
    vectors = centres[rng.integers(0, 30, 3_000)] + 0.4 * rng.normal(size=(3_000, 24))
    vectors[100:1_000] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = nearest_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding",
        F.col("vec_id") % 50 == 0,
    ).toPandas()
    hits = 0
    for query in range(0, 3_000, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(3_000), distance))[:10]
        mine = found[found.query_id == query].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, 11))
        assert np.allclose(mine["score"], distance[mine["vec_id"]], atol=1e-12)
        assert list(mine["vec_id"]) == sorted(mine["vec_id"], key=lambda i: (distance[i], i))
        hits += len(set(want) & set(mine["vec_id"]))
    assert hits >= 0.97 * 600


def test_vectors_without_direction_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]),
            (6, [None, 1.0]), (7, []), (8, [1.0, 0.0, 0.0]), (9, [1.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, "vec_id", "embedding", F.lit(True)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in found) == [
        (0, 1, 9, 0.0), (0, 2, 1, 2.236068), (1, 1, 0, 2.236068), (1, 2, 9, 2.236068), (9, 1, 0, 0.0),
        (9, 2, 1, 2.236068),
    ]
    assert nearest_vectors(table.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0
