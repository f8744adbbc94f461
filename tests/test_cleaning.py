"""Cleaning, nouns, stop words, weekly periods and the small numeric cases.

Every input row here is made up for the test; the expected values follow
from the cleaning and weighting rules, worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from storyloom.functions import text as tx
from storyloom.operators import archive as ar
from storyloom.operators import features as fe
from storyloom.operators import kmeans as km
from storyloom.sources.tables import scan_archive, scan_lexicon

CLEANING = [
    ("제목", "text://<p>정부 발표</p>", "정부 발표"),
    ("제목", "A<!-- r_start -->관련 기사<!-- r_end //-->B", "AB"),
    ("제목", '앞<a href="x">링크</a>뒤', "앞뒤"),
    ("제목", "<p>R&amp;D</p><p>투자</p>", "R D투자"),
    ("제목", '<script>var t="</p>";</script>본문', "본문"),
    ("제목", "[서울=기자] 코로나19 확산!", "코로나   확산"),
    ("제목", "a[b[c]d]e", "ad e"),
    ("제목", "a]b[c", "a b c"),
    ("[속보] 확진 6명", "내용이 없습니다.", " 확진 6명"),
    ("제목", "123 !!", "제목"),
    ("제목", "abcdefgh text://x", "abcdefgh text   x"),
    ("제목", None, "제목"),
]


WEEKS = [
    (["20200424", "20200426", "20200427", "20200501"],
     [("20200424", "20200426"), ("20200427", "20200501")],
     [("20200424", "20200426"), ("20200427", "20200501")]),
    (["20200426", "20200427", "20200430"],
     [("20200426", "20200426"), ("20200427", "20200430")],
     [("20200426", "20200426"), ("20200427", "20200430")]),
    (["20200430", "20200503", "20200504"],
     [("20200430", "20200503"), ("20200504", "20200504")],
     [("20200430", "20200503")]),
    (["20201231", "20210103", "20210104", "20210105"],
     [("20201231", "20210103"), ("20210104", "20210105")],
     [("20201231", "20210103"), ("20210104", "20210105")]),
    (["20200501", "20210503"],
     [("20200501", "20200501"), ("20210503", "20210503")],
     [("20200501", "20210503")]),
]


def _d(s: str) -> dt.date:
    return dt.datetime.strptime(s, "%Y%m%d").date()


@pytest.mark.parametrize("days,expected,legacy", WEEKS)
def test_weekly_periods(spark, days, expected, legacy):
    df = spark.createDataFrame([(_d(d),) for d in days], "day date")
    got = sorted((r["period_start"], r["period_end"]) for r in ar.weekly_periods(df).collect())
    assert got == [(_d(a), _d(b)) for a, b in expected]
    old = sorted((r["period_start"], r["period_end"])
                 for r in ar.weekly_periods_legacy(df).collect())
    assert old == [(_d(a), _d(b)) for a, b in legacy]


NOUNS = [(0, "aa aa bb"), (1, "AA x bb"), (2, "cc dd dd"), (3, "bb cc dd")]


def _vectors(spark, rows):
    arts = spark.createDataFrame(rows, "id long, nouns string")
    counts = fe.term_counts(arts)
    return arts, counts


def test_weights_of_the_numeric_case(spark):
    arts, counts = _vectors(spark, NOUNS)
    l2 = {(r["id"], r["term"]): r["weight"] for r in fe.l2_normalize(counts).collect()}
    assert l2[(0, "aa")] == pytest.approx(0.894427, abs=1e-6)
    assert l2[(3, "dd")] == pytest.approx(0.577350, abs=1e-6)
    n_docs = arts.agg(F.count(F.lit(1)).alias("N"))
    idf = {r["term"]: r["idf"] for r in fe.document_frequency(counts, n_docs).collect()}
    assert idf["bb"] == pytest.approx(1.223144, abs=1e-6)
    assert idf["aa"] == pytest.approx(1.510826, abs=1e-6)
    w = {(r["id"], r["term"]): r["weight"] for r in fe.tfidf(counts, n_docs).collect()}
    assert w[(0, "aa")] == pytest.approx(0.926937, abs=1e-6)
    assert w[(1, "bb")] == pytest.approx(0.629228, abs=1e-6)
    assert w[(3, "cc")] == pytest.approx(0.613667, abs=1e-6)


@pytest.mark.parametrize("metric,rows,clusters,distances", [
    (km.EUCLIDEAN, NOUNS, [0, 0, 1, 1], [0.160182, 0.160182, 0.335711, 0.335711]),
    (km.COSINE, NOUNS + [(4, "x 가")], [0, 0, 1, 1, 0], [0.012913, 0.012913, 0.058035, 0.058035, 1.0]),
])
@pytest.mark.parametrize("max_cells", [km.IN_TASK_CELLS, 0])
def test_kmeans_numeric_case(spark, metric, rows, clusters, distances, max_cells):
    arts, counts = _vectors(spark, rows)
    weights = fe.l2_normalize(counts).withColumn("g", F.lit(0))
    xv, dv = km.prepare_vectors(weights, arts.select(F.lit(0).alias("g"), "id"), ["g"])
    seeds = spark.createDataFrame([(0, 0, 0), (0, 2, 1)], "g int, id long, cluster int")
    got = {r["id"]: r for r in
           km.kmeans_in_groups(xv, dv, seeds, ["g"], metric, 300, max_cells).collect()}
    assert [got[i]["cluster"] for i in range(len(rows))] == clusters
    for i, d in enumerate(distances):
        assert got[i]["distance"] == pytest.approx(d, abs=1e-6)


def test_kmeans_of_only_empty_articles_keeps_every_article(spark):
    # Made-up articles whose nouns leave no tokens.
    arts, counts = _vectors(spark, [(0, "x 가"), (1, None)])
    weights = fe.l2_normalize(counts)
    xv, dv = km.prepare_vectors(weights, arts.select("id"), [])
    seeds = km.first_seeds(dv, 2, [])
    result = km.kmeans(xv, dv, seeds, [], km.EUCLIDEAN, 10, rounds=1).assignments.collect()
    assert sorted((r["id"], r["cluster"], r["distance"]) for r in result) == [(0, 0, 0.0), (1, 0, 0.0)]


def test_long_pages_of_separators_are_cleaned_in_time(spark):
    # Made-up pages: separator lines after an unclosed opener, stray closers, unclosed openers.
    pages = [tx.RELATED_OPEN + "_" * 1_000_000, tx.RELATED_CLOSE * 90_000 + tx.RELATED_OPEN, tx.RELATED_OPEN * 80_000]
    df = spark.createDataFrame([(p,) for p in pages], "c string").repartition(1)
    start = time.monotonic()
    assert sorted(r[0] for r in df.select(tx.strip_related_blocks(F.col("c"))).collect()) == sorted(pages)
    assert time.monotonic() - start < 10


def test_html5_names_and_slashed_links(spark):
    cases = {
        "a&check;b &lsqb;x&rsqb; &comma;&amp;check;&AMP;lt;&nosuch; &NotEqualTilde;": "a✓b [x] ,&check;&lt;&nosuch; ≂̸",
        "<a/href='y'>z</a>w<article>v</article>": "wv",
    }
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, c string")
    assert [r[0] for r in df.orderBy("i").select(tx.extract_html_text(F.col("c"))).collect()] == list(cases.values())
    links = df.filter("i = 1").select(tx.drop_link_elements(F.col("c"))).first()[0]
    assert links == "w<article>v</article>"
