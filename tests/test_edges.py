"""Edge cases of cleaning, storage and clustering, on made-up rows."""

from __future__ import annotations

import csv
import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from storyloom.functions import text as tx
from storyloom.operators import archive as ar
from storyloom.operators import features as fe
from storyloom.operators import kmeans as km
from storyloom.plans import jobs
from storyloom.sources.tables import ARCHIVE_SCHEMA, scan_lexicon

OPEN, CLOSE = tx.RELATED_OPEN, tx.RELATED_CLOSE


def strip_blocks(text: str) -> str:
    while (i := text.find(OPEN)) >= 0 and (j := text.find(CLOSE, i + 1)) >= 0:
        text = text[:i] + text[j + len(CLOSE) :]
    return text


def apply(spark, function, texts: list[str]) -> list[str]:
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r[1] for r in sorted(df.select("i", function(F.col("t"))).collect())]


def test_related_blocks_joined_by_a_deletion(spark):
    nested = "x"
    for _ in range(8):
        nested = OPEN[:5] + OPEN + nested + CLOSE + OPEN[5:] + "y" + CLOSE
    texts = ["a_b", f"a{OPEN}", f"{CLOSE}a{OPEN}b{CLOSE}c{CLOSE}", nested,
             f"1{OPEN}2{CLOSE}3{OPEN}4\n{CLOSE}5", f"<!-- r_{OPEN} x {CLOSE}start keep"]
    assert apply(spark, tx.strip_related_blocks, texts) == [strip_blocks(t) for t in texts]


def test_links_only_outside_comments_and_scripts(spark):
    texts = ["<!-- <a>x</a> -->b", "<script>'<a>'</script>t<a href='>'>u</a>v", "<abbr>k</abbr><A\nid=1>l</A>m"]
    assert apply(spark, tx.drop_link_elements, texts) == [
        "<!-- <a>x</a> -->b", "<script>'<a>'</script>tv", "<abbr>k</abbr>m"
    ]


def test_text_of_odd_html(spark):
    cases = {
        "a&#x110000;b&#1114112;&#99999999999;c": "a�b��c",
        "&#x10FFFF;&#x0000041;&#0000066;": "\U0010ffffAB",
        "it&apos;s &amp;apos; &lt;": "it's &apos; <",
        '<img alt="a > b">X': "X",
        "<p title=\"odd>Y</p>": "Y",
        "1 < 2": "1 < 2",
    }
    assert apply(spark, tx.extract_html_text, list(cases)) == list(cases.values())


def test_dates_allow_no_line_break(spark):
    assert apply(spark, ar.parsed_day, ["2020051\n", "20200501\n"]) == [None, None]


def test_articles_of_one_token_have_no_pairs(spark):
    df = spark.createDataFrame([(1, "one"), (2, "one two three"), (3, ""), (4, None)], "id long, nouns string")
    terms = {r[0]: r[1] for r in df.select("id", fe.ngram_terms()).collect()}
    assert terms == {1: ["one"], 2: ["one", "two", "three", "one two", "two three"], 3: [], 4: []}


@pytest.mark.parametrize("metric", [km.EUCLIDEAN, km.COSINE])
@pytest.mark.parametrize("rounds", [1, 2])
def test_both_ways_agree_when_rounds_run_out(spark, metric, rounds):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(30):
        weights = rng.random(4)
        weights /= np.sqrt((weights**2).sum())
        rows += [(1, i, f"t{j}", float(w)) for j, w in zip(rng.choice(12, 4, replace=False), weights)]
    x = spark.createDataFrame(rows, "k int, id long, term string, weight double")
    xv, dv = km.prepare_vectors(x, x.select("k", "id").distinct(), ["k"])
    seeds = km.first_seeds(dv, 4, ["k"])

    def run(cells):
        rows = km.kmeans_in_groups(xv, dv, seeds, ["k"], metric, rounds, cells).collect()
        return sorted((r["id"], r["cluster"], round(r["distance"], 9)) for r in rows)

    assert run(km.IN_TASK_CELLS) == run(0)


def test_sweep_scores_every_k(spark, data_dir, monkeypatch):
    monkeypatch.setattr(jobs, "SWEEP_KS", [2, 5, 10_000])
    for sweep in (jobs.sweep_k_euclidean, jobs.sweep_k_spherical):
        rows = sorted(sweep(spark, f"{data_dir}/sf0.01").collect())
        assert [r["k"] for r in rows] == [2, 5]
        assert rows[0]["inertia"] >= rows[1]["inertia"] > 0
        assert all(-1 <= r["silhouette"] <= 1 for r in rows)


def made_up_archive(spark, days):
    rows = [(i, d, f"{d}{i % 24:02d}0000", "headline", "source", None, f"text://body {i}") for i, d in days]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_stream_reads_a_table_of_many_files(spark, data_dir, tmp_path, monkeypatch):
    full = made_up_archive(spark, [(i, "20200504") for i in range(20)])
    full.repartition(5).write.parquet(str(tmp_path / "news_archive.parquet"))
    scan_lexicon(spark, f"{data_dir}/sf0.001").write.parquet(str(tmp_path / "noun_lexicon.parquet"))
    monkeypatch.setattr(jobs, "output_dir", lambda _, name: str(tmp_path / name))
    assert jobs.stream_prepare_daily_corpus(spark, str(tmp_path)).count() == 20
