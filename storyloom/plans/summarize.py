"""Summarizing the news of a day: vectors, clusters, labels, reports.

``day_corpus`` builds the vectors of one publication day once (counts and
weights partitioned by article); ``cluster_day`` runs k-means on them from
fixed seeds; ``summarize_news`` adds keywords and topic labels and returns
the article summary, optionally writing the CSV and the text report.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.operators import features as fe
from storyloom.operators import kmeans as km
from storyloom.operators import summary as su
from storyloom.sources import sinks
from storyloom.sources.tables import scan_tagged

COUNT = "count"
TFIDF = "tfidf"


def parse_day(day) -> _dt.date:
    """A day given as a date, 'yyyy-MM-dd' or 'yyyyMMdd'; anything else is an error."""
    if isinstance(day, _dt.date):
        return day
    text = str(day)
    for fmt in ("%Y%m%d", "%Y-%m-%d"):
        try:
            parsed = _dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
        if parsed.strftime(fmt) == text:
            return parsed
    raise ValueError(f"not a valid day: {day!r}")


def articles_of_day(tagged: DataFrame, day) -> DataFrame:
    """Tagged articles published on ``day`` (a timestamp range, pushed down)."""
    d = parse_day(day)
    start = _dt.datetime(d.year, d.month, d.day)
    end = start + _dt.timedelta(days=1)
    return tagged.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))


def load_day_sample(tagged: DataFrame, day, n: int | None = 200) -> DataFrame:
    """The earliest n articles of a day (by date, then id); all when n is None."""
    rows = articles_of_day(tagged, day).select("id", "date", "title", "nouns")
    if n is None:
        return rows
    return rows.orderBy("date", "id").limit(int(n))


@dataclass
class Corpus:
    """Vectors of a set of articles.

    articles: id, date, title, nouns (partitioned by id)
    counts:   id, term, count
    weights:  id, term, weight (unit length per article)
    xv, dv:   the k-means inputs (see ``kmeans.prepare_vectors``)
    """

    articles: DataFrame
    counts: DataFrame
    weights: DataFrame
    xv: DataFrame
    dv: DataFrame


def build_corpus(articles: DataFrame, weighting: str = COUNT) -> Corpus:
    """Count tokens and weight them (L2 counts or TF-IDF) for ``articles``."""
    arts = fe.by_article(articles).persist(StorageLevel.MEMORY_AND_DISK)
    counts = fe.term_counts(arts).persist(StorageLevel.MEMORY_AND_DISK)
    if weighting == COUNT:
        weights = fe.l2_normalize(counts)
    elif weighting == TFIDF:
        n_docs = arts.agg(F.count(F.lit(1)).alias("N"))
        weights = fe.tfidf(counts, n_docs)
    else:
        raise ValueError(f"unknown weighting {weighting!r}")
    xv, dv = km.prepare_vectors(weights, arts.select("id"), [])
    return Corpus(arts, counts, xv.select("id", "term", "weight"), xv, dv)


def day_corpus(spark: SparkSession, folder: str, day="2020-05-01",
               weighting: str = COUNT) -> Corpus:
    tagged = scan_tagged(spark, folder)
    return build_corpus(articles_of_day(tagged, day).select("id", "date", "title", "nouns"),
                        weighting)


def cluster_fixed_seeds(corpus: Corpus, k: int = 20, metric: str = km.EUCLIDEAN,
                        max_iter: int = 300, rounds: int | None = None,
                        prune: float | None = None, seeds: DataFrame | None = None) -> km.Clustering:
    """K-means from the k non-empty articles with the smallest ids.

    A run without a fixed number of rounds goes through the size check of
    ``kmeans_in_groups``: a corpus small enough is clustered in
    one task, a larger one in distributed rounds, with the same result.
    """
    seeds = seeds if seeds is not None else km.first_seeds(corpus.dv, k, [])
    if rounds is not None:
        return km.kmeans(corpus.xv, corpus.dv, seeds, [], metric=metric, max_iter=max_iter,
                         rounds=rounds, prune=prune)
    one = "_corpus"
    assignments = km.kmeans_in_groups(
        corpus.xv.withColumn(one, F.lit(0)),
        corpus.dv.withColumn(one, F.lit(0)),
        seeds.withColumn(one, F.lit(0)),
        [one],
        metric,
        max_iter,
        prune=prune,
    ).drop(one)
    return km.Clustering(km.materialize(assignments, "kmeans-assignments"))


def summarize(corpus: Corpus, clustering: km.Clustering, n_words: int = 5) -> DataFrame:
    """Article summary: id, date, title, cluster, distance, keywords, topic."""
    assignments = clustering.assignments
    keywords = su.cluster_keywords(corpus.counts, assignments, n_words)
    topics = su.cluster_topic_labels(corpus.weights, assignments, n_words)
    return su.attach_clusters(corpus.articles, assignments, keywords, topics)


def summarize_news(corpus: Corpus, k: int = 20, metric: str = km.EUCLIDEAN,
                   csv_path: str | None = None, report_path: str | None = None,
                   summary_path: str | None = None) -> DataFrame:
    """Cluster the articles into k stories and label each one.

    Writes the article summary (Parquet), the assignment CSV and the text
    report when paths are given, and returns the summary.
    """
    clustering = cluster_fixed_seeds(corpus, k, metric)
    result = summarize(corpus, clustering)
    if summary_path:
        result.write.mode("overwrite").parquet(summary_path)
        result = result.sparkSession.read.parquet(summary_path)
    if csv_path:
        sinks.export_assignments(result, csv_path)
    if report_path:
        sinks.write_report(sinks.report_lines(result), report_path)
    return result
