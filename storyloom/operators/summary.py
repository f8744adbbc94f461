"""Describing clusters: sizes, term totals, keywords, topic labels, members.

All of these are group-bys and ranking windows over the long tables; the
per-cluster top-n is a window with a row-number filter, which Spark turns
into a partial limit before the shuffle, so a very large cluster still only
sends n rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyloom.operators.archive import rank_within
from storyloom.session import maybe_broadcast

# Decimals kept when ranking summed weights, so that sums that differ only by
# floating-point rounding order rank by term.
RANK_DECIMALS = 9


def cluster_sizes(assignments: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Articles per cluster, plus a total row with a null cluster."""
    by = by or []
    per = assignments.groupBy(*by, "cluster").agg(F.count(F.lit(1)).alias("n_articles"))
    total = assignments.groupBy(*by).agg(F.count(F.lit(1)).alias("n_articles")).select(
        *by, F.lit(None).cast("int").alias("cluster"), "n_articles"
    )
    return per.unionByName(total)


def cluster_term_counts(counts: DataFrame, assignments: DataFrame,
                        by: list[str] | None = None) -> DataFrame:
    """Raw token occurrences summed over the members of each cluster."""
    by = by or []
    members = assignments.select(*by, "id", "cluster")
    return (
        counts.join(members, by + ["id"])
        .groupBy(*by, "cluster", "term")
        .agg(F.sum("count").alias("count"))
    )


def cluster_term_weights(weights: DataFrame, assignments: DataFrame,
                         by: list[str] | None = None) -> DataFrame:
    """Vector weights summed over the members of each cluster."""
    by = by or []
    members = assignments.select(*by, "id", "cluster")
    return (
        weights.join(members, by + ["id"])
        .groupBy(*by, "cluster", "term")
        .agg(F.sum("weight").alias("weight"))
    )


def cluster_centroids(weights: DataFrame, assignments: DataFrame) -> DataFrame:
    """The mean vector of each cluster's members, empty articles included, and their number."""
    sizes = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_members"))
    mean = F.col("weight") / F.col("n_members")
    totals = cluster_term_weights(weights, assignments).join(maybe_broadcast(sizes), "cluster")
    return totals.select("cluster", "term", mean.alias("weight"), "n_members").where(F.col("weight") != 0)


def ranked_terms(totals: DataFrame, value: str, n: int, by: list[str] | None = None,
                 decimals: int | None = None) -> DataFrame:
    """The n heaviest terms of each cluster: (by..., cluster, rank, term, value)."""
    by = by or []
    key = F.round(F.col(value), decimals) if decimals is not None else F.col(value)
    w = Window.partitionBy(*by, "cluster").orderBy(key.desc(), F.col("term").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def _joined_terms(ranked: DataFrame, by: list[str], name: str) -> DataFrame:
    return ranked.groupBy(*by, "cluster").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]
            ),
            " ",
        ).alias(name)
    )


def _with_all_clusters(labels: DataFrame, assignments: DataFrame, by: list[str],
                       name: str) -> DataFrame:
    clusters = assignments.select(*by, "cluster").distinct()
    return clusters.join(labels, by + ["cluster"], "left").fillna("", [name])


def cluster_keywords(counts: DataFrame, assignments: DataFrame, n: int = 5,
                     by: list[str] | None = None) -> DataFrame:
    """The n most frequent raw tokens of each cluster, space-joined."""
    by = by or []
    ranked = ranked_terms(cluster_term_counts(counts, assignments, by), "count", n, by)
    return _with_all_clusters(_joined_terms(ranked, by, "keywords"), assignments, by, "keywords")


def topic_terms(weights: DataFrame, assignments: DataFrame, n: int = 5,
                by: list[str] | None = None) -> DataFrame:
    """Each cluster's n heaviest terms by summed vector weight, long form.

    With a single topic per cluster, online LDA's topic-term weights grow as
    the prior plus the column sums of the cluster's rows, so the label is the
    ranking of summed weights.
    """
    by = by or []
    totals = cluster_term_weights(weights, assignments, by)
    return ranked_terms(totals, "weight", n, by, RANK_DECIMALS).select(
        *by, "cluster", "rank", "term", "weight"
    )


def cluster_topic_labels(weights: DataFrame, assignments: DataFrame, n: int = 5,
                         by: list[str] | None = None) -> DataFrame:
    """The n terms of largest summed weight of each cluster, space-joined."""
    by = by or []
    ranked = topic_terms(weights, assignments, n, by)
    return _with_all_clusters(_joined_terms(ranked, by, "topic"), assignments, by, "topic")


def rank_members(articles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Rank the articles of each cluster newest first (date, then id).

    The rank is computed by range slices of each cluster (see
    ``archive.rank_within``), so one very large cluster is spread over tasks.
    """
    joined = articles.select("id", "date").join(assignments.select("id", "cluster"), "id")
    ranked = rank_within(joined, "cluster", [F.col("date").desc(), F.col("id").desc()])
    return ranked.select("id", "cluster", "rank")


def cluster_members(articles: DataFrame, assignments: DataFrame, cluster: int) -> DataFrame:
    """The articles assigned to one cluster: id, date, title."""
    chosen = assignments.where(F.col("cluster") == cluster).select("id")
    return articles.join(chosen, "id", "left_semi").select("id", "date", "title")


def attach_clusters(articles: DataFrame, assignments: DataFrame, keywords: DataFrame,
                    topics: DataFrame) -> DataFrame:
    """The article summary: id, date, title, cluster, distance, keywords, topic.

    Keywords and topics have one row per cluster and are broadcast after a
    size check.
    """
    labels = keywords.join(topics, "cluster", "full")
    return (
        articles.select("id", "date", "title")
        .join(assignments.select("id", "cluster", "distance"), "id")
        .join(maybe_broadcast(labels), "cluster", "left")
        .select("id", "date", "title", "cluster", "distance", "keywords", "topic")
    )


def cluster_summary(assignments: DataFrame, keywords: DataFrame, topics: DataFrame) -> DataFrame:
    """Each cluster's size, keywords and topic label."""
    sizes = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_articles"))
    return (
        sizes.join(keywords, "cluster", "left")
        .join(topics, "cluster", "left")
        .select("cluster", "n_articles", "keywords", "topic")
    )
