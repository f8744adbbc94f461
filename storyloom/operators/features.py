"""Tokens, term counts, vocabulary and weights as long tables.

A document-term matrix is kept as a long table ``(id, term, weight)`` keyed
on the term string, never densified.  Articles are hash-partitioned by ``id``
once, before their nouns are split, so that counting, per-article norms and
every later per-article step run without another shuffle.  An article
without tokens has no rows in a long table; the ``docs`` table (one row per
article) keeps it in play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyloom.functions import text as tx
from storyloom.operators.archive import rank_within
from storyloom.session import attach_row, maybe_broadcast


def by_article(df: DataFrame, key: str = "id") -> DataFrame:
    """Hash-partition articles by ``key`` so later per-article work is local."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key)


def tokenize(df: DataFrame, col: str = "nouns", key: str = "id") -> DataFrame:
    """One row per article and token position: id, pos, token."""
    return df.select(key, F.posexplode(tx.tokens(F.col(col))).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def ngram_terms(col: str = "nouns", n_max: int = 2):
    """Column: unigram tokens followed by the space-joined adjacent pairs."""
    toks = tx.tokens(F.col(col))
    grams = toks
    if n_max >= 2:
        following = F.slice(toks, 2, F.greatest(F.size(toks), F.lit(0)))
        pairs = F.zip_with(
            toks, following, lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b))
        )
        grams = F.concat(toks, F.filter(pairs, lambda p: p.isNotNull()))
    return grams


def term_counts(df: DataFrame, col: str = "nouns", key: str = "id",
                by: list[str] | None = None) -> DataFrame:
    """Occurrences of each token in each article: (by..., id, term, count).

    ``df`` should be partitioned by ``key`` (see ``by_article``); the group-by
    then needs no shuffle because rows of one article already share a task.
    """
    by = by or []
    return (
        df.select(*by, key, F.explode(tx.tokens(F.col(col))).alias("term"))
        .groupBy(*by, key, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def ngram_counts(df: DataFrame, col: str = "nouns", key: str = "id") -> DataFrame:
    """Unigram and bigram occurrences per article: id, term, n, count."""
    return (
        df.select(key, F.explode(ngram_terms(col, 2)).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("n", F.when(F.col("term").contains(" "), 2).otherwise(1).cast("int"))
        .select(key, "term", "n", "count")
    )


def l2_normalize(weights: DataFrame, value: str = "count", key: str = "id",
                 by: list[str] | None = None) -> DataFrame:
    """Scale each article to unit Euclidean length: (by..., id, term, weight)."""
    by = by or []
    norm = F.sqrt(F.sum(F.col(value).cast("double") ** 2).over(Window.partitionBy(*by, key)))
    return weights.select(*by, key, "term", (F.col(value) / norm).alias("weight"))


def document_frequency(counts: DataFrame, n_docs: DataFrame, key: str = "id") -> DataFrame:
    """term, df and smoothed idf = ln((1+N)/(1+df)) + 1 for every term.

    ``n_docs`` is a one-row table holding ``N``, the number of articles,
    empty ones included.
    """
    dfreq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return attach_row(dfreq, n_docs).select(
        "term",
        "df",
        (F.log((F.lit(1.0) + F.col("N")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )


def tfidf(counts: DataFrame, n_docs: DataFrame, key: str = "id") -> DataFrame:
    """Smoothed TF-IDF, scaled to unit length per article: id, term, weight.

    The idf table has one row per vocabulary term; it is broadcast when its
    size allows (so the count table keeps its partitioning by article) and
    otherwise joined by a shuffle on ``term``, where adaptive execution
    splits the partitions of very common terms.
    """
    idf = document_frequency(counts, n_docs, key).select("term", "idf")
    raw = counts.join(maybe_broadcast(idf), "term").select(
        key, "term", (F.col("count") * F.col("idf")).alias("raw")
    )
    return l2_normalize(raw, "raw", key)


def vocabulary(counts: DataFrame) -> DataFrame:
    """All distinct terms numbered in code-point order: term, term_id, df, total.

    Numbering is a distributed rank (range partitions, local row numbers and
    partition offsets), so the vocabulary never passes through one task.
    """
    per_term = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("count").alias("total")
    )
    ranked = rank_within(per_term.withColumn("_all", F.lit(0)), "_all", [F.col("term")], "term_id")
    return ranked.select(
        "term", (F.col("term_id") - 1).cast("int").alias("term_id"), "df", "total"
    )


def top_terms(counts: DataFrame, group: list[str], n: int = 10) -> DataFrame:
    """The ``n`` most frequent terms of each group, ties by term ascending.

    ``counts`` holds (group..., id, term, count).  Totals are aggregated with
    a map-side combine; the per-group top-n filter becomes a partial limit
    before the shuffle, so a hot group costs no more than n rows per task.
    """
    totals = counts.groupBy(*group, "term").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("n_articles")
    )
    w = Window.partitionBy(*group).orderBy(F.desc("count"), F.asc("term"))
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )
