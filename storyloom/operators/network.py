"""The keyword network: which terms occur together far more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyloom.operators.features import vocabulary
from storyloom.operators.kmeans import materialize
from storyloom.session import attach_row, maybe_broadcast

# Counts of this type can be multiplied without overflow.
WIDE = "decimal(18,0)"
TIE_DECIMALS = 9


def likelihood_ratio(both: Column, first: Column, second: Column, n: Column) -> Column:
    """How much evidence articles give that two terms depend on each other (G squared).

    ``both`` articles hold both terms, ``first`` and ``second`` hold each of
    them, of ``n`` in all.  Counts that differ only by which term, or which
    outcome, is named first give exactly the same value.
    """
    only = [first - both, second - both]
    equal = [both, n - first - second + both]
    x, y = F.least(*only), F.greatest(*only)
    u, v = F.least(*equal), F.greatest(*equal)

    def part(count: Column, row: Column, column: Column) -> Column:
        ratio = count.cast("double") * n / (row.cast("double") * column)
        return F.when(count > 0, count * F.log(ratio)).otherwise(0.0)

    return 2 * (part(u, u + x, u + y) + part(v, v + x, v + y) + part(x, u + x, v + x) + part(y, u + y, v + y))


def keyword_network(counts: DataFrame, n_docs: DataFrame, k: int = 5) -> DataFrame:
    """(term, rank, partner, n_articles, strength): the ``k`` terms tied most strongly to each one.

    ``counts`` has (id, term, count), one row per article and term, and
    ``n_docs`` one row with ``N``, the number of articles, empty ones included.  Only terms that meet more
    often than by chance are partners.  Equal strengths go by the partner's
    code points.  Pairs are formed inside each article, as numbers, and
    counted before they are shuffled; names return for the few best only.
    """
    terms = materialize(vocabulary(counts).select("term", "term_id", "df"), "network-terms")
    held = F.sort_array(F.collect_list(F.struct("term_id", "df"))).alias("held")
    articles = counts.join(maybe_broadcast(terms), "term").groupBy("id").agg(held)
    pairs = (
        articles.select("held", F.posexplode("held").alias("i", "a"))
        .select("a", F.explode(F.expr("slice(held, i + 2, size(held) - i - 1)")).alias("b"))
        .groupBy(F.col("a.term_id").alias("a"), F.col("b.term_id").alias("b"),
                 F.col("a.df").alias("first"), F.col("b.df").alias("second"))
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )
    often = F.col("n_articles").cast(WIDE) * F.col("N").cast(WIDE) > F.col("first").cast(WIDE) * F.col("second").cast(WIDE)
    strength = likelihood_ratio(F.col("n_articles"), F.col("first"), F.col("second"), F.col("N"))
    both_ways = F.explode(F.expr("array(struct(a AS x, b AS y), struct(b AS x, a AS y))")).alias("link")
    order = Window.partitionBy("link.x").orderBy(F.round("strength", TIE_DECIMALS).desc(), F.col("link.y"))
    best = (
        attach_row(pairs, n_docs)
        .filter(often)
        .select(both_ways, "n_articles", strength.alias("strength"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(F.col("link.x").alias("x"), F.col("link.y").alias("y"), "rank", "n_articles", "strength")
    )
    names = maybe_broadcast(terms.select("term_id", "term"))
    return best.join(names.toDF("x", "term"), "x").join(names.toDF("y", "partner"), "y").select(
        "term", F.col("rank").cast("int").alias("rank"), "partner", "n_articles", "strength"
    )
