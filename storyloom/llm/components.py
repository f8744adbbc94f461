"""Connected components of links between rows, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.session import scratch_path


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's least node.

    Each round first hangs the larger neighbours of every node on the least
    one, then the smaller ones too.  Chains halve, and after a few rounds
    each component is a star.  Groups are only ever reduced to their least
    member.  Every round is stored in the shared checkpoint folder.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "components")
        edges.filter("hi != lo").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("hi"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")))
        return edges, tuple(state.first())

    edges, state = stored(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")))
    while state[0]:
        both = edges.union(edges.select("lo", "hi"))
        least = both.groupBy("hi").agg(F.min("lo").alias("least"))
        least = least.select(F.col("hi").alias("node"), F.least("hi", "least").alias("least"))
        above = edges.join(least, edges["lo"] == least["node"])
        edges, _ = stored(above.select("hi", F.col("least").alias("lo")))
        least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
        below = edges.join(least, "hi")
        edges, new = stored(
            least.select("hi", F.col("least").alias("lo")).union(
                below.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
            )
        )
        if new == state:
            break
        state = new
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
