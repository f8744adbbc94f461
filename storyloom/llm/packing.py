"""Length buckets with the least padding, and token-budget batches inside them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.llm.ordering import with_rank

# Lengths up to this are told apart exactly; longer ones keep as many leading
# bits, so that the histogram has a bounded number of rows at any corpus size.
EXACT_LENGTHS = 512


def bucket_bounds(lengths: list[tuple[int, int, int]], n_buckets: int) -> list[int]:
    """Choose the upper bounds that minimise total padding.

    ``lengths`` holds (bound, rows, tokens) by ascending bound: the rows whose
    length falls in this step of the histogram, and their tokens.  Dynamic
    programming over the steps: the least padding of the first j steps in b
    buckets is the least, over i < j, of that of the first i steps in b - 1
    buckets plus the padding of steps i+1 to j filled up to bound j.
    """
    if not lengths:
        return []
    bound, rows, tokens = (np.array(x, dtype=np.float64) for x in zip(*lengths))
    rows = np.concatenate([[0.0], np.cumsum(rows)])
    tokens = np.concatenate([[0.0], np.cumsum(tokens)])
    n, n_buckets = len(bound), min(n_buckets, len(bound))
    least = np.full((n_buckets + 1, n + 1), np.inf)
    least[:, 0] = 0
    cut = np.zeros((n_buckets + 1, n + 1), dtype=np.int64)
    for j in range(1, n + 1):
        padding = bound[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
        total = least[:-1, :j] + padding
        cut[1:, j] = total.argmin(axis=1)
        least[1:, j] = total.min(axis=1)
    bounds, j = [], n
    for b in range(n_buckets, 0, -1):
        if j:
            bounds.append(int(bound[j - 1]))
            j = int(cut[b, j])
    return bounds[::-1]


def length_histogram(rows: DataFrame, length: str) -> DataFrame:
    """Rows and tokens for each step of length, by its longest: (bound, n_rows, n_tokens)."""
    size = F.col(length)
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(size)) - 8, F.lit(0)))
    top = F.when(size <= EXACT_LENGTHS, size).otherwise(F.ceil(size / step) * step)
    steps = rows.groupBy(top.cast("long").alias("_top")).agg(
        F.max(size).alias("bound"), F.count(F.lit(1)).alias("n_rows"), F.sum(size).alias("n_tokens")
    )
    return steps.drop("_top")


def pack(rows: DataFrame, key: str, length: str, n_buckets: int, budget: int) -> DataFrame:
    """Put every row into a bucket and a batch: key, length, bucket, width, batch, slot.

    ``width`` is the bucket's bound, to which its sequences are padded; a
    batch holds as many sequences as fit ``budget`` tokens at that width, and
    one if the width alone exceeds it.  Batches count from 0 in each bucket,
    in order of length and key.  ``key`` must be unique.  A null length counts
    as 0; nothing is dropped, and an empty table gives an empty result.
    """
    sized = rows.select(
        F.col(key).alias("_key"), F.coalesce(F.col(length), F.lit(0)).cast("long").alias("_len")
    )
    ranked, _ = with_rank(sized, ["_len", "_key"], "_rank")
    histogram = sorted(tuple(r) for r in length_histogram(ranked, "_len").collect())
    bounds = bucket_bounds(histogram, n_buckets)
    first, table = 0, []
    for i, width in enumerate(bounds):
        below = bounds[i - 1] if i else -1
        table.append((i, below, width, first, max(1, budget // max(width, 1))))
        first += sum(n for bound, n, _ in histogram if below < bound <= width)
    buckets = rows.sparkSession.createDataFrame(
        table, "bucket int, below long, width long, first long, per_batch long"
    )
    inside = (F.col("_len") > F.col("below")) & (F.col("_len") <= F.col("width"))
    return (
        ranked.join(F.broadcast(buckets), inside)
        .withColumn("place", F.col("_rank") - F.col("first"))
        .select(
            F.col("_key").alias(key),
            F.col("_len").alias(length),
            "bucket",
            "width",
            F.expr("place div per_batch").alias("batch"),
            F.expr("place % per_batch").alias("slot"),
        )
    )
