"""Row numbers over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyloom.session import scratch_path

# monotonically_increasing_id() keeps the row's place in its partition here.
ROW_BITS = (1 << 33) - 1


def with_rank(df: DataFrame, order: list[str], name: str = "rank") -> tuple[DataFrame, int]:
    """Add a gapless rank from 0 in ascending ``order``; also return the row count.

    Rows are range-partitioned on the full order and numbered where they
    lie; each slice is then shifted by the sizes of the slices before it.
    End ``order`` with a unique column, so that rows with equal leading
    values can still be divided among tasks.  The numbered slices are written
    to the shared checkpoint folder once, because a lost task that sampled
    other range bounds would number rows differently.  Nulls come first.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "ranked")
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright("_row", 33).cast("int"))
        .withColumn("_row", F.col("_row").bitwiseAND(F.lit(ROW_BITS)))
        .write.parquet(path)
    )
    rows = spark.read.parquet(path)
    shifted = rows.join(F.broadcast(slice_starts(rows, F.lit(1))), "_slice")
    ranked = shifted.withColumn(name, F.col("_start") + F.col("_row"))
    return ranked.drop("_slice", "_row", "_start"), rows.count()


def slice_starts(rows: DataFrame, amount) -> DataFrame:
    """The sum of ``amount`` over all earlier slices: one row for each ``_slice``.

    There are as many rows as tasks that wrote the slices, so the result may
    be broadcast and its running sum may be taken in one task.
    """
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_slice").agg(F.sum(amount).alias("_amount"))
    return sizes.select(
        "_slice", F.coalesce(F.sum("_amount").over(before), F.lit(0)).alias("_start")
    )
