"""Shards along a Hilbert curve over several metadata columns.

A reader that filters on one or more of these columns can skip most shards,
because rows close on the curve are close in every column at once: each shard
covers a small range of every column, and file statistics show it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.llm.ordering import with_rank
from storyloom.session import maybe_broadcast, scratch_path

BITS = 4


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """The position of a cell on the Hilbert curve through a cube of 2**bits cells a side.

    Going from the largest cubes to the smallest, the corner that holds the
    cell is turned into the orientation of the current cube and read as a
    Gray code, which gives the order in which the curve visits the corners.
    """
    n = len(cell)
    full = (1 << n) - 1
    entry, axis, index = 0, 0, 0
    for level in range(bits - 1, -1, -1):
        corner = sum(((x >> level) & 1) << i for i, x in enumerate(cell)) ^ entry
        turn = (axis + 1) % n
        corner = ((corner >> turn) | (corner << (n - turn))) & full
        step = 0
        while corner:
            step ^= corner
            corner >>= 1
        index = (index << n) | step
        if step:
            even = 2 * ((step - 1) // 2)
            gate = even ^ (even >> 1)
            odd = step if step & 1 else step - 1
            flips = (odd ^ (odd + 1)).bit_length() - 1
        else:
            gate = flips = 0
        entry ^= ((gate << turn) | (gate >> (n - turn))) & full
        axis = (axis + flips + 1) % n
    return index


def with_numbers(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Add a number for each dimension, in its own order: _d0, _d1 and so on; null gives -1.

    Text counts by its rank among the column's distinct values.
    """
    for i, column in enumerate(dimensions):
        number = F.col(column)
        if dict(df.dtypes)[column] == "string":
            values = df.select(F.col(column).alias("_value")).filter("_value IS NOT NULL").distinct()
            ranked, _ = with_rank(values, ["_value"], "_place")
            df = df.join(maybe_broadcast(ranked), df[column] == ranked["_value"], "left")
            number = F.col("_place")
        df = df.withColumn(f"_d{i}", F.coalesce(number.cast("double"), F.lit(-1.0))).drop("_value", "_place")
    return df


def hilbert_shards(
    df: DataFrame, dimensions: list[str], key: str, n_shards: int, bits: int = BITS
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard) to every row of ``df``.

    Each dimension is cut at quantiles into 2**bits levels, so that skewed
    columns still use the whole curve.  Rows are sorted by curve index, then
    by ``key``, and cut into runs whose row counts differ by one at most.
    Rows with equal dimensions, however many, are divided by ``key``, which
    must be unique.  Nulls get the lowest level; an empty table stays empty.
    Pass narrow rows: all columns of ``df`` are sorted along.
    """
    levels = 1 << bits
    numbers = [f"_d{i}" for i in range(len(dimensions))]
    df = with_numbers(df, dimensions)
    steps = [i / levels for i in range(1, levels)]
    cuts = df.agg(*[F.percentile_approx(number, steps, 10_000) for number in numbers]).first()
    cell = F.lit(0)
    for number, bounds in zip(numbers, cuts):
        level = reduce(lambda a, b: a + b, [(F.col(number) > b).cast("int") for b in bounds or []], F.lit(0))
        cell = cell * levels + level
    n = len(dimensions)
    cells = [
        tuple(c >> (bits * (n - 1 - i)) & (levels - 1) for i in range(n))
        for c in range(1 << (bits * n))
    ]
    curve = F.expr(f"array({','.join(str(hilbert_index(c, bits)) for c in cells)})")
    placed = df.withColumn("_cell", cell).withColumn("_curve", F.get(curve, F.col("_cell")))
    ranked, total = with_rank(placed.drop("_cell", *numbers), ["_curve", key], "_rank")
    shard = F.expr(f"_rank * {n_shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return (
        ranked.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("_rank") - first).cast("long"))
        .drop("_curve", "_rank")
    )


def shard_documents(documents: DataFrame, n_shards: int) -> DataFrame:
    """Deal documents into shards by language, source and size.

    Texts are read once, for their size in bytes (plus one; null: none) and
    checksum; only these travel on.  Returns doc_id, size, text_crc32, law,
    shard, slot and grown_shard, which is null because another number of
    shards would move the cuts of all runs.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "document-sizes")
    text = F.coalesce(F.col("text"), F.lit(""))
    documents.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).write.parquet(path)
    sharded = hilbert_shards(
        spark.read.parquet(path), ["lang", "source", "size"], "doc_id", n_shards
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
