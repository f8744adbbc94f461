"""Token ids in ORC files, readable stripe by stripe and searchable by document.

Each row holds one document: its id, its place in the token stream and its
ids as an array, which ORC stores run-length encoded.  Row indexes and a Bloom
filter on the document id let a reader skip stripes by their metadata.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.llm.ordering import slice_starts
from storyloom.llm.texts import map_texts
from storyloom.llm.tokens import word_ids


def write_token_files(
    df: DataFrame, key: str, text: str, tokenizer_json: str, end_id: int, path: str
) -> None:
    """Write the ids of every text, each ended by ``end_id``, in ascending order of ``key``.

    Files follow each other in key order.  A null or empty text has the end id
    alone; an empty table gives files without rows.  ``key`` must be unique.
    """

    def setup():
        ids, end, written = word_ids(tokenizer_json), np.array([end_id], "<u4").tobytes(), 0

        def encode(text: bytes) -> tuple[int, int, np.ndarray]:
            nonlocal written
            tokens = np.frombuffer(ids.encode(text) + end, "<i4")
            written += len(tokens)
            return written - len(tokens), len(tokens), tokens

        return encode

    ordered = df.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    (
        map_texts(ordered, key, text, setup, "slice_start long, n_tokens long, ids array<int>")
        .withColumn("_slice", F.spark_partition_id())
        .write.option("orc.bloom.filter.columns", key)
        .option("orc.create.index", "true")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids in all documents before."""
    rows = spark.read.orc(path)
    starts = F.broadcast(slice_starts(rows, F.col("n_tokens")))
    return rows.join(starts, "_slice").withColumn(
        "start", F.col("_start") + F.col("slice_start")
    ).drop("_slice", "_start", "slice_start")


def ids_checksum(stored: DataFrame, key: str) -> DataFrame:
    """key, start, n_tokens and ids_crc32: the CRC-32 of the ids as unsigned 32-bit integers."""

    def run(batches):
        for batch in batches:
            sums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes())
                for ids in batch.column("ids")
            ]
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    rows = stored.select(key, "start", F.col("n_tokens").cast("long"), "ids")
    kind = stored.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, start long, n_tokens long, ids_crc32 long")
