"""Readers for the news tables with fixed schemas.

Each reader takes a folder and reads ``<name>.parquet`` inside it with an
explicit schema, so that a change upstream fails loudly instead of silently
changing types, and so that column pruning and filter push-down reach the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("dttm", T.StringType()),
        T.StructField("titl", T.StringType()),
        T.StructField("sour", T.StringType()),
        T.StructField("cod2", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

TAGGED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("nouns", T.StringType()),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [T.StructField("noun", T.StringType()), T.StructField("kind", T.StringType())]
)

STOPWORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def scan_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The raw crawled archive: id, date, dttm, titl, sour, cod2, data."""
    return read_table(spark, folder, "news_archive", ARCHIVE_SCHEMA)


def scan_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Articles already reduced to nouns: id, date, title, source, nouns."""
    return read_table(spark, folder, "tagged_news", TAGGED_SCHEMA)


def scan_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "noun_lexicon", LEXICON_SCHEMA)


def scan_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stopword_list", STOPWORD_SCHEMA)
