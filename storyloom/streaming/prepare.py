"""Continuous preparation of daily periods while archive files arrive.

The archive folder is read as a file stream.  Every micro-batch is prepared
with the same batch plan as ``prepare_corpus`` (parse, quarantine, clean,
extract nouns against the static lexicon), so the stored result equals a
batch run over all rows.  Noun extraction regroups words by article, an
aggregation that a streaming append sink cannot hold without event-time
state, and running the batch plan per micro-batch needs none: each row is
complete within the batch it arrives in.

Each micro-batch commits into its own folder ``batch=<id>`` below the
output, partitioned there by grain and period start.  A row that arrives
after its day was first written lands in a later batch folder under the same
period, so reading the output gives the whole day.  Spark records the source
offsets of a batch before running it; after a stop, the unfinished batch is
run again with the same rows and the same id and overwrites its own folder,
so no row is lost or doubled.  Quarantined rows are committed the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storyloom.operators import archive as ar
from storyloom.plans.prepare import store_articles
from storyloom.sources import sinks
from storyloom.sources.tables import ARCHIVE_SCHEMA


# Files that one micro-batch takes.
MAX_FILES = 1000


def read_archive_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                        max_files: int = MAX_FILES) -> DataFrame:
    """The raw archive as a stream of Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def batch_folder(batch_id: int) -> str:
    """Name of the folder one micro-batch commits into."""
    return f"batch={batch_id:012d}"


def prepare_batch(batch: DataFrame, batch_id: int, lexicon: DataFrame, path: str,
                  quarantine_path: str) -> None:
    """Prepare one micro-batch; rerunning the same batch replaces its own output."""
    batch = batch.persist()
    try:
        folder = batch_folder(batch_id)
        sinks.write_quarantine(ar.quarantine_rows(batch), os.path.join(quarantine_path, folder))
        store_articles(batch, lexicon, os.path.join(path, folder), "day")
    finally:
        batch.unpersist()


def stream_prepare_daily(spark: SparkSession, source_dir: str, lexicon: DataFrame, path: str,
                         quarantine_path: str, checkpoint: str, file_glob: str | None = None,
                         max_files: int = MAX_FILES, until_idle: bool = True):
    """Prepare arriving archive rows into daily periods under ``path``.

    With ``until_idle`` the job processes everything available (in batches
    of ``max_files`` files) and stops; otherwise the started query is
    returned and keeps running.
    """
    raw = read_archive_stream(spark, source_dir, file_glob, max_files)
    writer = (
        raw.writeStream.foreachBatch(
            lambda batch, batch_id: prepare_batch(batch, batch_id, lexicon, path, quarantine_path)
        )
        .option("checkpointLocation", checkpoint)
    )
    if until_idle:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query
