"""Run a Python function over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


# Rows that are worked on at a time.  A batch holds up to ten thousand texts;
# what Python makes of them is passed on in smaller parts.
PART_ROWS = 1_000


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, none of them empty."""
    for batch in batches:
        for first in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(first, PART_ROWS)


def map_texts(
    df: DataFrame, key: str, text: str, setup: Callable[[], Callable], schema: str
) -> DataFrame:
    """One row for each row of ``df``: its key, and what the function returns for its text.

    ``setup`` runs once in each task and returns the function, which gets the
    text as UTF-8 bytes (null: no bytes) and returns a tuple for ``schema``.
    Only the two named columns are read.
    """
    fields = StructType.fromDDL(schema).fields
    out = StructType([StructField(key, df.schema[key].dataType), *fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = setup()
        for batch in in_parts(batches):
            values = zip(*(function(v.as_py() or b"") for v in batch.column(1)))
            columns = [pa.array(c, f.type) for c, f in zip(values, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow[0].type), *columns], schema=arrow
            )

    return df.select(F.col(key), F.col(text).cast("binary").alias("_text")).mapInArrow(run, out)
