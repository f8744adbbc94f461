"""Nearest neighbours by counting collisions on single projections.

All vectors are projected on a fixed set of random directions, and each
direction keeps its projections as a sorted array.  A query opens a window
around its own projection in every array and widens all windows step by step.
A vector inside enough windows is near the query with high probability, and
only then is its distance computed.  The search ends when a vector as near as
the k-th found would almost surely have been seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
LINES = 64
# A vector at distance d from the query lies in a window of half-width h with
# the probability that a normal variable is below h / d in size.  At the last
# half-width, 1.37 times the k-th distance, that is 0.83: a vector at that
# distance collides on 45 or more of 64 lines in 99.6% of cases.
COLLISIONS = 45
ENOUGH = 1.37
GROWTH = 1.3
# Vectors that share sorted arrays, and queries that are searched in one pass.
SHARD_ROWS = 8_192
QUERY_ROWS = 2_048

Vectors = tuple[np.ndarray, np.ndarray]


def has_direction(vector: str) -> Column:
    """Whether a vector has finite components only, and not all of them zero."""
    c = F.col(vector)
    finite = F.forall(c, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(c, lambda x: x != 0), F.lit(False))


def by_length(keys: np.ndarray, vectors: pa.ListArray) -> Iterator[Vectors]:
    """Keys and vectors of equal length, as matrices."""
    sizes = vectors.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    flat = vectors.flatten().to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield keys[rows], flat[starts[rows, None] + np.arange(size)]


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Vectors]:
    """The vectors of a task, gathered by length, in shards of bounded size."""
    held: dict[int, list[Vectors]] = {}

    def gathered(size: int) -> Vectors:
        keys, rows = zip(*held.pop(size))
        return np.concatenate(keys), np.concatenate(rows)

    for batch in batches:
        for first in range(0, batch.num_rows, SHARD_ROWS):
            part = batch.slice(first, SHARD_ROWS)
            for keys, rows in by_length(part.column(0).to_numpy(), part.column(1)):
                held.setdefault(rows.shape[1], []).append((keys, rows))
                if sum(len(k) for k, _ in held[rows.shape[1]]) >= SHARD_ROWS:
                    yield gathered(rows.shape[1])
    for size in list(held):
        yield gathered(size)


class SortedLines:
    """The vectors of a shard, ordered along each random direction."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray) -> None:
        self.keys, self.rows = keys, rows
        self.directions = np.random.default_rng(SEED).standard_normal((rows.shape[1], LINES))
        places = (rows @ self.directions).T
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)

    def edges(self, at: np.ndarray, side: str) -> np.ndarray:
        """Where the places ``at`` (queries x lines) fall in each sorted array."""
        return np.stack([np.searchsorted(p, a, side) for p, a in zip(self.places, at.T)], axis=1)

    def first_reach(self, centres: np.ndarray, middle: np.ndarray, k: int) -> np.ndarray:
        """A half-width within which about one vector in 16 lies, and k at least, on most lines."""
        n = len(self.keys)
        step = max(k, n // 32)
        lines = np.arange(LINES)
        low = centres - self.places[lines, np.maximum(middle - step, 0)]
        high = self.places[lines, np.minimum(middle + step, n - 1)] - centres
        return np.maximum(np.median(np.maximum(low, high), axis=1), 1e-9 * np.abs(centres).max(axis=1))

    def nearest(self, query_keys: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """(query key, keys, distances) of the k nearest found for each query, itself left out."""
        n = len(self.keys)
        centres = queries @ self.directions
        low = high = self.edges(centres, "left")
        reach = self.first_reach(centres, low, k)
        collisions = np.zeros((len(queries), n), np.uint8)
        best = [(np.zeros(0, self.keys.dtype), np.zeros(0))] * len(queries)
        active = np.arange(len(queries))
        while len(active):
            wide = reach[active, None]
            lower, higher = self.edges(centres[active] - wide, "left"), self.edges(centres[active] + wide, "right")
            open_ = []
            for q, a, b, c, d in zip(active, lower, low, high, higher):
                new = [o[i:j] for o, i, j in zip(self.order, a, b)] + [o[i:j] for o, i, j in zip(self.order, c, d)]
                before = collisions[q] >= COLLISIONS
                collisions[q] += np.bincount(np.concatenate(new), minlength=n).astype(np.uint8)
                found = np.flatnonzero((collisions[q] >= COLLISIONS) & ~before)
                found = found[self.keys[found] != query_keys[q]]
                apart = self.rows[found] - queries[q]
                keys = np.r_[best[q][0], self.keys[found]]
                distances = np.r_[best[q][1], np.sqrt((apart * apart).sum(axis=1))]
                first = np.lexsort((keys, distances))[:k]
                best[q] = keys[first], distances[first]
                near = len(first) == k and distances[first[-1]] * ENOUGH <= reach[q]
                if near or (a == 0).all() and (d == n).all():
                    yield query_keys[q], *best[q]
                    open_.append(False)
                else:
                    open_.append(True)
            active, low, high = active[open_], lower[open_], higher[open_]
            reach = reach * GROWTH


def query_blocks(queries: DataFrame) -> Iterator[list[Vectors]]:
    """Queries in blocks of bounded size, read one partition at a time."""
    def packed(rows: list) -> list[Vectors]:
        vectors = pa.array([r[1] for r in rows], pa.list_(pa.float64()))
        return list(by_length(np.array([r[0] for r in rows]), vectors))

    rows = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == QUERY_ROWS:
            yield packed(rows)
            rows = []
    if rows:
        yield packed(rows)


def nearest_vectors(df: DataFrame, key: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for every query: query_id, rank (from 1), key, score.

    ``is_query`` says which rows are queries; every other row is a candidate
    for each of them, other queries included.  ``score`` is the Euclidean
    distance; equal distances go by ascending key.  About one neighbour in a
    hundred may be missed, with a farther one in its place.

    ``key`` must be a unique integer; rows without one take no part, nor do
    vectors that are null, empty or zero or have a null or non-finite component.
    Vectors are only compared with those of equal length.  Queries are sent to
    the vectors in blocks, each of which reads the vectors once.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).cast("long").alias("_key"), F.col(vector).cast("array<double>").alias("_vector"),
                     is_query.alias("_query"))
    rows = rows.filter(F.col("_key").isNotNull() & has_direction("_vector"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.select("_key", "_vector").repartition(parts, "_key")
    schema = "query_id long, _key long, score double"
    found = spark.createDataFrame([], schema)

    def searched(block: list[Vectors]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, matrix in shards(batches):
                for query_keys, queries in block:
                    if queries.shape[1] != matrix.shape[1]:
                        continue
                    hits = list(SortedLines(keys, matrix).nearest(query_keys, queries, k))
                    query = np.repeat([q for q, _, _ in hits], [len(near) for _, near, _ in hits])
                    columns = query, *(np.concatenate([h[i] for h in hits]) for i in (1, 2))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                     names=["query_id", "_key", "score"])

        return dealt.mapInArrow(search, schema)

    for block in query_blocks(rows.filter("_query").select("_key", "_vector")):
        found = found.union(searched(block))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "_key"))
    return (
        found.withColumn("rank", place)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("_key").alias(key), "score")
    )
