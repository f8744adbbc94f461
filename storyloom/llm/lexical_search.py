"""Ranked lexical search: the best documents for each item, by dense matrix products.

A document's score for an item is the sum, over the item's terms, of the
term's weight times its impact on the document.  Weights and impacts are whole
numbers, and a product of tiles (items x terms, terms x documents) sums them in
doubles.  A tile has so few terms that no sum in it reaches 2**53, so every
score is exact; tiles are added up as 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from storyloom.llm.texts import in_parts, map_texts
from storyloom.session import scratch_path

# Digits, letters and all characters beyond ASCII make terms; A-Z count as a-z.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
# Items are searched in blocks of about so many terms in all, which bounds what
# the driver holds and ships.  Each block reads the documents once.
BLOCK_TERMS = 500_000
TILE_ITEMS = 256
TILE_TERMS = 4_096
# An impact is below 1000000000 / 1000, and a weight below this for any number
# of documents that 64 bits can count.
MOST_IMPACT = 1_000_000
MOST_WEIGHT = 50_000
assert TILE_TERMS * MOST_IMPACT * MOST_WEIGHT < 1 << 53


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class ItemTile:
    """Items with a compact vocabulary of their own; entries are sorted by column."""

    column: np.ndarray  # of each term of the block; -1 if no item here has it
    width: int
    item: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    first: int
    items: int


def item_tiles(items: list[np.ndarray], weights: np.ndarray) -> list[ItemTile]:
    tiles = []
    for first in range(0, len(items), TILE_ITEMS):
        part = items[first : first + TILE_ITEMS]
        found = np.concatenate(part)
        column = np.full(len(weights), -1)
        used = np.unique(found)
        column[used] = np.arange(len(used))
        item = np.repeat(np.arange(len(part)), [len(terms) for terms in part])
        tiles.append(ItemTile(column, len(used), item, column[found], weights[found], first, len(part)))
    return tiles


def tile_scores(tile: ItemTile, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
    """The exact scores (items x documents) of a tile of documents."""
    scores = np.zeros((tile.items, docs), np.int64)
    column = tile.column[term]
    for low in range(0, tile.width, TILE_TERMS):
        width = min(TILE_TERMS, tile.width - low)
        here = (column >= low) & (column < low + width)
        impacts = np.zeros((width, docs))
        impacts[column[here] - low, doc[here]] = impact[here]
        here = (tile.term >= low) & (tile.term < low + width)
        weights = np.zeros((tile.items, width))
        weights[tile.item[here], tile.term[here] - low] = tile.weight[here]
        scores += (weights @ impacts).astype(np.int64)
    return scores


class Leaders:
    """The k best documents of each item so far; of equal scores, the lower keys are better."""

    def __init__(self, items: int, k: int) -> None:
        self.k = k
        self.item = self.key = self.score = np.zeros(0, np.int64)
        self.least = np.ones(items, np.int64)

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        least = self.least
        if len(keys) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        # All documents that tie with the k-th best stay until keys decide.
        item, column = np.nonzero(scores >= least[:, None])
        score = np.r_[self.score, scores[item, column]]
        item, key = np.r_[self.item, item], np.r_[self.key, keys[column]]
        order = np.lexsort((key, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        order = order[place < self.k]
        self.item, self.key, self.score = item[order], key[order], score[order]
        last = place[place < self.k] == self.k - 1
        self.least[self.item[last]] = self.score[last]


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """Lists of (key, distinct terms), read from the items one partition at a time."""
    rows = map_texts(
        items, key, text, lambda: lambda t: (sorted(set(split_terms(t))),), "_terms array<binary>"
    ).filter("size(_terms) > 0")
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append((row[0], [bytes(term) for term in row[1]]))
        size += len(row[1])
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_block(docs: DataFrame, key: str, text: str, block: list[tuple], out: StructType, k: int) -> DataFrame:
    """Each task's best documents for the items of a block: _item (its place), item key, key, score."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in block for t in terms}))}

    def setup():
        def count(document: bytes) -> tuple:
            terms = split_terms(document)
            found = Counter(terms)
            known = found.keys() & vocabulary.keys()
            return len(terms), [vocabulary[t] for t in known], [found[t] for t in known]

        return count

    path = scratch_path(spark, "item-terms")
    counted = map_texts(docs, key, text, setup, "_n long, _terms array<int>, _counts array<long>")
    counted.filter("_n > 0").write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, length = counted.agg(F.count("_n"), F.sum("_n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("_terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    tiles = item_tiles([np.array([vocabulary[t] for t in terms]) for _, terms in block], weights)
    names = [name for name, _ in block]
    arrow = to_arrow_schema(out)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = [Leaders(tile.items, k) for tile in tiles]
        for batch in in_parts(batches):
            keys, n = (batch.column(i).to_numpy() for i in (0, 1))
            sizes = batch.column(2).value_lengths().to_numpy()
            term, count = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            doc = np.repeat(np.arange(len(keys)), sizes)
            norm = 10 + 90 * n * n_docs // length
            impact = 1_000_000_000 * count // (1000 * count + 8 * norm[doc])
            for tile, best in zip(tiles, leaders):
                best.add(tile_scores(tile, doc, term, impact, len(keys)), keys)
        for tile, best in zip(tiles, leaders):
            item = tile.first + best.item
            values = item, [names[i] for i in item], best.key, best.score
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, arrow)], schema=arrow)

    return counted.mapInArrow(rank, out)


def rank_documents(
    docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, k: int = 10
) -> DataFrame:
    """The ``k`` best documents for every item: item key, rank (from 1), key, score.

    Terms are runs of ASCII letters and digits and of any characters beyond
    ASCII, with A-Z as a-z.  A term counts for more the fewer documents hold
    it, and the more often it occurs in a document, given that document's
    length.  Only scores above 0 are listed, equal scores by ascending key.

    ``key`` must be a unique integer; rows without one take no part.  Null and
    empty texts have no terms: such documents are not counted, and such items
    have no rows.  Each row of ``items`` is an item of its own, even if its key
    repeats or is null.  Other columns are not read.
    """
    spark = docs.sparkSession
    out = StructType([
        StructField("_item", LongType()),
        StructField("_name", items.schema[item_key].dataType),
        StructField("_doc", LongType()),
        StructField("score", LongType()),
    ])
    docs = docs.select(F.col(key).cast("long").alias(key), text).filter(F.col(key).isNotNull())
    best = spark.createDataFrame([], StructType([*out, StructField("rank", LongType())]))
    place = F.row_number().over(Window.partitionBy("_item").orderBy(F.desc("score"), "_doc"))
    for block in item_blocks(items, item_key, item_text):
        found = rank_block(docs, key, text, block, out, k)
        best = best.union(found.withColumn("rank", place).filter(F.col("rank") <= k))
    return best.select(
        F.col("_name").alias(item_key), F.col("rank").cast("int").alias("rank"), F.col("_doc").alias(key), "score"
    )
