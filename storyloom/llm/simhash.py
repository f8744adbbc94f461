"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits.  Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.  Fingerprints are dealt into
shards that share some of their bits: of ``radius + 1`` blocks of bits, two
fingerprints within the radius agree in at least one, so no link is lost.  In
each shard a BK-tree finds them: a node's children are keyed by their distance
to it, and a search follows only keys within the radius of its own distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.llm.components import components
from storyloom.llm.texts import map_texts
from storyloom.session import scratch_path

SEED = 42
# A shard with more fingerprints is dealt again by further bits, so that every
# tree stays small, however similar the documents.
SHARD_ROWS = 4_000
# Pairs of search and tree node that are looked at together.
FRONT = 1 << 20


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a text; 0 if it has no words.

    Words are lower-cased (A-Z) and cut at white space.  Each run of
    ``shingle`` words counts as often as it occurs; a shorter text is one run.
    A bit is set if it is set in over half of the runs' hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *(ends[:-1].tolist())]
    runs = zip(starts, (ends[shingle - 1 :] - 1).tolist() or [len(line)])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], SEED) for i, j in runs], "<u8").view(np.uint8)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 19):
        bits = np.unpackbits(hashes[i : i + (1 << 19)].reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes) // 8, bitorder="little")
    return int(majority.view("<i8")[0])


class BKForest:
    """BK-trees over 64-bit fingerprints, one for each shard, built level by level.

    ``shard`` must be ascending, and fingerprints distinct within a shard.
    """

    def __init__(self, shard: np.ndarray, prints: np.ndarray) -> None:
        self.prints = prints
        first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        self.root = np.repeat(first, np.diff(np.r_[first, len(shard)]))
        rows = np.flatnonzero(self.root != np.arange(len(shard)))
        node = self.root[rows]
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(rows):
            edge = node * 65 + np.bitwise_count(prints[rows] ^ prints[node])
            keys, index, back = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            children.append(rows[index])
            node = rows[index][back]
            rows, node = rows[node != rows], node[node != rows]
        order = np.argsort(np.concatenate(edges), kind="stable")
        self.edges = np.concatenate(edges)[order]
        self.children = np.concatenate(children)[order]

    def pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of rows within the radius, the later row first, a part at a time."""
        stack = [(np.arange(len(self.root)), self.root)]
        while stack:
            row, node = stack.pop()
            if len(row) > FRONT:
                stack += [(row[FRONT:], node[FRONT:])]
                row, node = row[:FRONT], node[:FRONT]
            apart = np.bitwise_count(self.prints[row] ^ self.prints[node]).astype(np.int64)
            near = (apart <= radius) & (node < row)
            if near.any():
                yield row[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), "right")
            n = high - low
            if n.any():
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                stack.append((np.repeat(row, n), self.children[np.repeat(low, n) + step]))


def spanning_links(forest: BKForest, radius: int) -> np.ndarray:
    """For each row, the least row it is connected to by pairs within the radius."""
    least = np.arange(len(forest.root))
    for a, b in forest.pairs(radius):
        while True:
            x, y = least[a], least[b]
            if (x == y).all():
                break
            np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
            while (least[least] != least).any():
                least = least[least]
    return least


def shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) inside each shard; batches hold mask, block, print and node, by shard."""
    held: list[pa.RecordBatch] = []

    def search(table: pa.Table) -> pa.RecordBatch:
        mask, block, prints, node = (table.column(i).to_numpy() for i in range(4))
        shard = np.cumsum(np.r_[False, (mask[1:] != mask[:-1]) | (block[1:] != block[:-1])])
        least = spanning_links(BKForest(shard, prints.view(np.uint64)), radius)
        linked = least != np.arange(len(least))
        return pa.RecordBatch.from_arrays(
            [pa.array(node[linked]), pa.array(node[least[linked]])], names=["a", "b"]
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        # The last shard of a batch may go on in the next one.
        mask, block = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        last = np.flatnonzero((mask != mask[-1]) | (block != block[-1]))
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut or (held and (held[-1][0][-1], held[-1][1][-1]) != (batch[0][0], batch[1][0])):
            yield search(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield search(pa.Table.from_batches(held))


def blocks(mask: int, radius: int) -> list[int]:
    """Cut the bits that ``mask`` leaves free into radius + 1 runs; each joins the mask."""
    free = [i for i in range(64) if not mask >> i & 1]
    runs = np.array_split(free, radius + 1)
    return [mask | sum(1 << int(i) for i in run) for run in runs]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all rows within the radius; columns: print (distinct), node."""
    spark = prints.sparkSession
    links, masks, rows = None, [0], prints.select(F.lit(0).cast("long").alias("mask"), "print", "node")
    while True:
        finer = {m: blocks(m, radius) for m in masks}
        parts = [
            rows.filter(F.col("mask") == signed(m)).select(
                F.explode(F.expr(f"array({','.join(f'{signed(x)}L' for x in xs)})")).alias("mask"),
                "print",
                "node",
            )
            for m, xs in finer.items()
        ]
        dealt = parts[0]
        for part in parts[1:]:
            dealt = dealt.union(part)
        path = scratch_path(spark, "fingerprint-shards")
        dealt.withColumn("block", F.col("print").bitwiseAND(F.col("mask"))).write.parquet(path)
        dealt = spark.read.parquet(path)
        masks = sorted({x for xs in finer.values() for x in xs})
        sizes = dealt.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("n"))
        large = sizes.filter(F.col("n") > SHARD_ROWS).select("mask", "block")
        more = bool(large.head(1)) and all(bin(m).count("1") + radius < 64 for m in masks)
        small = dealt.join(large, ["mask", "block"], "left_anti") if more else dealt
        found = (
            small.select("mask", "block", "print", "node")
            .repartition("mask", "block")
            .sortWithinPartitions("mask", "block", "node")
            .mapInArrow(lambda batches: shard_links(batches, radius), "a long, b long")
        )
        links = links.union(found) if links else found
        if not more:
            return links
        rows = dealt.join(large, ["mask", "block"], "left_semi").select("mask", "print", "node")


def near_duplicates(
    df: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """The key of every document, its fingerprint and ``component_id``.

    A component holds the documents that links of at most ``radius`` bits
    connect; its id is its least key.  ``key`` must be a unique integer.  Null
    and empty texts have fingerprint 0 and are linked like any other.  Copies
    share a fingerprint, of which only one travels on, so a large group of
    copies costs no more than one document.  An empty table stays empty.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "fingerprints")
    map_texts(df, key, text, lambda: lambda t: (simhash(t, shingle),), "print long").write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("print").agg(F.min(F.col(key).cast("long")).alias("node"))
    roots = components(link_fingerprints(distinct, radius), "a", "b")
    classes = distinct.join(roots, "node", "left").select(
        "print", F.coalesce("root", "node").alias("component_id")
    )
    return rows.join(classes, "print").select(
        key, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
