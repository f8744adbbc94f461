"""The trie of conversation openings, built from adaptive radix trees.

A turn becomes a 16-byte id, and a conversation the ids of its turns in a row.
Conversations are sorted by these bytes and cut into runs.  Each run becomes a
radix tree, whose nodes at whole turns are nodes of the trie.  Trie nodes on
the edge of a run may go on in the next run; only these few are joined
afterwards.  So an opening shared by most conversations is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storyloom.session import maybe_broadcast, scratch_path

# A turn's id: the length of its text in 4 bytes, then 12 bytes of a digest.
LENGTH_BYTES = 4
ID_BYTES = 16
# Conversations in one radix tree, and the range of ids whose list is one text.
TREE_ROWS = 50_000
LIST_IDS = 100_000

RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = pa.schema(
    [("path", pa.binary()), ("parent", pa.binary()), ("chars", pa.int64())]
    + [(name, pa.int64()) for name in RESULT]
    + [("ends_sha256", pa.string())]
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Node:
    """A run of bytes that all keys below share, then a branch for each next byte.

    Branches grow through three layouts: up to 16 bytes listed beside their
    nodes, up to 48 nodes behind an index of 256 places, and 256 nodes.
    """

    __slots__ = ("run", "end", "index", "nodes")

    def __init__(self, run: bytes, end: tuple | None = None) -> None:
        self.run, self.end = run, end
        self.index, self.nodes = bytearray(), []

    def branch(self, byte: int) -> Node | None:
        if self.index is None:
            return self.nodes[byte]
        if len(self.index) <= 16:
            place = self.index.find(byte)
            return self.nodes[place] if place >= 0 else None
        place = self.index[byte]
        return self.nodes[place] if place < 48 else None

    def add(self, byte: int, node: Node) -> None:
        if self.index is not None and len(self.index) == 16:
            index = bytearray([48]) * 256
            for place, known in enumerate(self.index):
                index[known] = place
            self.index = index
        if self.index is not None and len(self.nodes) == 48:
            self.nodes = [self.branch(b) for b in range(256)]
            self.index = None
        if self.index is None:
            self.nodes[byte] = node
            return
        if len(self.index) < 16:
            self.index.append(byte)
        else:
            self.index[byte] = len(self.nodes)
        self.nodes.append(node)

    def split(self, at: int) -> None:
        """Keep ``at`` bytes of the run; all else moves to a new node below."""
        lower = Node(self.run[at + 1 :], self.end)
        lower.index, lower.nodes = self.index, self.nodes
        byte, self.run, self.end = self.run[at], self.run[:at], None
        self.index, self.nodes = bytearray(), []
        self.add(byte, lower)


def insert(node: Node, key: bytes, end: tuple) -> None:
    at = 0
    while True:
        if not key.startswith(node.run, at):
            same = next((i for i, (a, b) in enumerate(zip(node.run, key[at:])) if a != b), len(key) - at)
            node.split(same)
        at += len(node.run)
        if at == len(key):
            node.end = end
            return
        below = node.branch(key[at])
        if below is None:
            node.add(key[at], Node(key[at + 1 :], end))
            return
        node, at = below, at + 1


def turn_nodes(root: Node) -> Iterator[tuple[bytes, int, tuple | None]]:
    """(path, place of the parent, end) of every whole-turn depth, parents first."""
    stack, place = [(root, b"", -1, -1)], -1
    while stack:
        node, above, done, parent = stack.pop()
        path = above + node.run
        first = done // ID_BYTES * ID_BYTES + ID_BYTES if done >= 0 else 0
        for size in range(first, len(path) + 1, ID_BYTES):
            yield path[:size], parent, node.end if size == len(path) else None
            place += 1
            parent = place
        branches = range(256) if node.index is None or len(node.index) == 256 else node.index
        for byte in branches:
            if below := node.branch(byte):
                stack.append((below, path + bytes([byte]), len(path), parent))


def tree_rows(ends: list[tuple]) -> list[list]:
    """The trie nodes of a run of conversations, (path, end) in ascending order.

    A node on the edge of the run has its path and sums that lack what its
    neighbours know; all others are finished and have none.
    """
    root = Node(b"")
    for path, end in ends:
        insert(root, path, end)
    first, last = ends[0][0], ends[-1][0]
    nodes = []
    for path, parent, end in turn_nodes(root):
        chars = int.from_bytes(path[-ID_BYTES : LENGTH_BYTES - ID_BYTES])
        edge = first.startswith(path) or last.startswith(path)
        n, least, digest = end or (0, None, None)
        nodes.append(([path if edge else None, None, chars, least, len(path) // ID_BYTES, None,
                       n, 0, 0, 0, digest], parent))
    for row, parent in reversed(nodes):
        if row[0] is None:
            finish(row)
        if parent >= 0:
            above = nodes[parent][0]
            above[3] = row[3] if above[3] is None else min(above[3], row[3])
            above[6] += row[6]
            if row[0] is None:
                add_below(above, row)
    for row, parent in nodes:
        if parent >= 0:
            row[1], row[5] = nodes[parent][0][0], nodes[parent][0][3]
    return [row for row, _ in nodes]


def finish(row: list) -> None:
    """Complete a node once all nodes below it are."""
    row[8] = row[8] or 1
    row[9] += (row[6] - 1) * row[2]
    row[10] = row[10] or NO_ENDS


def add_below(above: list, row: list) -> None:
    above[7] += 1
    above[8] += row[8]
    above[9] += row[9]


def listed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, tuple]]:
    """(path, (members, least id, digest of their ids)) of equal conversations, from parts in order."""
    parts = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for path, same in groupby(parts, key=lambda part: part[0]):
        n, least, digest = 0, None, hashlib.sha256()
        for _, _, size, first, ids in same:
            digest.update(b"," * bool(n) + ids.encode())
            n, least = n + size, first if least is None else least
        yield path, (n, least, digest.hexdigest())


def batch_of(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), NODE)], schema=NODE)


def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = []
    for end in listed_ends(batches):
        run.append(end)
        if len(run) == TREE_ROWS:
            yield batch_of(tree_rows(run))
            run = []
    if run:
        yield batch_of(tree_rows(run))


def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes on the edges of runs, which come in order of their paths."""
    parts = (list(row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    above: list[list] = []
    done: list[list] = []

    def close() -> None:
        row = above.pop()
        finish(row)
        if above:
            add_below(above[-1], row)
        done.append(row)

    for path, same in groupby(parts, key=lambda part: part[0]):
        row = next(same)
        for more in same:
            row[3] = min(row[3], more[3])
            row[6:10] = [a + b for a, b in zip(row[6:10], more[6:10])]
            row[10] = row[10] or more[10]
        while above and above[-1][0] != path[:-ID_BYTES]:
            close()
        row[5] = above[-1][3] if above else None
        above.append(row)
        if len(done) >= 10_000:
            yield batch_of(done)
            done.clear()
    while above:
        close()
    if done:
        yield batch_of(done)


def turn_id(role: str, text: str) -> Column:
    """A turn's id as 32 hex digits; null counts as empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"), 256)
    return F.concat(F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"),
                    F.substring(digest, 1, 2 * (ID_BYTES - LENGTH_BYTES)))


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row for every distinct opening: the first ``depth`` turns of one or more conversations.

    ``conv_id`` is the least id of the ``n_convs`` conversations that begin
    so, and ``parent_conv_id`` that of the opening one turn shorter (null for
    the root, which has no turns).  ``n_children`` counts the openings one turn
    longer, and ``n_leaves`` those below that nothing follows.
    ``saved_tokens`` are the characters of last turns, here and below, that
    need not be processed again for each further conversation.  ``ends_sha256``
    is the SHA-256 of the ascending, comma-joined ids of the conversations that
    end here.

    ``key`` must be an integer; turns without one are left out.  Turns are put
    in ascending order of ``turn``, null first; turns in the same place are put
    in an order that only their content decides.  A null role or text counts as
    empty.  ``conversations`` may name conversations without turns; they end at
    the root.  Without any conversation there are no rows.  One conversation's
    ids (16 bytes a turn) must fit a row.
    """
    spark = turns.sparkSession
    named = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"),
        F.struct(F.col(turn).isNotNull().alias("placed"), F.col(turn).alias("turn"), turn_id(role, text).alias("id")).alias("turn"),
    )
    ids = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["id"])
    paths = named.groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("path"))
    if conversations is not None:
        every = conversations.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id")).distinct()
        paths = every.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    lists = paths.groupBy("path", F.expr(f"conv_id div {LIST_IDS}").alias("part")).agg(
        F.count("conv_id").alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    path = scratch_path(spark, "conversation-paths")
    lists.write.parquet(path)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grown = (
        spark.read.parquet(path)
        .repartitionByRange(tasks, "path")
        .sortWithinPartitions("path", "part")
        .mapInArrow(grow_trees, from_arrow_schema(NODE))
    )
    path = scratch_path(spark, "conversation-trees")
    grown.write.parquet(path)
    grown = spark.read.parquet(path)
    # Two paths for each run at most, so one task can join them.
    edges = grown.filter("path IS NOT NULL").repartition(1).sortWithinPartitions("path")
    path = scratch_path(spark, "conversation-edges")
    edges.mapInArrow(join_edges, from_arrow_schema(NODE)).write.parquet(path)
    edges = spark.read.parquet(path)
    above = maybe_broadcast(edges.select(F.col("path").alias("parent"), F.col("conv_id").alias("_above")))
    inner = grown.filter("path IS NULL").join(above, "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("_above", "parent_conv_id"))
    columns = [*RESULT, "ends_sha256"]
    return inner.select(columns).union(edges.select(columns))
