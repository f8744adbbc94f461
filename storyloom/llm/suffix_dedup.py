"""Find and remove passages that occur more than once in a corpus, byte for byte.

Every string of the given length is judged, wherever it starts.  Texts are cut
into pieces by their own content, so that equal strings always lie in pieces
with the same anchor: the string's part with the least hash.  Pieces whose
anchor is unique hold no repeats and go no further.  Equal pieces are folded
into one, and the pieces that differ meet in a run-length index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.llm.run_length_index import RunLengthIndex
from storyloom.llm.texts import in_parts
from storyloom.session import scratch_path

LENGTH = 200
# Anchor lengths as parts of the string length.  Anchors shared by very many
# different pieces are replaced by longer ones, at last by whole strings.
ANCHORS = (0.25, 0.75, 1.0)
ANCHOR_PIECES = 3_000
INDEX_BYTES = 1 << 19
BLOCK = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of the hash base and its inverse."""
    n = BLOCK + (1 << 16)
    byte = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    powers = [np.full(n, b & (1 << 64) - 1, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
    return byte, np.cumprod(powers[0]), np.cumprod(powers[1])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def cut_pieces(text: bytes, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of a text: anchor hash, piece hash, start, size, whether the anchor occurs again in it.

    Each string of ``length`` bytes starts in exactly one piece.  Very long
    texts are cut in blocks.
    """
    byte, power, inverse = hash_tables()
    for offset in range(0, len(text) - length + 1, BLOCK):
        raw = np.frombuffer(text[offset : offset + BLOCK + length - 1], np.uint8)
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(byte[raw] * power[: len(raw)], out=total[1:])
        grams = mixed((total[anchor:] - total[:-anchor]) * inverse[: len(raw) - anchor + 1])
        # The least hash in each string; of equal ones the last.
        least = grams & ~PLACE | PLACE - np.arange(len(grams), dtype=np.uint64)
        width, want = 1, length - anchor + 1
        while width < want:
            step = min(width, want - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        moved = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
        hashes = grams[(PLACE - (least[moved] & PLACE)).astype(np.int64)]
        new = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        start = moved[new]
        end = np.r_[start[1:], len(least)] - 1 + length
        digest = mixed((total[end] - total[start]) * inverse[start])
        again = np.diff(np.r_[new, len(moved)]) > 1
        yield hashes[new], digest, start + offset, end - start, again


def pieces(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """All pieces of all texts; ``texts`` has key columns a and b, and text as bytes."""
    names = ["a", "b", "anchor", "digest", "start", "size", "again"]
    schema = "a long, b long, anchor long, digest long, start long, size long, again boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows: list[list[np.ndarray]] = []
            for a, b, text in zip(*(batch.column(i) for i in range(3))):
                for hashes, digest, start, size, again in cut_pieces(text.as_py(), length, anchor):
                    keys = [np.full(len(start), k.as_py(), np.int64) for k in (a, b)]
                    rows.append([*keys, hashes.view(np.int64), digest.view(np.int64), start, size, again])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*rows)], names=names
                )

    return texts.select("a", "b", "text").mapInArrow(run, schema)


def index_repeats(batches: Iterator[pa.RecordBatch], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Repeats among pieces, which come sorted by anchor: text, from, to.

    A piece comes with its anchor, text and place, and the number of its copies.
    """
    held: list[tuple[int, int, int, int, bytes]] = []

    def found() -> pa.RecordBatch:
        # In the order of the corpus, so that of equal strings the first comes first.
        held.sort(key=lambda h: h[1:3])
        piece, start, end = RunLengthIndex([h[4] for h in held]).repeats(length, keep_first)
        if not keep_first:
            # Every copy of a piece that has any is a repeat as a whole.
            single = np.array([h[3] for h in held])[piece] == 1
            piece, start, end = piece[single], start[single], end[single]
        text, place = np.array([h[1:3] for h in held], np.int64)[piece].T
        columns = [text, place + start, place + end]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "from", "to"])

    size, anchor = 0, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size >= INDEX_BYTES and row[0] != anchor:
                yield found()
                held, size = [], 0
            anchor = row[0]
            held.append(row)
            size += len(row[4])
    if held:
        yield found()


def repeated_spans(
    texts: DataFrame, length: int, keep_first: bool = False, anchors: tuple[float, ...] = ANCHORS
) -> DataFrame:
    """(a, from, to) for stretches covered by strings that also start elsewhere; may overlap.

    ``texts`` holds parts of texts: the text's key a, the place b where the
    part begins, and its bytes.  With ``keep_first``, only strings that also
    start earlier count, in the order of a and place.
    """
    spark = texts.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    cut = stored(pieces(texts, length, round(length * anchors[0])), "pieces")
    shared = (
        cut.groupBy("anchor")
        .agg(
            F.count(F.lit(1)).alias("n"), F.max("again").alias("inner"),
            (F.min("digest") == F.max("digest")).alias("equal"),
        )
        .filter("n > 1 OR inner")
        .select("anchor", F.expr("equal AND NOT inner").alias("equal"))
    )
    shared = stored(cut.join(shared, "anchor").drop("again"), "shared-pieces")

    different = shared.filter("NOT equal")
    folded = different.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("a", "b", "start", "size")).alias("at")
    )
    wanted = folded.groupBy("at.a", "at.b").agg(
        F.collect_list(F.struct("anchor", "digest", "n", "at.start", "at.size")).alias("piece")
    )
    bodies = stored(
        texts.join(wanted, ["a", "b"])
        .select("a", "b", "text", F.explode("piece").alias("p"))
        .select(
            "p.anchor", "p.digest", "p.n", "a", F.expr("b + p.start AS b"),
            F.expr("substring(text, int(p.start) + 1, int(p.size))").alias("text"),
        ),
        "piece-texts",
    )
    crowded = bodies.groupBy("anchor").count().filter(F.col("count") > ANCHOR_PIECES).select("anchor")
    crowded = stored(crowded, "crowded-anchors")
    more = len(anchors) > 1 and bool(crowded.head(1))
    small = bodies.join(crowded, "anchor", "left_anti") if more else bodies
    found = (
        small.select("anchor", "a", "b", "n", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: index_repeats(batches, length, keep_first), "a long, `from` long, `to` long")
    )
    if more:
        rest = bodies.join(crowded, "anchor", "left_semi").select("a", "b", "text")
        found = found.union(repeated_spans(rest, length, keep_first, anchors[1:]))

    copied = bodies.filter("n > 1").select("anchor", "digest", F.expr("struct(a, b) AS first"))
    if keep_first:
        equal = shared.filter("equal").groupBy("anchor", "digest")
        copied = copied.union(equal.agg(F.min(F.expr("struct(a, b + start AS b)")).alias("first")))
        copies = shared.join(copied, ["anchor", "digest"]).filter("a != first.a OR b + start != first.b")
    else:
        copies = different.join(copied, ["anchor", "digest"], "left_semi").unionByName(shared.filter("equal"))
    return found.union(copies.select("a", F.expr("b + start"), F.expr("b + start + size")))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def repeated_passages(
    df: DataFrame, key: str, text: str, length: int = LENGTH, keep_first: bool = False
) -> DataFrame:
    """The key, text as bytes, and ``spans`` of every row: what a repeated string covers.

    A byte is covered if a string of ``length`` bytes around it also starts
    anywhere else, in the same text or another; all occurrences count, the
    first too.  With ``keep_first`` the string must also start earlier, in a
    text with a smaller key or before in the same one, so that one copy of
    everything stays; ``length`` is then 7 or more.  ``spans`` holds (from, to) in bytes, unsorted and overlapping;
    it is null where nothing repeats.  ``key`` must be a unique integer.  A
    null text is empty, and texts shorter than ``length`` never repeat.
    """
    rows = df.select(
        F.col(key).cast("long").alias("a"), F.lit(0).cast("long").alias("b"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
    )
    spans = repeated_spans(rows, length, keep_first).groupBy("a").agg(
        F.collect_list(F.struct("from", "to")).alias("spans")
    )
    return rows.drop("b").join(spans, "a", "left").withColumnRenamed("a", key)


def cut_passages(passages: DataFrame, key: str, with_text: bool = False) -> DataFrame:
    """Remove the spans: key, n_bytes, n_removed, n_spans, kept_sha256 and, if asked, kept.

    ``kept`` is text again: a character that a span cuts through is dropped.
    """
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * with_text]
    kind = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                ranges = merged([(s["from"], s["to"]) for s in spans.as_py() or []])
                edges = [0, *(e for r in ranges for e in r), len(text)]
                kept = b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))
                row = (len(text), len(text) - len(kept), len(ranges), hashlib.sha256(kept).hexdigest())
                rows.append((*row, *[kept.decode("utf-8", "ignore")] * with_text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in zip(*rows))], names=[key, *names]
            )

    return passages.select(key, "text", "spans").mapInArrow(run, f"`{key}` long, {kind}")
