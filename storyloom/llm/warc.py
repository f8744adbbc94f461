"""WARC archives: written by Spark, and read even where they are damaged.

The reader checks each record.  Where a check fails it looks for the next
record, goes on from there, and reports the bytes it could not use.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from storyloom.session import scratch_path

VERSION = b"WARC/1.1\r\n"
NEXT_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
CHUNK = 1 << 16
# A shorter payload is stored each time, as a reference would hardly be smaller.
REVISIT_BYTES = 1000
FILE_RECORDS = 10_000
RECORDS = (
    "file string, offset long, length long, problem string, record_id string, "
    "record_type string, refers_to string, url string, payload binary"
)


@F.pandas_udf(BinaryType())
def compressed_member(records: pd.Series) -> pd.Series:
    """Each record as a gzip member without its last byte, which is zero.

    The last byte belongs to the record's size and is zero below 16 MB; a
    larger record gets an empty member after it, which ends in zero too.
    """
    members = (gzip.compress(r.encode() + END, 6, mtime=0) for r in records)
    return pd.Series([(m if m[-1] == 0 else m + gzip.compress(b"", mtime=0))[:-1] for m in members])


def write_archive(df: DataFrame, key: str, url: str, body: str, path: str) -> None:
    """Write a record for every row: its body as an HTTP response, or a reference to an equal one.

    Of equal bodies of at least 1000 bytes, that with the largest key is
    stored; the others refer to it.  Each record is compressed on its own, so
    that damage to one leaves the others readable.  A null body is empty.  Control characters
    in URLs are percent-encoded.  ``key`` must be unique.
    """
    pages = df.select(
        F.col(key).alias("_key"), F.col(url).alias("_url"),
        F.coalesce(F.col(body), F.lit("")).alias("_body"),
    )
    digests = pages.select(
        "_key", F.sha1(F.col("_body").cast("binary")).alias("_sha1"),
        F.octet_length("_body").alias("_size"),
    )
    large = digests.filter(F.col("_size") >= REVISIT_BYTES)
    stored = large.groupBy("_sha1").agg(F.max("_key").alias("_stored"), F.count("_key").alias("_n"))
    repeats = (
        large.join(stored.filter("_n > 1"), "_sha1")
        .filter("_key != _stored")
        .select("_key", "_stored", F.col("_sha1").alias("_same"))
    )
    rows = pages.join(repeats, "_key", "left")

    def header(name: str, value) -> list:
        return [F.lit(f"{name}: "), value, F.lit("\r\n")]

    def record_id(column):
        return F.concat(F.lit("<urn:record:"), column.cast("string"), F.lit(">"))

    safe_url = F.regexp_replace(F.coalesce("_url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    revisit = F.col("_stored").isNotNull()
    content = F.when(revisit, F.lit("")).otherwise(F.col("_body"))
    sha1 = F.coalesce("_same", F.sha1(F.col("_body").cast("binary")))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), content)
    record = F.concat(
        F.lit(VERSION.decode()),
        *header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        *header("WARC-Record-ID", record_id(F.col("_key"))),
        *header("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        *header("WARC-Target-URI", safe_url),
        *header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1)),
        F.when(revisit, F.concat(*header("WARC-Refers-To", record_id(F.col("_stored"))))).otherwise(""),
        *header("Content-Type", F.lit("application/http; msgtype=response")),
        *header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    # The text writer adds the zero byte that ends each member.
    (
        rows.select(compressed_member(record).cast("string").alias("value"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", FILE_RECORDS)
        .text(path)
    )


def parse_record(data: bytes, start: int) -> tuple[int, dict[str, str], bytes]:
    """The end, headers and payload of the record at ``start``; ValueError if a check fails."""
    if not NEXT_VERSION.match(data, start):
        raise ValueError("no version line")
    head = data.find(END, start)
    if head < 0:
        raise ValueError("headers do not end")
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {n.strip().lower(): v.strip() for n, _, v in (line.partition(":") for line in lines)}
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        raise ValueError("no length")
    body = head + len(END)
    end = body + int(size)
    if data[end : end + len(END)] != END:
        raise ValueError("no end where the length says")
    payload = data[body:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(END)[2]
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    hexadecimal = kind == "sha1" and len(digest) == 40
    if hexadecimal and headers.get("warc-type") != "revisit":
        if hashlib.sha1(payload).hexdigest() != digest.lower():
            raise ValueError("digest differs")
    return end + len(END), headers, payload


def read_member(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and its end."""
    member, plain = zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            raise ValueError("member does not end")
        plain.append(member.decompress(data[at : at + CHUNK]))
        at += CHUNK
    return b"".join(plain), min(at, len(data)) - len(member.unused_data)


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Records and gaps of an archive, in order: (offset, length, problem, headers, payload).

    ``problem`` is null for a record and says for a gap which check failed at
    its start.  A member of a compressed archive may hold any number of
    records; offsets and lengths are then those of the member, also for a gap
    inside it.  A member that cannot be decompressed whole is a gap.
    """
    version = NEXT_VERSION.search(data)
    compressed = data.find(MEMBER, 0, version.start() if version else None) >= 0
    return salvage_parts(data, compressed)


def salvage_parts(
    data: bytes, compressed: bool
) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """The records and gaps of plain data, or of each member's content."""
    at, gap, problem = 0, 0, None
    while at < len(data):
        try:
            if compressed:
                plain, end = read_member(memoryview(data), at)
            else:
                end, headers, payload = parse_record(data, at)
        except (ValueError, zlib.error) as failure:
            problem = problem or str(failure)
            if compressed:
                at = data.find(MEMBER, at + 1)
            else:
                found = NEXT_VERSION.search(data, at + 1)
                at = found.start() if found else -1
            if at < 0:
                break
            continue
        if at > gap:
            yield gap, at - gap, problem, {}, b""
        if compressed:
            for _, _, failed, headers, payload in salvage_parts(plain, False):
                yield at, end - at, failed, headers, payload
        else:
            yield at, end - at, None, headers, payload
        at = gap = end
        problem = None
    if gap < len(data):
        yield gap, len(data) - gap, problem, {}, b""


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records and gaps of the archives in a folder; a gap has a ``problem``, all else null.

    Archives may be plain or compressed.  Each is read whole by one task, so
    keep them to some hundred megabytes.
    """
    fields = ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "offset", "length", "problem", "record_id", "record_type", "refers_to", "url", "payload"]
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names
            )

        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for offset, length, problem, headers, payload in salvage(content.as_py()):
                    values = [headers.get(f) for f in fields]
                    payload = None if problem else payload
                    rows.append((file.as_py(), offset, length, problem, *values, payload))
                    if len(rows) == 1000:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Payload size and SHA-1 of every record; those of a revisit are of the record it refers to.

    They are null where that record was lost.  Payloads are read once.
    """
    path = scratch_path(records.sparkSession, "record-digests")
    records.filter(F.col("problem").isNull()).select(
        "record_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    ).write.parquet(path)
    found = records.sparkSession.read.parquet(path)
    revisit = F.col("record_type") == "revisit"
    sources = found.filter(~revisit).select(
        F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    referring = found.filter(revisit).drop("payload_bytes", "payload_digest")
    return found.filter(~revisit).unionByName(referring.join(sources, "refers_to", "left"))
