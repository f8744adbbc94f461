"""WARC archives, token files, packing and shards on made-up rows."""

from __future__ import annotations

import glob
import gzip
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storyloom.llm import packing, sharding, token_files, tokens, warc
from storyloom.llm.ordering import with_rank

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pages(spark):
    body = "<p>" + "long text " * 200
    rows = [(1, "http://a/\r\nX: y", body), (2, None, body), (3, "http://c", "short"), (4, "http://d", "short"),
            (5, "http://é", None), (6, "http://f", "\r\n\r\nWARC/1.1\r\n\r\n é"), (7, "http://g", body), (8, "h", "")]
    return spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, payload int")


def test_archive_round_trip(spark, pages, tmp_path):
    warc.write_archive(pages, "page_id", "url", "html", str(tmp_path / "a"))
    records = warc.read_archive(spark, str(tmp_path / "a"))
    assert records.filter("problem is not null").count() == 0
    found = {r["record_id"]: r for r in warc.resolve_revisits(records).collect()}
    assert len(found) == 8
    for page in pages.collect():
        row, body = found[f"<urn:record:{page['page_id']}>"], (page["html"] or "").encode()
        revisit = page["page_id"] in (1, 2)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == ("<urn:record:7>" if revisit else None)
    plain = b"".join(gzip.open(f).read() for f in glob.glob(str(tmp_path / "a/part-*")))
    assert [p for *_, p, h, _ in warc.salvage(plain) if p] == []
    assert len(list(warc.salvage(plain))) == 8


def test_large_record_is_a_valid_archive(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "x" * (17 << 20)), (2, "v", "y")], "page_id long, url string, html string")
    warc.write_archive(df.coalesce(1), "page_id", "url", "html", str(tmp_path / "a"))
    rows = warc.resolve_revisits(warc.read_archive(spark, str(tmp_path / "a"))).collect()
    assert sorted(r["payload_bytes"] for r in rows) == [1, 17 << 20]


def record(name: str, body: bytes) -> bytes:
    digest = hashlib.sha1(body).hexdigest()
    head = f"WARC/1.0\r\nWARC-Record-ID: {name}\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(body)}"
    return head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_damaged_archives_are_salvaged(packed):
    # Deliberately corrupted records, made up for this test.
    parts = [record(str(i), bytes(random.Random(i).choices(range(256), k=300))) for i in range(6)]
    parts = [gzip.compress(p) for p in parts] if packed else parts
    parts[0] = parts[0][40:]
    parts[2] = parts[2][:150] + b"?" + parts[2][151:]
    parts[5] = parts[5][:-30]
    found = list(warc.salvage(b"".join(parts)))
    assert [h["warc-record-id"] for _, _, p, h, _ in found if p is None] == ["1", "3", "4"]
    gaps = [(o, n) for o, n, p, _, _ in found if p]
    starts = [0, *itertools.accumulate(map(len, parts))]
    assert gaps == [(starts[i], len(parts[i])) for i in (0, 2, 5)]
    assert list(warc.salvage(b"")) == []
    assert [x[:2] for x in warc.salvage(b"nothing here")] == [(0, 12)]


def test_all_records_of_a_shared_member_are_found():
    # Records and damage are made up for this test.
    parts = [record(str(i), b"body %d" % i) for i in range(5)]
    parts[2] = parts[2].replace(b"body", b"BODY")
    first, second = gzip.compress(b"".join(parts[:4]) + b"rest"), gzip.compress(parts[4])
    found = [(o, n, p is None, h.get("warc-record-id")) for o, n, p, h, _ in warc.salvage(first + second)]
    whole = (0, len(first))
    assert found == [
        (*whole, True, "0"), (*whole, True, "1"), (*whole, False, None), (*whole, True, "3"),
        (*whole, False, None), (len(first), len(second), True, "4"),
    ]


TEXTS = ["Hello, world! It's 3.5%", None, "", "  two\n\nlines\t\x1c tab", "<|endoftext|> don't", "É e\u0301 ½ 漢字 \U0001f600x",
         "a" * 3000, "\x7f\x01", "x's 'S WE'LL", "repeat repeat", "repeat repeat"]


def test_word_cache_gives_the_tokenizers_ids():
    tokenizer, ids = Tokenizer.from_file(TOKENIZER), tokens.word_ids(tokens.read_tokenizer(TOKENIZER))
    rng = random.Random(1)
    odd = ["".join(rng.choices("aB9 '.\n<|>_é\u0301\u00a0s\t#", k=40)) for _ in range(500)]
    for text in [t or "" for t in TEXTS] + odd:
        expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert ids.encode(text.encode()) == expected, repr(text)


def test_token_files_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(7 * i % 11, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    path = str(tmp_path / "t")
    token_files.write_token_files(df, "doc_id", "text", tokens.read_tokenizer(TOKENIZER), 2, path)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    stored = token_files.read_token_files(spark, path)
    sums = {r[0]: tuple(r)[1:] for r in token_files.ids_checksum(stored, "doc_id").collect()}
    texts = {r["doc_id"]: r["text"] for r in df.collect()}
    for row in stored.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["ids"], row["start"], row["n_tokens"]) == (ids, start, len(ids))
        assert sums[row["doc_id"]] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(sums) == len(TEXTS)
    token_files.write_token_files(df.limit(0), "doc_id", "text", tokens.read_tokenizer(TOKENIZER), 2, str(tmp_path / "e"))


def test_bucket_bounds_are_optimal():
    rng = random.Random(1)
    for _ in range(40):
        sizes = sorted(rng.choices(range(1, 15), k=12))
        steps = [(n, sizes.count(n), n * sizes.count(n)) for n in sorted(set(sizes))]
        for k in (1, 2, 3, 20):
            def padding(bounds):
                return sum(min(b for b in bounds if b >= n) - n for n in sizes)

            lengths = sorted(set(sizes))
            best = min(
                padding(c) for c in itertools.combinations(lengths, min(k, len(lengths))) if c[-1] == lengths[-1]
            )
            assert padding(packing.bucket_bounds(steps, k)) == best
    assert packing.bucket_bounds([], 3) == []


def test_packing_keeps_every_row_within_budget(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, 0, 3, 3, 40, 5000, 70_000]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, n long, width long")
    packed = packing.pack(df, "doc_id", "n", 3, 6000).collect()
    assert sorted((r["doc_id"], r["n"]) for r in packed) == [(i, n or 0) for i, n, _ in rows]
    assert len({r["width"] for r in packed}) == 3
    batches = {}
    for r in packed:
        assert r["n"] <= r["width"]
        batches.setdefault((r["bucket"], r["batch"]), []).append(r)
    for batch in batches.values():
        assert sorted(r["slot"] for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or len(batch) * batch[0]["width"] <= 6000
    assert packing.pack(df.limit(0), "doc_id", "n", 3, 6000).count() == 0


def test_no_bucket_is_wider_than_its_longest_row(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate([3, 2, 5001, 4000, 70_001])], "doc_id long, n long")
    packed = packing.pack(df, "doc_id", "n", 3, 6000).collect()
    assert {r["width"] for r in packed} == {3, 5001, 70_001}


@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2), (4, 1)])
def test_hilbert_curve_moves_one_step_at_a_time(dimensions, bits):
    cells = sorted(
        itertools.product(range(1 << bits), repeat=dimensions), key=lambda c: sharding.hilbert_index(c, bits)
    )
    assert [sharding.hilbert_index(c, bits) for c in cells] == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_shards_are_even_and_prune_files(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("shard", F.lit("x"))
    rows = sharding.shard_documents(documents, 16).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r[0] for r in documents.select("doc_id").collect())
    sizes = {r["doc_id"]: len((r["text"] or "").encode()) + 1 for r in documents.collect()}
    shards = [sorted((r for r in rows if r["shard"] == s), key=lambda r: r["slot"]) for s in range(16)]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    assert all([r["slot"] for r in shard] == list(range(len(shard))) for shard in shards)
    assert all(r["size"] == sizes[r["doc_id"]] for r in rows)
    spread = max(sizes.values()) - min(sizes.values())
    narrow = [max(r["size"] for r in s) - min(r["size"] for r in s) < spread / 4 for s in shards]
    assert sum(narrow) >= 8
    assert sharding.shard_documents(documents.limit(0), 16).count() == 0


def test_rank_with_ties_and_nulls(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 1, 1, 2])) for i in range(500)]
    ranked, n = with_rank(spark.createDataFrame(rows, "id long, v int"), ["v", "id"])
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert n == 500
    assert [(r["id"], r["v"]) for r in ranked.orderBy("rank").collect()] == expected
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(500))


def test_shards_follow_texts_that_begin_alike(spark):
    rows = [(i, f"https://www.example.org/{i % 16:02}", (i * 7) % 640) for i in range(640)] + [(640, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    shards = sharding.hilbert_shards(df, ["source", "size"], "doc_id", 16).toPandas()
    assert list(shards.columns) == ["doc_id", "source", "size", "shard", "slot"] and len(shards) == 641
    assert shards.groupby("shard")["source"].nunique().max() <= 6
