"""Repeated passages and near duplicates, against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from storyloom.llm import simhash, suffix_dedup
from storyloom.llm.components import components
from storyloom.llm.run_length_index import RunLengthIndex

SCHEMA = "doc_id long, text string, spans string, print long, a int"


def made_up_texts(seed: int) -> list[str | None]:
    """Random words with copies, edited copies, shared passages, runs of one letter and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghié ", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=30))
    texts += [texts[i][:50] + passage + texts[i][50:] for i in range(6)]
    texts += [texts[i] for i in range(10, 14)] * 2
    texts += [texts[i].replace("a", "b", 1) for i in range(14, 20)]
    texts += ["x" * 500, "x" * 90, "xy" * 200, "", "  \n", None, None, "one", "One", "one two"]
    return texts


def covered(texts: list[bytes], length: int, keep_first: bool = False) -> list[np.ndarray]:
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    if keep_first:
        count = Counter()
    out = []
    for t in texts:
        mask = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            count[t[i : i + length]] += keep_first
            if count[t[i : i + length]] > 1:
                mask[i : i + length] = True
        out.append(mask)
    return out


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("alphabet", [b"ab", b"abcdefgh\x00\xff"])
def test_index_finds_all_repeats(alphabet, keep_first):
    rng = random.Random(3)
    for length in (7, 8, 13, 20, 30) if keep_first else (1, 3, 8, 20):
        for _ in range(25):
            texts = [bytes(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(6)]
            texts += [b"a" * 70, texts[0] + b"ab" * 20 + texts[0]]
            got = [np.zeros(len(t), bool) for t in texts]
            for text, start, end in zip(*RunLengthIndex(texts).repeats(length, keep_first)):
                got[text][start:end] = True
            assert all((g == w).all() for g, w in zip(got, covered(texts, length, keep_first)))


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("crowd", [5_000, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, crowd, keep_first):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_PIECES", crowd)
    texts = made_up_texts(1)
    df = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    passages = suffix_dedup.repeated_passages(df, "doc_id", "text", 40, keep_first)
    got = {r[0]: tuple(r)[1:] for r in suffix_dedup.cut_passages(passages, "doc_id").collect()}
    raw = [(t or "").encode() for t in texts]
    assert len(got) == len(texts)
    for i, (text, mask) in enumerate(zip(raw, covered(raw, 40, keep_first))):
        kept = bytes(np.frombuffer(text, np.uint8)[~mask])
        spans = int((np.diff(np.r_[0, mask.astype(int)]) == 1).sum())
        assert got[i] == (len(text), int(mask.sum()), spans, hashlib.sha256(kept).hexdigest()), i


def test_long_texts_are_cut_in_blocks(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK", 100)
    text = bytes(random.Random(5).choices(b"abc", k=1000))
    starts = [
        i
        for _, _, start, size, _ in suffix_dedup.cut_pieces(text, 40, 10)
        for s, n in zip(start.tolist(), size.tolist())
        for i in range(s, s + n - 39)
    ]
    assert starts == list(range(1000 - 39))


def test_cut_text_drops_halved_characters(spark):
    df = spark.createDataFrame([(1, "éé" * 30 + "a"), (2, "\u00e8" + "\u00a9" * 3)], "doc_id long, text string")
    passages = suffix_dedup.repeated_passages(df, "doc_id", "text", length=5)
    kept = {r["doc_id"]: r["kept"] for r in suffix_dedup.cut_passages(passages, "doc_id", True).collect()}
    assert kept[1] == "a"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shard_rows", [4_000, 2])
def test_near_duplicates_match_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    texts = made_up_texts(2)
    df = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    rows = simhash.near_duplicates(df, "doc_id", "text", radius=8).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    root = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            root[i] = min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 8)
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(root))


def test_tree_search_finds_all_pairs():
    rng = random.Random(4)
    for _ in range(50):
        base = rng.getrandbits(64)
        near = {(rng.randrange(3), base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))})) for _ in range(60)}
        rows = sorted(near)
        forest = simhash.BKForest(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.uint64))
        got = {(int(a), int(b)) for x, y in forest.pairs(2) for a, b in zip(x, y)}
        assert got == {
            (i, j) for i in range(len(rows)) for j in range(i)
            if rows[i][0] == rows[j][0] and (rows[i][1] ^ rows[j][1]).bit_count() <= 2
        }


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (41, 40), (40, 41)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    expected = {i: 1 for i in range(2, 31)} | {i: 100 for i in range(101, 120)} | {41: 40}
    assert roots == expected
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty, "doc_id", "text").count() == 0
    passages = suffix_dedup.repeated_passages(empty, "doc_id", "text")
    assert suffix_dedup.cut_passages(passages, "doc_id").count() == 0
