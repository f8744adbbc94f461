"""Languages, quality rules, benchmark items and URLs on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storyloom.llm import decontaminate, language, quality, url_filter


def test_held_out_languages(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = F.pmod("doc_id", F.lit(4)) == 0
    model = language.fit_languages(documents.filter(~held), "doc_id", "text", "lang", 100)
    rows = documents.filter(held & F.col("lang").isNotNull() & (F.length("text") > 100))
    found = rows.select("lang", language.predicted_language("text", model).alias("p")).collect()
    assert len(found) > 50
    assert np.mean([r["lang"] == r["p"]["lang_pred"] for r in found]) > 0.97
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "de"),
            (4, "12 + 3!", None), (5, "", "en"), (6, "a", None), (7, "ja " * 50_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(df, "doc_id", "text", "lang")
    found = {r[0]: r[1] for r in df.select("doc_id", language.predicted_language("text", model)).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2)] == ["en", "de"]
    assert all(tuple(found[i]) == ("und", 0.0) for i in (3, 4, 5))
    assert found[6]["lang_pred"] in ("en", "de")
    unlabelled = language.fit_languages(df.filter("false"), "doc_id", "text", "lang")
    assert unlabelled.predict("some text") == ("und", 0.0)


def test_text_statistics():
    text = "a b c\na b c\n\n  \nd é%%% #\na b c"
    assert quality.text_statistics(text.encode()) == (12, 15, 4, 2, 9)
    assert quality.text_statistics(b"") == (0, 0, 0, 0, 0)
    assert quality.text_statistics("\u00a0x y".encode()) == (2, 3, 0, 0, 0)


def test_repeated_words_match_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(0, 30))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        hit = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        assert quality.repeated_words(words) == len(hit)


def test_rules_recover_a_planted_law():
    rng = np.random.default_rng(0)
    values = {"symbols_per_word": rng.random(3000), "word_length": 3 + 5 * rng.random(3000)}
    bad = (values["symbols_per_word"] > 0.8) | (values["word_length"] > 7)
    rules = quality.learn_rules(values, bad)
    found = np.any([quality.covers(rule, values) for rule in rules], axis=0)
    assert (found == bad).mean() > 0.97
    assert quality.learn_rules({k: v[:0] for k, v in values.items()}, bad[:0]) == []


def test_rules_become_a_spark_expression(spark):
    rules = [[quality.Condition("symbols_per_word", True, 0.5), quality.Condition("n_words", False, 80.0)]]
    df = spark.createDataFrame([(60, 40), (90, 80), (60, 10)], "n_words long, n_symbols long")
    assert [r[0] for r in df.select(quality.verdict(rules)).collect()] == [False, True, True]
    assert df.select(quality.verdict([])).first()[0]


def test_automaton_matches_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        window = rng.choice([2, 3, 4])
        items = [(str(i), rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 8))) for i in range(5)]
        words = rng.choices([b"a", b"b", b"c", b"x"], k=rng.randint(0, 40))
        hit, names = set(), set()
        for name, item in items:
            for i in range(max(len(item) - window, 0) + 1 if item else 0):
                part = item[i : i + window]
                for at in range(len(words) - len(part) + 1):
                    if words[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        names.add(name)
        spans, found = decontaminate.Automaton(items, window).match(words)
        assert {i for a, b in spans for i in range(a, b + 1)} == hit
        assert found == sorted(names)


@pytest.mark.parametrize("part_words", [200_000, 4])
def test_items_are_found_and_removed(spark, part_words):
    items = spark.createDataFrame(
        [(1, "Who wrote the long red book?"), (2, "who wrote THE long"), (3, None), (4, "..."), (5, "42 é")],
        "item_id long, text string",
    )
    rows = [(1, "Say: who wrote, the long red cat"), (2, None), (3, ""), (4, "costs 42 É"), (5, "costs 42 é now and then")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, items int")
    found = {
        r["doc_id"]: (r["n_words"], r["hit"], sorted(r["items"]))
        for r in decontaminate.match_items(df, "doc_id", "text", items, "item_id", "text", 4, part_words)
        .withColumn("hit", decontaminate.covered_words(F.col("spans"))).collect()
    }
    assert found == {1: (7, 5, ["1", "2"]), 2: (0, 0, []), 3: (0, 0, []), 4: (3, 0, []), 5: (6, 2, ["5"])}
    kept = decontaminate.remove_items(df, "doc_id", "text", items, "item_id", "text", 4, 0.8)
    assert kept.columns == df.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {
        1: "Say:  cat", 2: None, 3: "", 4: "costs 42 É", 5: "costs  now and then"
    }


def test_urls(spark):
    # Made-up URLs.
    labelled = [(f"http://{w}{i}.example.com/{i}", b) for b, w in ((1, "casino"), (0, "library")) for i in range(9)]
    model = url_filter.fit_urls(
        spark.createDataFrame([*labelled, (None, 0), ("http://x/", None)], "url string, blocked int"), "url", "blocked"
    )
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]
    urls = {
        "HTTP://WWW.Example.NET/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://casino77.example.com": ("casino77.example.com", "", None, "block"),
        "http://library.org?x://y/de/": ("library.org", "", None, "allow"),
        "http://badexample.com/de/library": ("badexample.com", "/de/library", None, "allow"),
        "no url": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(df, "page_id", "url", model, rules).collect()
    for row, expected in zip(sorted(rows), urls.values()):
        assert tuple(row)[1:4] == expected[:3]
        assert row["verdict"] == expected[3] or (expected[3] is None and row["verdict"] in ("allow", "block"))


def test_two_sided_rules_leave_texts_without_words_alone(spark):
    rule = [quality.Condition("word_length", True, 3.0), quality.Condition("word_length", False, 9.0)]
    df = spark.createDataFrame([(1, None), (2, " \n "), (3, "four five"), (4, "one two")], "doc_id long, text string")
    judged = quality.measure_texts(df, "doc_id", "text").withColumn("kept", quality.verdict([rule]))
    assert {r["doc_id"]: r["kept"] for r in judged.collect()} == {1: True, 2: True, 3: False, 4: True}
