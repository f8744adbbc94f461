"""Benchmark items in training text, found with a suffix automaton of their words.

The automaton holds every run of words of every item.  A text is streamed
through it word by word, and the longest run that ends at each word is known
at any time.  Runs as long as the window are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyloom.llm.texts import map_texts

WINDOW = 10
# Item words in one automaton, about; more items are matched in several passes.
AUTOMATON_WORDS = 200_000
# A-Z become lower-case; ASCII characters but letters and digits become spaces.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def item_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


class Automaton:
    """A suffix automaton over all items: each state stands for runs of words.

    ``length`` is a state's longest run; ``link`` leads to the longest suffix
    that occurs in more places.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(n, [self.ids.setdefault(w, len(self.ids)) for w in ws]) for n, ws in items if ws]
        self.shortest = min([window, *(len(ws) for _, ws in coded)])
        for _, words in coded:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # The items of each full window, and items shorter than a window with their length.
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in coded:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= window:
                    self.items.setdefault(self._suffix(state), set()).add(name)
            if len(words) < window:
                self.short.setdefault(state, []).append((len(words), name))

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.link) - 1

    def _redirect(self, state: int, word: int) -> int:
        """The state for the run of ``state`` and ``word``, split off where it is too long."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._copy(target, self.length[state] + 1)
        self.link[target] = split
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._redirect(last, word)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new = len(self.link) - 1
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._redirect(last, word)
        return new

    def _suffix(self, state: int) -> int:
        """The state of the last ``window`` words of a state's runs."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _runs(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Stretches of item words, long enough for a hit: (start, word ids)."""
        known = self.ids.get
        ids = np.array([known(w, -1) for w in words], np.int64)
        edge = np.flatnonzero(np.diff(np.r_[-1, ids, -1] >= 0))
        for start, end in edge.reshape(-1, 2).tolist():
            if end - start >= self.shortest:
                yield start, ids[start:end].tolist()

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Hit word ranges (first, last), ascending and apart, and the items they come from."""
        spans: list[list[int]] = []
        found: set[str] = set()
        for start, run in self._runs(words):
            state = matched = 0
            for at, word in enumerate(run, start):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state].get(word, 0)
                matched = matched + 1 if state else 0
                width = 0
                if matched >= self.window:
                    width = self.window
                    found |= self.items[self._suffix(state)]
                above = state if self.short else 0
                while above > 0:
                    for length, name in self.short.get(above, ()):
                        if length <= matched:
                            width = max(width, length)
                            found.add(name)
                    above = self.link[above]
                if width:
                    first = at - width + 1
                    while spans and first <= spans[-1][1] + 1:
                        first = min(first, spans.pop()[0])
                    spans.append([first, at])
        return [tuple(s) for s in spans], sorted(found)


def covered_words(spans: Column) -> Column:
    """The number of words in sorted ranges, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last"))

    def add(done: Column, span: Column) -> Column:
        new = span["last"] - F.greatest(done["last"], span["first"] - 1)
        return F.struct(
            (done["n"] + F.greatest(new, F.lit(0))).alias("n"),
            F.greatest(done["last"], span["last"]).alias("last"),
        )

    return F.aggregate(spans, start, add, lambda done: done["n"])


def match_items(
    df: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str,
    window: int = WINDOW, part_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Find items in every text: key, n_words, spans and items.

    A hit is any run of ``window`` words that an item has too, or a whole item
    that is shorter.  ``spans`` holds the hit word ranges (first, last), sorted,
    and ``items`` the ids of the items, as strings.  Texts and items that are
    null or have no words match nothing.  Items are matched in as many passes
    as their total size needs, so an automaton always fits a task.
    """
    words = F.size(F.split(F.coalesce(F.col(item_text), F.lit("")), r"[^\p{L}\p{N}]+"))
    total = items.agg(F.sum(words)).first()[0] or 0
    parts = max(1, ceil(total / part_words))
    dealt = items.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
        F.col(item_text).cast("binary").alias("text"),
        F.pmod(F.xxhash64(item, item_text), F.lit(parts)).alias("part"),
    )
    schema = "n_words long, spans array<struct<first:int,last:int>>, items array<string>"

    def one_pass(part: int) -> DataFrame:
        rows = dealt.filter(F.col("part") == part).collect()
        listed = [(r["item"], item_words(bytes(r["text"] or b""))) for r in rows]

        def setup():
            automaton = Automaton(listed, window)

            def find(raw: bytes):
                found = item_words(raw)
                spans, names = automaton.match(found)
                return len(found), [{"first": a, "last": b} for a, b in spans], names

            return find

        return map_texts(df, key, text, setup, schema)

    matches = one_pass(0)
    for part in range(1, parts):
        matches = matches.union(one_pass(part))
    if parts == 1:
        return matches
    return matches.groupBy(key).agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words in ``spans``, which are sorted, and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMAL))]
    kept, at = [], 0
    for first, last in spans:
        if places[first][0] > at:
            kept.append(text[at : places[first][0]])
        at = max(at, places[last][1])
    return b"".join([*kept, text[at:]])


def remove_items(
    df: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str,
    window: int = WINDOW, max_share: float = 0.5,
) -> DataFrame:
    """``df`` without the words that items cover.

    A row goes whole if items cover more than ``max_share`` of its words.
    Rows without hits stay as they are, null and empty texts too.
    """
    matches = match_items(df, key, text, items, item, item_text, window)
    hits = matches.filter(F.size("spans") > 0).select(
        F.col(key).alias("_key"),
        F.col("spans").alias("_spans"),
        (covered_words(F.col("spans")) / F.col("n_words")).alias("_share"),
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [
                t if s is None else without_spans(t.encode(), [(r["first"], r["last"]) for r in s]).decode()
                for t, s in zip(texts, spans)
            ],
            dtype=object,
        )

    joined = df.join(hits, df[key] == hits["_key"], "left")
    kept = joined.filter(F.coalesce(hits["_share"], F.lit(0.0)) <= max_share)
    return kept.select(*[cut(df[c], hits["_spans"]).alias(c) if c == text else df[c] for c in df.columns])
