"""Language identification: the language family first, then the language within it.

Texts are told apart by their letter sequences.  One linear support vector
machine for each pair of families finds the family; within it, one for each
pair of languages finds the language.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyloom.llm.texts import map_texts

UNKNOWN = "und"
FEATURES = 1 << 12
# Labelled texts of each language that a model is fitted on, about.
FIT_TEXTS = 500
# Families of languages by their two-letter codes; others are families of their own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "indic": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
# Bytes that are no ASCII letter, nor part of a longer character, count as a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letter_profile(text: str) -> np.ndarray:
    """The hashed three-byte sequences of a text, as a vector of length 1."""
    raw = np.frombuffer(text.lower().encode().translate(LETTERS), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        raw = np.pad(raw, (0, 3), constant_values=32)
    code = raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16
    slot = (code * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    counts = np.sqrt(np.bincount(slot, minlength=FEATURES)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine, by coordinate steps on its dual; y is +-1."""
    weights, alpha = np.zeros(x.shape[1], np.float32), np.zeros(len(x))
    norm = (x * x).sum(axis=1) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            slope = y[i] * float(x[i] @ weights) - 1 + alpha[i] * 0.5 / cost
            new = max(alpha[i] - slope / norm[i], 0.0)
            weights += np.float32((new - alpha[i]) * y[i]) * x[i]
            alpha[i] = new
    return weights


@dataclass
class Duels:
    """One machine for each pair of classes; the class that wins most duels is chosen."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Duels:
        classes = sorted(set(labels))
        weights = []
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            weights.append(fit_machine(x[rows], np.where(labels[rows] == a, 1.0, -1.0)))
        return cls(classes, np.array(weights, np.float32).reshape(-1, x.shape[1]))

    def choose(self, profile: np.ndarray) -> tuple[str, float]:
        """The winner and the margin of its closest duel; ties go to the larger sum of margins."""
        n = len(self.classes)
        margin = np.full((n, n), np.inf)
        for (a, b), m in zip(combinations(range(n), 2), self.weights @ profile):
            margin[a, b], margin[b, a] = m, -m
        wins = (margin > 0).sum(axis=1)
        best = int(np.lexsort((np.clip(margin, -9, 9).sum(axis=1), wins))[-1])
        return self.classes[best], float(margin[best].min())


@dataclass
class LanguageModel:
    """``languages`` is empty if no labelled text was there to fit on; then nothing can be told."""

    families: Duels
    languages: dict[str, Duels]

    def predict(self, text: str) -> tuple[str, float]:
        """A language and a score from 0 to 1; ``und`` and 0 for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        profile = letter_profile(text)
        family, first = self.families.choose(profile)
        language, second = self.languages[family].choose(profile)
        return language, float(1 / (1 + np.exp(-4 * min(first, second, 20.0))))


def fit_languages(
    labelled: DataFrame, key: str, text: str, lang: str, per_language: int = FIT_TEXTS
) -> LanguageModel:
    """Fit a model on about ``per_language`` texts of each language, chosen by a hash of the key.

    Rows without a language or text are left out.  Only letter profiles of the
    chosen texts, of fixed size, reach Spark's driver.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, text, lang)
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return LanguageModel(Duels([], np.zeros((0, FEATURES))), {})
    share = F.create_map(
        *[F.lit(x) for name, n in counts.items() for x in (name, per_language / n)]
    )
    chosen = rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20))

    def setup():
        return lambda packed: (
            packed.partition(b"\n")[0].decode(),
            letter_profile(packed.partition(b"\n")[2].decode()).tobytes(),
        )

    packed = F.concat_ws("\n", lang, text).alias("_packed")
    profiles = map_texts(chosen.select(key, packed), key, "_packed", setup, "lang string, profile binary")
    found = profiles.orderBy(key).collect()
    labels = np.array([r["lang"] for r in found])
    x = np.array([np.frombuffer(r["profile"], np.float32) for r in found])
    family = np.array([FAMILY_OF.get(name, name) for name in labels])
    return LanguageModel(
        Duels.fit(x, family),
        {f: Duels.fit(x[family == f], labels[family == f]) for f in set(family)},
    )


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; false for a null text."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predicted_language(text: str, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a whole text, as a struct.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict(t or "") for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(F.col(text))
