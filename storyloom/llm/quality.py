"""Quality rules learned as a decision list that people can read.

Statistics of each text are compared with thresholds.  Rules are learned one
at a time from labelled texts: a rule grows by the condition that helps most,
is pruned on texts it has not seen, and the texts it covers are set aside for
the next rule.  The list becomes one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyloom.llm.texts import map_texts

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Labelled texts that a list is learned from, about.
FIT_ROWS = 20_000
# Measures that do not depend on a text's length, as Spark expressions.  They
# are null for a text without words, which no condition on them then covers.
MEASURES = {
    "n_words": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "duplicate_lines_per_word": "try_divide(n_dup_lines, n_words)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(
        pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True
    )
    repeated = count[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    spaces = sum(text.count(c) for c in SPACES)
    return (
        len(words),
        len(text.decode()) - spaces,
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.measure]
        return column > self.threshold if self.above else column <= self.threshold

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = list[Condition]


def covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    covered = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        covered &= condition.holds(values)
    return covered


def grow(values: dict[str, np.ndarray], bad: np.ndarray, candidates: Rule) -> Rule:
    """Add the condition with the largest information gain until no good text is covered."""
    rule, covered = [], np.ones(len(bad), bool)
    while (~bad & covered).any():
        p0, n0 = (bad & covered).sum(), (~bad & covered).sum()
        best, gain, kept = None, 1e-9, covered
        for condition in candidates:
            inside = covered & condition.holds(values)
            p, n = (bad & inside).sum(), (~bad & inside).sum()
            if p and (found := p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))) > gain:
                best, gain, kept = condition, found, inside
        if best is None:
            break
        rule.append(best)
        covered = kept
    return rule


def worth(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    covered = covers(rule, values)
    p, n = (bad & covered).sum(), (~bad & covered).sum()
    return float((p - n) / (p + n)) if p + n else -1.0


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.8
) -> list[Rule]:
    """Rules that single out bad texts, in the order they were learned.

    Each third text is held back for pruning.  A rule is kept if at least
    ``precision`` of the held-back texts it covers are bad.
    """
    held = np.arange(len(bad)) % 3 == 2
    candidates = [
        Condition(name, above, float(t))
        for name, column in values.items()
        for t in np.unique(np.quantile(column, np.linspace(0, 1, 65)[1:-1])) if len(column)
        for above in (True, False)
    ] if len(bad) else []
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while (bad & left & ~held).any():
        seen, unseen = left & ~held, left & held
        rule = grow({k: v[seen] for k, v in values.items()}, bad[seen], candidates)
        check = {k: v[unseen] for k, v in values.items()}
        rule = max(
            (rule[:i] for i in range(len(rule), 0, -1)),
            key=lambda r: worth(r, check, bad[unseen]),
            default=[],
        )
        if not rule or worth(rule, check, bad[unseen]) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~covers(rule, values)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False for texts that a rule singles out, by the first rule that fits; else true."""
    cases = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {cases} ELSE true END") if rules else F.lit(True)


def base_failed() -> Column:
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeats


def measure_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """The key and statistics of every whole text.

    Words are runs of anything but ASCII white space.  ``word_chars`` counts
    their code points, ``n_dup_lines`` lines equal to an earlier one, and
    ``n_repeat_words`` words in three-word windows that occur again.  A null
    text has no words, and 0 throughout.
    """
    return map_texts(df, key, text, lambda: text_statistics, STATISTICS)


def fit_rules(statistics: DataFrame, key: str, label: str, rows: int = FIT_ROWS) -> list[Rule]:
    """Learn rules from texts labelled 1 (good) or 0 (bad); null labels are left out.

    At most about ``rows`` labelled texts, chosen by a hash of the key, are
    used.  Texts that fail the basic limits anyway are not learned from.
    """
    labelled = statistics.filter(F.col(label).isNotNull() & ~base_failed())
    share = rows / max(labelled.count(), 1)
    chosen = labelled.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
    found = (
        chosen.select(F.xxhash64(key).alias("_order"), label, *[F.expr(e).alias(m) for m, e in MEASURES.items()])
        .orderBy("_order")
        .toPandas()
    )
    values = {m: found[m].to_numpy(float) for m in MEASURES}
    return learn_rules(values, found[label].to_numpy() == 0)
