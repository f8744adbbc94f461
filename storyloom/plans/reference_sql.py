"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<query>.sql`` file holds the final SELECT of one query over the
tables registered as views under their own names (``news_archive``,
``tagged_news``, ``noun_lexicon``, ``stopword_list``).  Queries over valid
archive rows start from the shared ``_valid_rows.sql`` prefix, and token
queries from ``_tokens.sql``.  The SQL is a second, independent statement of
the result, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

_VALID = {
    "parse_archive_rows", "quarantine_bad_archive_rows", "articles_in_day_range",
    "distinct_days", "daily_periods", "weekly_periods", "assign_weekly_periods",
    "order_articles_in_period",
}
_TOKENS = {
    "tokenize_nouns", "term_counts", "corpus_vocabulary", "l2_count_weights",
    "document_frequency", "tfidf_weights", "daily_top_terms", "weekly_top_terms",
    "kmeans_single_round", "keyword_network",
}


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_query(name: str) -> str:
    body = _read(name)
    if name in _VALID:
        return _read("_valid_rows") + body
    if name in _TOKENS:
        return _read("_tokens") + body
    return body


def reference_queries() -> dict[str, str]:
    names = sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
    return {name: reference_query(name) for name in names}
