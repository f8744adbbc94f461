"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from storyloom.plans import jobs
from storyloom.plans.reference_sql import reference_queries

from conftest import normalize

TABLES = ["news_archive", "tagged_news", "noun_lexicon", "stopword_list"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    con = _duck(folder)
    expected = con.execute(reference_queries()[name]).fetchall()
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    assert normalize(got) == normalize(expected)
