"""Spark queries against their DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from larder.plans import queries
from larder.plans.reference_sql import available, reference_sql
from table_folders import folder

TABLES = ("feed_pages", "taxonomy_docs", "report_requests")


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def duck(request, data_dir):
    path = folder(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    return path, con


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, duck, name):
    path, con = duck
    want = _bag(con.execute(reference_sql(name)).fetchall())
    got = _bag(getattr(queries, name)(spark, path).collect())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
