"""Reference SQL for DuckDB, used to test the Spark queries.

Each ``sql/<query>.sql`` file is a query over the raw tables ``feed_pages``,
``taxonomy_docs`` and ``report_requests`` written against the shared
definitions in ``sql/feed_tables.sql``; ``reference_sql`` joins the two into
one statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "feed_tables"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH\n{shared}\nSELECT * FROM (\n{body}\n)"
