"""Export stored tables to a relational database over JDBC with declared column types.

Each table is written with Spark's JDBC writer, replacing the target table;
``createTableColumnTypes`` declares the database types (64-bit ids, 255-char
strings where the stored schema bounds them, integers, doubles, booleans),
and ``numPartitions`` caps concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder import schemas
from larder.plans.load_files import column_types
from larder.plans.store import Store

def jdbc_column_types(table: str) -> str:
    """Column types as Spark's writer takes them; columns without a bound keep the database's text type."""
    return ", ".join(f"{name} {kind.replace('FLOAT', 'DOUBLE')}" for name, kind in column_types(table).items()
                     if kind != "VARCHAR")


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 column_types: str | None = None, max_connections: int = 8) -> None:
    """Replace ``table`` in the database with ``df``."""
    writer = df.write.mode("overwrite").option("numPartitions", str(max_connections))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)


def export_tables_to_database(store: Store, url: str, properties: dict[str, str],
                              tables: list[str] | None = None, schema: str | None = None,
                              max_connections: int = 8) -> list[str]:
    """Export stored tables (all that exist, by default); returns the exported names."""
    names = tables or [n for n in schemas.STORED if store.exists(n)]
    for name in names:
        target = f"{schema}.{name}" if schema else name
        export_table(store.read(name), url, target, properties, jdbc_column_types(name) if name in schemas.STORED else None, max_connections)
    return names
