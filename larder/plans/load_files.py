"""Stored tables as delimited text files with table definitions, for bulk loading into a warehouse.

Files are comma-separated with a header. A null is an empty field and an empty
text a pair of quotes; quotes inside a value are doubled. Every file holds a
bounded number of rows, as a value may run over several lines and a file can
therefore not be split by its readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.plans.store import Store

ROWS_PER_FILE = 1_000_000
CSV = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true", "encoding": "UTF-8",
       "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
       "maxCharsPerColumn": "-1", "mode": "FAILFAST"}

_TYPES = {"BIGINT": "BIGINT", "INT": "INTEGER", "DOUBLE": "FLOAT", "BOOLEAN": "BOOLEAN"}


def column_types(table: str) -> dict[str, str]:
    """Warehouse type of every column of a stored table, in stored order."""
    out = {}
    for field in schemas.STORED[table].split(","):
        name, kind = field.split()
        if kind == "STRING":
            unbounded = name in ("url", "same_as")
            kind = "VARCHAR" if unbounded else "CHAR(4)" if name.endswith("_indicator") else "VARCHAR(255)"
        out[name] = _TYPES.get(kind, kind)
    return out


def table_definition(table: str) -> str:
    """The statement that creates a stored table in a warehouse."""
    columns = ",\n".join(f"  {name} {kind}" for name, kind in column_types(table).items())
    return f"CREATE TABLE {table} (\n{columns}\n);"


def _content(df: DataFrame, *more) -> DataFrame:
    """Row count and a sum over all rows that changes with any value, whatever the rows' order."""
    return df.agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("content"), *more)


def read_load_files(store: Store, location: str, table: str) -> DataFrame:
    """A table as its files give it under the declared types."""
    # Spark puts this text in place of empty fields, then takes it for null. A fresh one is in no file.
    missing = uuid.uuid4().hex
    options = CSV | {"emptyValue": "", "nullValue": missing}
    return store.spark.read.schema(schemas.STORED[table]).options(**options).csv(f"{location}/{table}/data")


def export_load_files(store: Store, location: str) -> DataFrame:
    """Write every stored table's files and definition, and compare them with the table.

    Each table gets a folder with its rows under ``data`` and its definition
    under ``definition``. Returns table_name, column_name, position, sql_type,
    rows and nulls, counted in the files. Raises if the files of a table do not
    give exactly its rows.
    """
    found = []
    for table in schemas.STORED:
        df = store.read(table)
        df.write.options(**CSV, maxRecordsPerFile=ROWS_PER_FILE).csv(f"{location}/{table}/data")
        store.spark.createDataFrame([(table_definition(table),)], "text STRING").coalesce(1).write.text(
            f"{location}/{table}/definition")
        nulls = [F.count(F.when(F.col(name).isNull(), 1)).alias(name) for name in df.columns]
        written = _content(read_load_files(store, location, table), F.array(*nulls).alias("nulls")).first()
        if (written["rows"], written["content"]) != tuple(_content(df).first()):
            raise RuntimeError(f"the files of {table} differ from the table")
        found += [(table, name, i + 1, kind, written["rows"], written["nulls"][i])
                  for i, (name, kind) in enumerate(column_types(table).items())]
    return store.spark.createDataFrame(
        found, "table_name STRING, column_name STRING, position INT, sql_type STRING, rows BIGINT, nulls BIGINT")
