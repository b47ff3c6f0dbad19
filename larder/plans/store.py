"""Stored tables: one Parquet folder per table under a root folder.

``append`` adds files to a table. ``replace`` writes a new numbered snapshot
next to the one in use; readers take the highest complete snapshot, so a
replace that fails midway leaves the table as it was, and a job may rewrite a
table that it is reading.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from larder import schemas


class Store:
    """Parquet tables under ``root`` (a path any executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def exists(self, name: str) -> bool:
        fs, jvm = self._fs()
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(name))))

    def read(self, name: str) -> DataFrame:
        """Read a stored table (its latest snapshot for merged tables)."""
        snaps = self._snapshot_numbers(name)
        # Streaming jobs write one sub-folder per micro-batch; read them all
        # as plain files (no partition columns).
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if name in schemas.STORED:
            reader = reader.schema(schemas.STORED[name])
        if snaps:
            return reader.parquet(f"{self.path(name)}/snapshot={max(snaps)}")
        return reader.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table on first use."""
        snaps = self._snapshot_numbers(name)
        where = f"{self.path(name)}/snapshot={max(snaps)}" if snaps else self.path(name)
        df.write.mode("append").parquet(where)

    def replace(self, name: str, df: DataFrame) -> int:
        """Replace the table whole; returns its new row count (read from the file footers)."""
        path = f"{self.path(name)}/snapshot={1 + max(self._snapshot_numbers(name, complete=False), default=-1)}"
        df.write.parquet(path)
        return self.spark.read.parquet(path).count()

    def _snapshot_numbers(self, name: str, complete: bool = True) -> list[int]:
        fs, jvm = self._fs()
        base = jvm.org.apache.hadoop.fs.Path(self.path(name))
        if not fs.exists(base):
            return []
        numbers = []
        for status in fs.listStatus(base):
            match = re.fullmatch(r"snapshot=(\d+)", status.getPath().getName())
            if match and (not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
                numbers.append(int(match.group(1)))
        return numbers

    def row_counts(self, names) -> DataFrame:
        """One row per table: table_name, rows (0 for a table never written)."""
        counts = [(n, self.read(n).count() if self.exists(n) else 0) for n in names]
        return self.spark.createDataFrame(counts, "table_name STRING, rows BIGINT")
