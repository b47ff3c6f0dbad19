"""Reading document tables and attaching per-text results to their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts handed to Python at a time. Documents can be long, so the batch is
#: kept far below Spark's default of 10,000 rows.
TEXTS_PER_BATCH = "1000"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, with batches sized for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def attach(docs: DataFrame, struct_column, names: dict[str, str]) -> DataFrame:
    """Add fields of a struct-valued expression as columns.

    ``names`` maps each field to the column it becomes. A column of that name
    that the input already has is replaced.
    """
    held = "__attached"
    out = docs.withColumn(held, struct_column)
    out = out.withColumns({column: F.col(held)[field] for field, column in names.items()})
    return out.drop(held)
