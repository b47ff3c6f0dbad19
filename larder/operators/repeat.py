"""Repeating rows by a count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of a row that one task makes in a go.
COPIES_PER_STEP = 10_000


def repeated(df: DataFrame, times: str) -> DataFrame:
    """Repeat every row as often as its column ``times`` (1 or more) says, and drop that column.

    The steps of a row's copies are spread over tasks, so a row with very many
    copies does not hold one task up.
    """
    steps = F.sequence(F.lit(1).cast("bigint"), F.col(times), F.lit(COPIES_PER_STEP).cast("bigint"))
    spread = df.withColumn("_first", F.explode(steps)).hint("rebalance")
    last = F.least(F.col(times), F.col("_first") + F.lit(COPIES_PER_STEP - 1))
    return spread.withColumn("_copy", F.explode(F.sequence("_first", last))).drop("_first", "_copy", times)
