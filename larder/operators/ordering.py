"""Ordered positions and top-k.

``top_k`` plans as a ``TakeOrderedAndProject``: every task keeps its own k
best rows and only those reach the final merge, so it never sorts the whole
input in one place.

``ordered_positions`` numbers names 1, 2, ... in binary order without
funnelling them through one task: a name's first characters are an
order-preserving bucket, bucket sizes become offsets, and each name's
position is its offset plus its rank within the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first k rows under ``order`` (a total order), numbered from 1."""
    limited = df.orderBy(*order).limit(k)
    # At most k rows remain, so a global window over them is bounded.
    return limited.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))


def ordered_positions(df: DataFrame, name_col: str, position_col: str = "position",
                      start: int = 1, prefix_chars: int = 2) -> DataFrame:
    """Number the rows of ``df`` by ``name_col`` ascending (binary order, distinct non-null names).

    The first characters of a name are an order-preserving bucket: names in
    an earlier bucket always sort first. Bucket sizes (a small table) become
    offsets, and each row's position is its offset plus its rank inside the
    bucket, so no single task sorts all names.
    """
    name = F.col(name_col)
    bucketed = df.withColumn("_bucket", F.substring(name, 1, prefix_chars))
    sizes = bucketed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        F.col("_bucket").alias("_ob"),
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = bucketed.withColumn("_local", F.row_number().over(
        Window.partitionBy("_bucket").orderBy(name)))
    out = local.join(offsets, F.col("_bucket") == F.col("_ob"))
    return out.withColumn(position_col, (F.col("_offset") + F.col("_local") + (start - 1))
                          .cast("int")).drop("_bucket", "_ob", "_local", "_offset")
