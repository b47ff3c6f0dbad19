"""Which ingredients a compound ingredient may contain, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.components import saved


def ingredient_containment(nested_ingredients: DataFrame) -> DataFrame:
    """ingredient_id, contains_id and steps, the length of the shortest chain of direct containments.

    Takes rows with ``parent_id`` and ``ingredient_id``, of all products. Chains
    may have any length and lead back to where they began. Every round extends
    only the pairs that the round before found first, so each pair is extended
    once, and there are as many rounds as the longest shortest chain has links.
    """
    direct = saved(nested_ingredients.where(F.col("parent_id").isNotNull() & F.col("ingredient_id").isNotNull())
                   .select(F.col("parent_id").alias("ingredient_id"), F.col("ingredient_id").alias("contains_id"))
                   .distinct())
    links = direct.select(F.col("ingredient_id").alias("contains_id"), F.col("contains_id").alias("next_id"))
    newest, steps = direct, 1
    found = direct.withColumn("steps", F.lit(steps))
    while True:
        further = newest.join(links, "contains_id").select("ingredient_id", F.col("next_id").alias("contains_id")).distinct()
        newest = saved(further.join(found, ["ingredient_id", "contains_id"], "left_anti"))
        if newest.isEmpty():
            return found
        steps += 1
        found = found.unionByName(newest.withColumn("steps", F.lit(steps)))
