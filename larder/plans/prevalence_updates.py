"""Prevalence tables that are kept current as pages land, without reading the feed again.

The stored state holds every (tag, product) pair seen so far and the number of
products of each tag. A run looks at newly landed products only: pairs that the
state lacks are added, and the counts of their tags grow. Pairs count once
however often they land, so a replayed batch changes nothing. State and tables
are published together, so a run that breaks off leaves both as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import utc_date
from larder.operators.components import saved
from larder.plans.published import PublishedSet
from larder.plans.store import Store

SET_NAME = "prevalence"
PAIRS = "batch_date DATE, table_name STRING, tag_id STRING, tag_name STRING, product_id BIGINT"
COUNTS = "table_name STRING, tag_id STRING, tag_name STRING, num_products BIGINT"
KEYS = ["table_name", "tag_id", "tag_name"]
#: Kind of the pairs that stand for the products themselves.
PRODUCTS = "products"


def _pairs(admitted: DataFrame) -> DataFrame:
    """Each tag and product of newly landed products, with the first UTC day they landed."""
    def rows(day: DataFrame, table: str, tag, name) -> DataFrame:
        return day.select("batch_date", F.lit(table).alias("table_name"), tag.alias("tag_id"), name.alias("tag_name"), "product_id")

    none = F.lit(None).cast("string")
    landed = admitted.withColumn("batch_date", utc_date(F.col("landed_at")))
    own = landed.select("batch_date", F.col("child_id").alias("product_id"), "v")
    ingredients = own.select("batch_date", "product_id", F.explode(F.col("v")["ingredients"]).alias("i"))
    parts = [rows(own.select("batch_date", "product_id", F.explode(F.col("v")["allergens_tags"]).alias("tag")),
                  "allergens_agg", F.col("tag"), none),
             rows(ingredients, "ingredients_agg", F.col("i")["id"], F.col("i")["text"]),
             rows(landed.select("batch_date", "product_id"), PRODUCTS, none, none)]
    pairs = reduce(DataFrame.unionByName, parts)
    return pairs.groupBy(*KEYS, "product_id").agg(F.min("batch_date").alias("batch_date"))


def _same(left: str, right: str, columns: list[str]):
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def update_prevalence(admitted: DataFrame, allergens_reference: DataFrame, store: Store) -> DataFrame:
    """Take up newly landed products; returns what each landing day changed.

    Columns: batch_date, table_name, tag_id, tag_name, num_products (after that
    day) and added. The days must come after those taken up before; a day may be
    taken again. The tables ``allergens_agg`` and ``ingredients_agg`` of the
    published set are current afterwards.
    """
    spark, published = store.spark, PublishedSet(store, SET_NAME)
    stored = published.read_all() or {"pairs": spark.createDataFrame([], PAIRS), "counts": spark.createDataFrame([], COUNTS)}
    new = saved(_pairs(admitted).alias("n").join(
        stored["pairs"].alias("s"), _same("n", "s", [*KEYS, "product_id"]), "left_anti"))
    added = new.groupBy("batch_date", *KEYS).agg(F.count("product_id").alias("added"))
    days = Window.partitionBy(*KEYS).orderBy("batch_date")
    grown = saved(added.alias("n").join(stored["counts"].alias("s"), _same("n", "s", KEYS), "left").select(
        "n.*", F.col("s.num_products").alias("before")).withColumns({
            "num_products": F.coalesce("before", F.lit(0)) + F.sum("added").over(days),
            "is_new": F.col("before").isNull() & (F.row_number().over(days) == 1)}))
    latest = grown.groupBy(*KEYS).agg(F.max("num_products").alias("num_products"))
    kept = stored["counts"].alias("s").join(latest.alias("n"), _same("s", "n", KEYS), "left_anti")
    counts = saved(kept.unionByName(latest))
    # One row: the number of distinct products.
    total = counts.where(F.col("table_name") == PRODUCTS).agg(F.max("num_products")).first()[0]
    share = F.lit(total or None).cast("double")
    names = allergens_reference.select(F.col("allergen_id").alias("tag_id"), F.col("allergen_name").alias("name")).distinct()

    def named(rows: DataFrame) -> DataFrame:
        """Allergens under the names that the lookup gives them."""
        tags = rows.where(F.col("table_name") == "allergens_agg").join(names, "tag_id", "left")
        return (tags.withColumn("tag_name", F.col("name")).drop("name")
                .unionByName(rows.where(F.col("table_name") == "ingredients_agg")))

    current = named(counts).withColumn("pct_products", F.col("num_products") / share)
    tables = {table: current.where(F.col("table_name") == table).select(
        F.col("tag_id").alias(f"{tag}_id"), F.col("tag_name").alias(f"{tag}_name"),
        F.col("num_products").cast("int").alias("num_products"), "pct_products")
        for table, tag in (("allergens_agg", "allergen"), ("ingredients_agg", "ingredient"))}
    published.publish(tables | {"counts": counts}, more={"pairs": new.select(*[f.split()[0] for f in PAIRS.split(", ")])})
    changes = named(grown.where("added > 0 OR is_new"))
    return changes.select("batch_date", *KEYS, F.col("num_products").cast("int").alias("num_products"),
                          F.col("added").cast("int").alias("added"))


def catch_up(admitted: DataFrame, allergens_reference: DataFrame, store: Store) -> DataFrame:
    """Take up a feed's landed products month by month; returns the changes of all days."""
    month = F.trunc(utc_date(F.col("landed_at")), "month")
    months = sorted(r[0] for r in admitted.select(month.alias("m")).distinct().collect())
    changes = [update_prevalence(admitted.where(month == F.lit(m)), allergens_reference, store) for m in months]
    if not changes:
        changes = [update_prevalence(admitted, allergens_reference, store)]
    return reduce(DataFrame.unionByName, changes)
