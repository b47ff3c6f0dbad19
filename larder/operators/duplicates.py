"""Products that are probably one product under several codes.

Products of one name are compared by their sets of ingredients, without trying
all pairs: two sets that share at least a given part of their ingredients also
share one of the few rarest of each. So every set is looked up under those
ingredients only. Products with equal names and sets are one entry throughout,
however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.components import connected_components, saved

#: Links need this share of common ingredients, in percent.
SHARED_PERCENT = 80


def similar_sets(sets: DataFrame, percent: int = SHARED_PERCENT) -> DataFrame:
    """Pairs (a, b) of entries of one name whose sets have at least ``percent`` of their union in common.

    ``sets`` has ``entry`` (a number), ``name`` and ``items``, a non-empty array
    without repeats; no two entries of a name have the same set. Two sets that
    qualify share an item among the ``size - ceil(percent * size) + 1`` rarest of
    each, and their sizes allow it; they meet under both.
    """
    items = sets.select("entry", "name", F.size("items").alias("size"), F.explode("items").alias("item"))
    uses = items.groupBy("name", "item").agg(F.count("*").alias("uses"))
    # One entry's items are few, so this order never grows with the catalogue.
    place = F.row_number().over(Window.partitionBy("entry").orderBy("uses", "item"))
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    rare = (items.join(uses, ["name", "item"]).withColumn("place", place)
            .where((F.col("place") <= first) & (F.col("uses") > 1)).select("name", "item", "entry", "size"))
    larger = F.explode(F.sequence("size", F.floor(F.col("size") * 100 / percent).cast("int")))
    one = rare.select("name", "item", F.col("entry").alias("a"), F.col("size").alias("own"), larger.alias("size"))
    # Different sets of one size share all items but one at most.
    common = F.col("own") - (F.col("own") == F.col("size")).cast("int")
    one = one.where(100 * common >= percent * (F.col("own") + F.col("size") - common))
    two = rare.withColumnRenamed("entry", "b")
    pairs = one.join(two, ["name", "item", "size"]).where("own < size OR a < b").select("a", "b").distinct()
    both = (pairs.join(sets.select(F.col("entry").alias("a"), F.col("items").alias("a_items")), "a")
            .join(sets.select(F.col("entry").alias("b"), F.col("items").alias("b_items")), "b"))
    shared = F.size(F.array_intersect("a_items", "b_items"))
    return both.where(100 * shared >= percent * (F.size("a_items") + F.size("b_items") - shared)).select("a", "b")


def product_duplicate_clusters(current: DataFrame) -> DataFrame:
    """product_id, product_name, cluster_id and cluster_size of products that seem to be listed repeatedly.

    ``current`` holds one version of each product. Names are equal without outer
    spaces and in lower case. Products without a name or ingredients stand alone.
    """
    ids = F.transform(F.coalesce(F.col("v")["ingredients"], F.array().cast("array<struct<id:string,text:string>>")),
                      lambda i: i["id"])
    products = current.select(
        "product_id", F.col("v")["product_name"].alias("product_name"),
        F.lower(F.trim(F.col("v")["product_name"])).alias("name"),
        F.array_sort(F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))).alias("items"))
    products = saved(products.where((F.col("name") != "") & (F.size("items") > 0)))
    sets = saved(products.groupBy("name", "items").agg(F.min("product_id").alias("entry")))
    groups = connected_components(similar_sets(sets))
    entries = sets.join(groups.withColumnRenamed("node", "entry"), "entry", "left").select(
        "name", "items", F.coalesce("component", "entry").alias("cluster_id"))
    members = products.join(entries, ["name", "items"]).select("product_id", "product_name", "cluster_id")
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")).where("cluster_size > 1")
    return members.join(sizes, "cluster_id").select("product_id", "product_name", "cluster_id", "cluster_size")
