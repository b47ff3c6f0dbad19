"""Flatten good fetches into the product table and its five child tables.

All of these are narrow: generators over the already-decoded product
arrays, with no shuffle. The product table keys on ``id``, the child tables
on ``_id`` (a mismatch leaves orphan child rows, as loaded). Nothing is
de-duplicated: a product present in several fetches gives several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.fetches import good_fetches, is_admitted


def page_products(fetches: DataFrame) -> DataFrame:
    """One row per product element of each good fetch, in any language.

    Columns: fetch_id, page_no, position (0-based), raw_id, lang, admitted, has_name_key.
    """
    exploded = good_fetches(fetches).select(
        "fetch_id", "page_no", F.posexplode("products").alias("position", "p"))
    p = F.col("p")
    return exploded.select(
        "fetch_id", "page_no", "position",
        p["v"]["id"].alias("raw_id"),
        p["v"]["lang"].alias("lang"),
        is_admitted(p).alias("admitted"),
        F.coalesce(F.array_contains(p["keys"], "product_name"), F.lit(False)).alias("has_name_key"))


def admitted_products(fetches: DataFrame) -> DataFrame:
    """Admitted product elements of good fetches, with fetch context and typed ids.

    Columns: fetch_id, page_no, fetched_at, landed_at, position, product_id
    (from ``id``), child_id (from ``_id``), and ``v`` (the decoded product).
    """
    exploded = good_fetches(fetches).select(
        "fetch_id", "page_no", "fetched_at", "landed_at",
        F.posexplode("products").alias("position", "p"))
    p = F.col("p")
    extra = []
    if "ingredients_json" in fetches.schema["products"].dataType.elementType.fieldNames():
        extra.append(p["ingredients_json"].alias("ingredients_json"))
    return exploded.where(is_admitted(p)).select(
        "fetch_id", "page_no", "fetched_at", "landed_at", "position",
        p["v"]["id"].try_cast("bigint").alias("product_id"),
        p["v"]["_id"].try_cast("bigint").alias("child_id"),
        p["v"].alias("v"), *extra)


def products(admitted: DataFrame) -> DataFrame:
    """Product entity table: product_id, product_name."""
    return admitted.select("product_id", F.col("v")["product_name"].alias("product_name"))


def product_ingredients(admitted: DataFrame) -> DataFrame:
    """Top-level ingredients: product_id, ingredient_id, ingredient_name."""
    rows = admitted.select(F.col("child_id").alias("product_id"),
                           F.explode(F.col("v")["ingredients"]).alias("i"))
    return rows.select("product_id", F.col("i")["id"].alias("ingredient_id"),
                       F.col("i")["text"].alias("ingredient_name"))


def _tag_bridge(admitted: DataFrame, field: str, column: str) -> DataFrame:
    return admitted.select(F.col("child_id").alias("product_id"),
                           F.explode(F.col("v")[field]).alias(column))


def product_allergens(admitted: DataFrame) -> DataFrame:
    """One row per allergen tag occurrence: product_id, allergen_id."""
    return _tag_bridge(admitted, "allergens_tags", "allergen_id")


def product_brands(admitted: DataFrame) -> DataFrame:
    """One row per brand tag occurrence: product_id, brand_id."""
    return _tag_bridge(admitted, "brands_tags", "brand_id")


def product_categories(admitted: DataFrame) -> DataFrame:
    """One row per category tag occurrence: product_id, category_id."""
    return _tag_bridge(admitted, "categories_tags", "category_id")


def product_nutrients(admitted: DataFrame) -> DataFrame:
    """Every nutrient key and value, as text: nutrient_name, nutrient_value, product_id."""
    rows = admitted.select("child_id", F.explode(F.col("v")["nutriments"]).alias("k", "val"))
    return rows.select(F.col("k").alias("nutrient_name"), F.col("val").alias("nutrient_value"),
                       F.col("child_id").alias("product_id"))


def data_tables(admitted: DataFrame) -> dict[str, DataFrame]:
    """The product table and its five child tables."""
    return {"products": products(admitted), "product_ingredients": product_ingredients(admitted),
            "product_allergens": product_allergens(admitted), "product_nutrients": product_nutrients(admitted),
            "product_brands": product_brands(admitted), "product_categories": product_categories(admitted)}


# Unfold ingredient trees level by level with a recursive common table
# expression; ``{src}`` holds (product_id, ingredients_json) rows. Each element
# is read once, with the texts of its own ingredients for the next level.
INGREDIENT_TREE_SQL = """
WITH RECURSIVE tree(product_id, depth, parent_id, node) AS (
  SELECT product_id, 1, CAST(NULL AS STRING),
         from_json(element, 'id STRING, text STRING, ingredients ARRAY<STRING>')
  FROM {src} LATERAL VIEW explode(ingredients_json) e AS element
  UNION ALL
  SELECT t.product_id, t.depth + 1, t.node.id,
         from_json(c.child, 'id STRING, text STRING, ingredients ARRAY<STRING>')
  FROM tree t
  LATERAL VIEW explode(t.node.ingredients) c AS child
)
SELECT product_id, depth, parent_id, node.id AS ingredient_id, node.text AS ingredient_name
FROM tree
"""


def nested_ingredients(admitted: DataFrame) -> DataFrame:
    """Unfold each admitted product's ingredient tree to every depth.

    Needs products decoded with ``keep_ingredient_json=True``. Columns:
    product_id (from ``_id``), depth (1 for top level), parent_id,
    ingredient_id, ingredient_name. The depth is not known in advance, so the
    tree is unfolded by a recursive query: each level is one distributed
    generator over the previous level's sub-ingredient text.
    """
    # Spark's own limits would fail a large feed or a deep tree.
    admitted.sparkSession.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    admitted.sparkSession.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    src = admitted.select(F.col("child_id").alias("product_id"), "ingredients_json")
    return admitted.sparkSession.sql(INGREDIENT_TREE_SQL, src=src)
