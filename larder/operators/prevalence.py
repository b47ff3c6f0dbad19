"""Prevalence: how many distinct products carry each tag, and what share of the catalogue.

The distinct count per tag is computed before the lookup join. Spark plans
``count(DISTINCT product_id)`` grouped by tag as a partial aggregation on
(tag, product) followed by a count per tag, so a tag carried by a third of
all products never lands in one task, and repeated bridge rows collapse
map-side. The lookup join then sees one row per tag instead of one per
bridge row. Adding the lookup name after counting gives the same groups as
joining first: a tag listed twice with two names yields both (tag, name)
groups with the same product set; a tag missing from the lookup yields a
null name.

The share's denominator is the number of distinct non-null product ids of
the product table, attached as a scalar subquery (no cross join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_products(products: DataFrame) -> DataFrame:
    """One row, one column ``n``: distinct non-null product ids of the product table."""
    return products.agg(F.count_distinct("product_id").alias("n"))


def catalogue_product_total(products: DataFrame) -> DataFrame:
    """One row: products (distinct non-null ids), product_rows (all rows)."""
    return products.agg(F.count_distinct("product_id").alias("products"),
                        F.count("*").alias("product_rows"))


def total_products_scalar(products: DataFrame) -> Column:
    """The catalogue's distinct product count as a scalar subquery column."""
    return distinct_products(products).scalar()


def share(num: Column, total: Column) -> Column:
    """``num / total`` as a double; null when total is 0 or null."""
    return F.try_divide(num.cast("double"), total.cast("double"))


def tag_prevalence(bridge: DataFrame, tag_col: str, products: DataFrame,
                   lookup: DataFrame | None = None, name_col: str | None = None) -> DataFrame:
    """Distinct products per tag, optionally named by a lookup, with the share of the catalogue.

    Columns: tag_col, [name_col], num_products (int), pct_products (double).
    """
    counts = bridge.groupBy(tag_col).agg(F.count_distinct("product_id").alias("num_products"))
    if lookup is not None:
        names = lookup.select(tag_col, name_col).distinct()
        counts = counts.join(names, tag_col, "left")
        keys = [tag_col, name_col]
    else:
        keys = [tag_col]
    total = total_products_scalar(products)
    return counts.select(*keys, F.col("num_products").cast("int").alias("num_products"),
                         share(F.col("num_products"), total).alias("pct_products"))


def allergens_agg(product_allergens: DataFrame, allergens_reference: DataFrame,
                  products: DataFrame) -> DataFrame:
    """allergen_id, allergen_name, num_products, pct_products."""
    return tag_prevalence(product_allergens, "allergen_id", products,
                          allergens_reference, "allergen_name")


def brand_prevalence(product_brands: DataFrame, brands_reference: DataFrame,
                     products: DataFrame) -> DataFrame:
    """brand_id, brand_name, num_products, pct_products."""
    return tag_prevalence(product_brands, "brand_id", products, brands_reference, "brand_name")


def category_prevalence(product_categories: DataFrame, categories_reference: DataFrame,
                        products: DataFrame) -> DataFrame:
    """category_id, category_name, num_products, pct_products."""
    return tag_prevalence(product_categories, "category_id", products,
                          categories_reference, "category_name")


def ingredients_agg(product_ingredients: DataFrame, products: DataFrame) -> DataFrame:
    """Per (ingredient_id, ingredient_name) as printed, with no lookup.

    Columns: ingredient_id, ingredient_name, num_products, pct_products.
    """
    counts = product_ingredients.groupBy("ingredient_id", "ingredient_name").agg(
        F.count_distinct("product_id").alias("num_products"))
    total = total_products_scalar(products)
    return counts.select("ingredient_id", "ingredient_name",
                         F.col("num_products").cast("int").alias("num_products"),
                         share(F.col("num_products"), total).alias("pct_products"))
