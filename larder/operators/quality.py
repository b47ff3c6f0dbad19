"""Data-quality and feed-health reports over the loaded tables and the raw fetches.

Every count here is a grouped aggregation with map-side partial
aggregation; distinct counts are planned as (key, product) partial
aggregates first, so a hot tag or a heavily repeated product never piles up
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import is_int64_text, is_number_text, utc_date
from larder.operators.fetches import TAG_LISTS, good_fetches, is_admitted, yields_child_rows

CHILD_TABLES = ("product_ingredients", "product_allergens", "product_nutrients",
                "product_brands", "product_categories")


def orphan_child_rows(products: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Per child table: orphan_rows, orphan_products, null_id_rows (all five tables present)."""
    known = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    out = None
    for name in CHILD_TABLES:
        child = children[name].select("product_id")
        orphans = child.where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti")
        stats = orphans.agg(F.count("*").alias("orphan_rows"),
                            F.count_distinct("product_id").alias("orphan_products"))
        nulls = child.agg(F.count(F.when(F.col("product_id").isNull(), 1)).alias("null_id_rows"))
        row = stats.select(F.lit(name).alias("table_name"), "orphan_rows", "orphan_products",
                           nulls.scalar().alias("null_id_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_product_loads(products: DataFrame) -> DataFrame:
    """product_id, loads, distinct_names for ids with more than one row."""
    return (products.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count("*").cast("int").alias("loads"),
                 F.count_distinct("product_name").cast("int").alias("distinct_names"))
            .where(F.col("loads") > 1))


def products_missing_nutrients(products: DataFrame, nutrients_agg_df: DataFrame) -> DataFrame:
    """product_id, loads for loaded products with none of the three ranked nutrients."""
    loads = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count("*").cast("int").alias("loads"))
    ranked = nutrients_agg_df.select("product_id").where(F.col("product_id").isNotNull())
    return loads.join(ranked, "product_id", "left_anti")


def nutrient_key_coverage(product_nutrients: DataFrame) -> DataFrame:
    """nutrient_name, rows, products, null_rows, numeric_rows per distinct key."""
    v = F.col("nutrient_value")
    return product_nutrients.groupBy("nutrient_name").agg(
        F.count("*").alias("rows"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.when(v.isNull(), 1)).alias("null_rows"),
        F.count(F.when(is_number_text(v), 1)).alias("numeric_rows"))


def nutrient_value_parse_failures(product_nutrients: DataFrame) -> DataFrame:
    """Per-100 g and per-serving values that are not number text, with rows and products."""
    name, v = F.col("nutrient_name"), F.col("nutrient_value")
    bad = product_nutrients.where(
        (name.endswith("_100g") | name.endswith("_serving")) & v.isNotNull() & ~is_number_text(v))
    return bad.groupBy("nutrient_name", "nutrient_value").agg(
        F.count("*").alias("rows"), F.count_distinct("product_id").alias("products"))


def ingredient_name_variants(product_ingredients: DataFrame) -> DataFrame:
    """Ingredient ids printed under more than one label: ingredient_id, variants, names (sorted)."""
    pairs = product_ingredients.where(
        F.col("ingredient_id").isNotNull() & F.col("ingredient_name").isNotNull()
    ).select("ingredient_id", "ingredient_name").distinct()
    # After the distinct, a group holds one row per label variant of an id.
    grouped = pairs.groupBy("ingredient_id").agg(
        F.count("*").cast("int").alias("variants"),
        F.array_sort(F.collect_list("ingredient_name")).alias("names"))
    return grouped.where(F.col("variants") > 1)


def _bridges(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str, DataFrame, str]]:
    return [
        ("allergens", tables["product_allergens"], "allergen_id", tables["allergens_reference"],
         "allergen_id"),
        ("ingredients", tables["product_ingredients"], "ingredient_id",
         tables["ingredients_reference"], "ingredient_id"),
        ("brands", tables["product_brands"], "brand_id", tables["brands_reference"], "brand_id"),
        ("categories", tables["product_categories"], "category_id",
         tables["categories_reference"], "category_id"),
    ]


def unknown_tag_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """taxonomy, tag_id, rows, products for bridge ids no reference row lists."""
    out = None
    for taxonomy, bridge, col, reference, ref_col in _bridges(tables):
        counts = bridge.where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count("*").alias("rows"), F.count_distinct("product_id").alias("products"))
        listed = reference.select(F.col(ref_col).alias(col)).where(F.col(col).isNotNull())
        part = counts.join(listed, col, "left_anti").select(
            F.lit(taxonomy).alias("taxonomy"), F.col(col).alias("tag_id"), "rows", "products")
        out = part if out is None else out.unionByName(part)
    return out


def taxonomy_count_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """taxonomy, tag_id, reported, observed, ratio for every listed tag id."""
    out = None
    for taxonomy, bridge, col, reference, ref_col in _bridges(tables):
        reported = reference.where(F.col(ref_col).isNotNull()).groupBy(
            F.col(ref_col).alias(col)).agg(F.max("products").alias("reported"))
        observed = bridge.where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count_distinct("product_id").alias("observed"))
        joined = reported.join(observed, col, "left")
        part = joined.select(
            F.lit(taxonomy).alias("taxonomy"), F.col(col).alias("tag_id"),
            F.col("reported").cast("int").alias("reported"),
            F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
            F.when(F.col("reported").isNotNull() & (F.col("reported") != 0),
                   F.coalesce("observed", F.lit(0)) / F.col("reported")).alias("ratio"))
        out = part if out is None else out.unionByName(part)
    return out


def admission_summary(page_products_df: DataFrame) -> DataFrame:
    """lang (exact), offered, admitted, missing_name_key over product elements of good fetches."""
    return page_products_df.groupBy("lang").agg(
        F.count("*").alias("offered"),
        F.count(F.when(F.col("admitted"), 1)).alias("admitted"),
        F.count(F.when(~F.col("has_name_key"), 1)).alias("missing_name_key"))


def latest_page_fetch(fetches: DataFrame) -> DataFrame:
    """Per page with a good fetch: its latest good fetch, that fetch's product count, and good_fetches."""
    good = good_fetches(fetches)
    latest = F.max(F.struct("fetched_at", "fetch_id", "n_products"))
    agg = good.groupBy("page_no").agg(latest.alias("l"),
                                      F.count_distinct("fetch_id").alias("good_fetches"))
    return agg.select("page_no", F.col("l")["fetch_id"].alias("fetch_id"),
                      F.col("l")["fetched_at"].alias("fetched_at"),
                      F.col("l")["n_products"].cast("int").alias("n_products"),
                      F.col("good_fetches").cast("int").alias("good_fetches"))


def feed_total(fetches: DataFrame) -> DataFrame:
    """One row (or none): the envelope count of the latest good fetch of page 1."""
    page1 = good_fetches(fetches).where(F.col("page_no") == 1)
    return page1.agg(F.max(F.struct("fetched_at", "fetch_id", "body_count")).alias("l")).select(
        F.col("l")["body_count"].alias("total"))


def last_page(fetches: DataFrame, page_size: int = 24) -> int | None:
    """Last page implied by the feed's product total, or None when it is unknown."""
    row = feed_total(fetches).first()
    if row is None or row["total"] is None:
        return None
    total = int(row["total"])
    return -(-total // page_size)


def plan_page_range(fetches: DataFrame, start_page: int = 1, page_size: int = 24) -> DataFrame:
    """page_no from start_page to ceil(total / page_size), inclusive, as a distributed range."""
    spark = fetches.sparkSession
    last = last_page(fetches, page_size)
    if last is None or start_page > last:
        return spark.range(0).select(F.col("id").cast("int").alias("page_no"))
    return spark.range(start_page, last + 1).select(F.col("id").cast("int").alias("page_no"))


def missing_pages(fetches: DataFrame, start_page: int = 1, page_size: int = 24) -> DataFrame:
    """page_no, failed_fetches for planned pages with no good fetch."""
    planned = plan_page_range(fetches, start_page, page_size)
    good_pages = good_fetches(fetches).select("page_no").distinct()
    failed = fetches.where(F.col("reason").isNotNull()).groupBy("page_no").agg(
        F.count_distinct("fetch_id").alias("failed_fetches"))
    missing = planned.join(good_pages, "page_no", "left_anti")
    return missing.join(failed, "page_no", "left").select(
        "page_no", F.coalesce("failed_fetches", F.lit(0)).cast("int").alias("failed_fetches"))


def page_quality_daily(fetches: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """fetch_date, fetches, failed, admitted, late per UTC date of fetched_at."""
    admitted = F.when(F.col("reason").isNull(),
                      F.size(F.filter(F.col("products"), is_admitted))).otherwise(F.lit(0))
    late = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("fetched_at"))) \
        > late_after_seconds * 1_000_000
    return fetches.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count("*").alias("fetches"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("failed"),
        F.sum(admitted).cast("bigint").alias("admitted"),
        F.count(F.when(late, 1)).alias("late"))


def fetch_lag_seconds(fetches: DataFrame) -> Column:
    return (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("fetched_at"))) / 1e6


def allergen_cooccurrence(product_allergens: DataFrame) -> DataFrame:
    """allergen_a < allergen_b pairs on the same products, with distinct product counts.

    Each product's distinct tag set (bounded by the tags one product carries)
    is paired inside its row; no self-join over the bridge is needed.
    """
    sets = product_allergens.where(
        F.col("product_id").isNotNull() & F.col("allergen_id").isNotNull()
    ).select("product_id", "allergen_id").distinct().groupBy("product_id").agg(
        F.array_sort(F.collect_list("allergen_id")).alias("tags"))
    pairs = sets.select("product_id", F.explode(F.filter(
        F.flatten(F.transform("tags", lambda a: F.transform("tags", lambda b: F.struct(
            a.alias("allergen_a"), b.alias("allergen_b"))))),
        lambda p: p["allergen_a"] < p["allergen_b"])).alias("p"))
    return pairs.groupBy(F.col("p")["allergen_a"].alias("allergen_a"),
                         F.col("p")["allergen_b"].alias("allergen_b")).agg(
        F.count("*").alias("products"))


def brand_allergen_prevalence(product_brands: DataFrame, product_allergens: DataFrame) -> DataFrame:
    """brand_id, allergen_id, products, brand_products, share."""
    brands = product_brands.where(F.col("product_id").isNotNull()).select(
        "product_id", "brand_id").distinct()
    allergens = product_allergens.where(F.col("product_id").isNotNull()).select(
        "product_id", "allergen_id").distinct()
    both = brands.join(allergens, "product_id").groupBy("brand_id", "allergen_id").agg(
        F.count("*").alias("products"))
    per_brand = brands.groupBy("brand_id").agg(F.count("*").alias("brand_products"))
    joined = both.alias("b").join(per_brand.alias("p"),
                                  F.col("b.brand_id").eqNullSafe(F.col("p.brand_id")))
    return joined.select(F.col("b.brand_id").alias("brand_id"), "allergen_id", "products",
                         "brand_products",
                         (F.col("products") / F.col("brand_products")).alias("share"))


def conform_types_violations(fetches: DataFrame) -> DataFrame:
    """Every stored-bound value that would break its column type.

    Covers admitted products of fetches that pass every check before the id
    and length checks. Columns: fetch_id, product_index, source_key, value,
    problem ('not_int64' or 'over_255').
    """
    eligible = fetches.where(F.col("reason").isNull()
                             | F.col("reason").isin("bad_id", "too_long"))
    rows = eligible.select("fetch_id", F.posexplode("products").alias("product_index", "p")).where(
        is_admitted(F.col("p")))
    p = F.col("p")
    v = p["v"]

    def cand(key: str, values: Column, problem: str) -> Column:
        return F.transform(values, lambda x: F.struct(F.lit(key).alias("source_key"),
                                                      x.alias("value"), F.lit(problem).alias("problem")))

    def one(value: Column) -> Column:
        return F.when(value.isNotNull(), F.array(value)).otherwise(F.array().cast("array<string>"))

    ids = F.concat(
        cand("id", one(F.when(v["id"].isNotNull() & ~is_int64_text(v["id"]), v["id"])),
             "not_int64"),
        cand("_id", one(F.when(yields_child_rows(p) & v["_id"].isNotNull()
                               & ~is_int64_text(v["_id"]), v["_id"])), "not_int64"))

    def long_values(values: Column) -> Column:
        return F.filter(F.coalesce(values, F.array().cast("array<string>")),
                        lambda x: F.coalesce(F.length(x) > 255, F.lit(False)))

    ingredients = F.coalesce(v["ingredients"], F.array().cast("array<struct<id:string,text:string>>"))
    strings = [
        cand("product_name", long_values(F.array(v["product_name"])), "over_255"),
        cand("ingredients.id", long_values(F.transform(ingredients, lambda i: i["id"])), "over_255"),
        cand("ingredients.text", long_values(F.transform(ingredients, lambda i: i["text"])),
             "over_255"),
    ]
    strings += [cand(tag, long_values(v[tag]), "over_255") for tag in TAG_LISTS]
    strings += [
        cand("nutriments.key", long_values(F.map_keys(v["nutriments"])), "over_255"),
        cand("nutriments.value", long_values(F.map_values(v["nutriments"])), "over_255"),
    ]
    found = rows.select("fetch_id", "product_index", F.explode(F.concat(ids, *strings)).alias("x"))
    return found.select("fetch_id", F.col("product_index").cast("int").alias("product_index"),
                        F.col("x")["source_key"].alias("source_key"),
                        F.col("x")["value"].alias("value"), F.col("x")["problem"].alias("problem"))
