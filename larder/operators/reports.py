"""Report queries: top-k tables, pick lists, product facets and drill-downs.

Drill-down filters compare names exactly (case and spaces count, null never
matches), and the value ``All`` switches a brand or category test off. A
product with no known allergen, category or brand never appears, even under
``All``, because the facets are inner joins.

The facet join multiplies rows (allergens x categories x brands per product,
times repeated loads). All reports work on counts per product and name: the
number of facet rows a product gives under a selection is the product of its
counts. Only the listing itself repeats rows, after everything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import percent_text
from larder.operators.ordering import ordered_positions, top_k
from larder.operators.prevalence import distinct_products
from larder.operators.repeat import repeated

ALL = "All"
# Marker that stands for "any known name" when a selection says All. It can
# never equal a real name because it holds a NUL character.
ANY_NAME = "\u0000any"


def _share_text(num_col: str, products: DataFrame) -> Column:
    return percent_text(F.col(num_col), distinct_products(products).scalar())


def top_allergens(allergens_agg_df: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """position, allergen_name, num_products, pct_products (display text)."""
    order = [F.col("num_products").desc(), F.col("allergen_name").asc_nulls_last(),
             F.col("allergen_id").asc_nulls_last()]
    top = top_k(allergens_agg_df, order, k)
    return top.select("position", "allergen_name", "num_products",
                      _share_text("num_products", products).alias("pct_products"))


def top_ingredients(ingredients_agg_df: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """position, ingredient_name, num_products, pct_products (display text)."""
    order = [F.col("num_products").desc(), F.col("ingredient_name").asc_nulls_last(),
             F.col("ingredient_id").asc_nulls_last()]
    top = top_k(ingredients_agg_df, order, k)
    return top.select("position", "ingredient_name", "num_products",
                      _share_text("num_products", products).alias("pct_products"))


def _banded(nutrients_agg_df: DataFrame, first: str, second: str, first_band: str,
            second_band: str) -> DataFrame:
    return nutrients_agg_df.where(
        (F.col(f"{first}_per_serving_indicator") == first_band)
        & (F.col(f"{second}_per_serving_indicator") == second_band))


def low_carb_high_protein(nutrients_agg_df: DataFrame) -> DataFrame:
    """product_name, carbs_per_serving, protein_per_serving of low-carb, high-protein products."""
    return _banded(nutrients_agg_df, "carbs", "protein", "low", "high").select(
        "product_name", "carbs_per_serving", "protein_per_serving")


def low_calorie_high_protein(nutrients_agg_df: DataFrame) -> DataFrame:
    """product_name, calories_per_serving, protein_per_serving of low-calorie, high-protein products."""
    return _banded(nutrients_agg_df, "calories", "protein", "low", "high").select(
        "product_name", "calories_per_serving", "protein_per_serving")


#: Column headings that report readers see, in the reports' column order without position.
HEADINGS = {
    "top_allergens": ["Allergen", "# Products", "% Products"],
    "top_ingredients": ["Ingredient", "# Products", "% Products"],
    "low_carb_high_protein": ["Product", "Carbs per Serving (g)", "Protein per Serving (g)"],
    "low_calorie_high_protein": ["Product", "Calories per Serving", "Protein per Serving (g)"],
    "products_with_allergen": ["Product", "Allergen", "Category", "Brand"],
    "top_ingredients_with_allergen": ["Ingredient", "# Products"],
}


def with_headings(report: DataFrame, name: str) -> DataFrame:
    """A report under its headings; a ranked one (at most k rows) in rank order."""
    if "position" in report.columns:
        report = report.coalesce(1).sortWithinPartitions("position").drop("position")
    return report.toDF(*HEADINGS[name])


def heading_counts(report: DataFrame, name: str) -> DataFrame:
    """Per heading of a saved report: report, position, heading, rows, filled, distinct_values."""
    columns = [F.col(f"`{c}`") for c in report.columns]
    counts = report.agg(F.count("*").alias("rows"),
                        *[F.count(c).alias(f"f{i}") for i, c in enumerate(columns)],
                        *[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(columns)])
    per_heading = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(heading).alias("heading"), F.col("rows"),
                 F.col(f"f{i}").alias("filled"), F.col(f"d{i}").alias("distinct_values"))
        for i, heading in enumerate(report.columns)])
    return counts.select(F.lit(name).alias("report"), F.inline(per_heading))


def allergen_options(allergens_reference: DataFrame) -> DataFrame:
    """Every allergen name of the lookup, as stored (no threshold, sort or de-duplication)."""
    return allergens_reference.select("allergen_name")


def _options(reference: DataFrame, name_col: str, threshold: int) -> DataFrame:
    names = reference.where(F.col("products") > threshold).select(name_col).where(
        F.col(name_col).isNotNull()).distinct()
    ranked = ordered_positions(names, name_col, start=1)
    first = reference.sparkSession.range(1).select(
        F.lit(0).alias("position"), F.lit(ALL).alias(name_col))
    return first.unionByName(ranked.select("position", name_col))


def category_options(categories_reference: DataFrame, threshold: int = 4000) -> DataFrame:
    """position 0 'All', then sorted distinct names of categories above the threshold."""
    return _options(categories_reference, "category_name", threshold)


def brand_options(brands_reference: DataFrame, threshold: int = 500) -> DataFrame:
    """position 0 'All', then sorted distinct names of brands above the threshold."""
    return _options(brands_reference, "brand_name", threshold)


def _name_counts(bridge: DataFrame, tag_col: str, reference: DataFrame, name_col: str,
                 count: str) -> DataFrame:
    """Rows per (product, name) of a bridge joined to its lookup, null names included."""
    named = bridge.where(F.col("product_id").isNotNull()).join(
        reference.select(tag_col, name_col), tag_col)
    return named.groupBy("product_id", name_col).agg(F.count("*").alias(count))


def product_facets(products: DataFrame, product_allergens: DataFrame,
                   allergens_reference: DataFrame, product_categories: DataFrame,
                   categories_reference: DataFrame, product_brands: DataFrame,
                   brands_reference: DataFrame) -> DataFrame:
    """Every product with its allergen, category and brand names, one row per combination.

    Columns: product_id, product_name, allergen_name, category_name, brand_name.
    Repeated loads of a product multiply its rows.
    """
    loads = products.where(F.col("product_id").isNotNull()).groupBy("product_id", "product_name").agg(
        F.count("*").alias("_p"))
    combined = (loads
                .join(_name_counts(product_allergens, "allergen_id", allergens_reference,
                                   "allergen_name", "_a"), "product_id")
                .join(_name_counts(product_categories, "category_id", categories_reference,
                                   "category_name", "_c"), "product_id")
                .join(_name_counts(product_brands, "brand_id", brands_reference,
                                   "brand_name", "_b"), "product_id"))
    rows = combined.select("product_id", "product_name", "allergen_name", "category_name", "brand_name",
                           (F.col("_p") * F.col("_a") * F.col("_c") * F.col("_b")).alias("_rows"))
    return repeated(rows, "_rows")


def products_with_allergen(facets: DataFrame, allergen: str, category: str = ALL,
                           brand: str = ALL) -> DataFrame:
    """Facet rows of one allergen, narrowed by category and brand unless 'All'."""
    cond = F.col("allergen_name") == F.lit(allergen)
    if category != ALL:
        cond = cond & (F.col("category_name") == F.lit(category))
    if brand != ALL:
        cond = cond & (F.col("brand_name") == F.lit(brand))
    return facets.where(cond).select("product_name", "allergen_name", "category_name", "brand_name")


def selected_products(products: DataFrame, product_allergens: DataFrame,
                      allergens_reference: DataFrame, product_categories: DataFrame,
                      categories_reference: DataFrame, product_brands: DataFrame,
                      brands_reference: DataFrame, allergen: str, category: str = ALL,
                      brand: str = ALL) -> DataFrame:
    """Distinct product ids a drill-down selects, via semi-joins (no fan-out)."""
    def having(bridge, tag_col, reference, name_col, value, all_allowed):
        ref = reference.select(tag_col, name_col)
        if not (all_allowed and value == ALL):
            ref = ref.where(F.col(name_col) == F.lit(value))
        return bridge.join(ref, tag_col, "left_semi").select("product_id")

    ids = products.select("product_id").where(F.col("product_id").isNotNull())
    for bridge, tag_col, reference, name_col, value, all_allowed in (
            (product_allergens, "allergen_id", allergens_reference, "allergen_name", allergen,
             False),
            (product_categories, "category_id", categories_reference, "category_name", category,
             True),
            (product_brands, "brand_id", brands_reference, "brand_name", brand, True)):
        if value is None:
            return ids.limit(0)
        ids = ids.join(having(bridge, tag_col, reference, name_col, value, all_allowed),
                       "product_id", "left_semi")
    return ids.distinct()


def top_ingredients_with_allergen(selected: DataFrame, product_ingredients: DataFrame,
                                  k: int = 10) -> DataFrame:
    """position, ingredient_name, n: top ingredient labels among selected products."""
    rows = product_ingredients.join(selected, "product_id", "left_semi")
    counts = rows.groupBy("ingredient_name").agg(F.count_distinct("product_id").alias("n"))
    order = [F.col("n").desc(), F.col("ingredient_name").asc_nulls_last()]
    return top_k(counts, order, k).select("position", "ingredient_name", "n")


def _name_weights(bridge: DataFrame, tag_col: str, reference: DataFrame,
                  name_col: str) -> DataFrame:
    """Per (product, name) the number of facet rows the name contributes; plus an ANY row.

    The ANY row of a product counts all its named rows (null names included),
    which is what a selection of ``All`` keeps.
    """
    named = _name_counts(bridge, tag_col, reference, name_col, "w")
    anyrow = named.groupBy("product_id").agg(F.sum("w").alias("w")).select(
        "product_id", F.lit(ANY_NAME).alias(name_col), "w")
    return named.where(F.col(name_col).isNotNull()).unionByName(anyrow)


def _selection_key(value: Column) -> Column:
    return F.when(value == F.lit(ALL), F.lit(ANY_NAME)).otherwise(value)


def _matching_names(products: DataFrame, product_allergens: DataFrame, allergens_reference: DataFrame,
                    product_categories: DataFrame, categories_reference: DataFrame,
                    product_brands: DataFrame, brands_reference: DataFrame) -> DataFrame:
    """Every selection that keeps a product, once per product: sel_allergen, _ck, _bk, and the row weights."""
    allergen_w = _name_weights(product_allergens, "allergen_id", allergens_reference,
                               "allergen_name").where(F.col("allergen_name") != F.lit(ANY_NAME))
    category_w = _name_weights(product_categories, "category_id", categories_reference,
                               "category_name")
    brand_w = _name_weights(product_brands, "brand_id", brands_reference, "brand_name")
    product_w = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count("*").alias("pw"))
    return (allergen_w.select("product_id", F.col("allergen_name").alias("sel_allergen"),
                                  F.col("w").alias("aw"))
                .join(category_w.select("product_id", F.col("category_name").alias("_ck"),
                                        F.col("w").alias("cw")), "product_id")
                .join(brand_w.select("product_id", F.col("brand_name").alias("_bk"),
                                     F.col("w").alias("bw")), "product_id")
                .join(product_w, "product_id"))


def selection_matches(selections: DataFrame, products: DataFrame, product_allergens: DataFrame,
                      allergens_reference: DataFrame, product_categories: DataFrame,
                      categories_reference: DataFrame, product_brands: DataFrame,
                      brands_reference: DataFrame) -> DataFrame:
    """Products matched by each distinct selection, with the facet rows they contribute.

    ``selections`` has sel_allergen, sel_category, sel_brand (exact text).
    Returns sel_allergen, sel_category, sel_brand, product_id, rows, one row
    per (selection, product): every weight table is grouped by product and name.
    """
    sel = selections.select("sel_allergen", "sel_category", "sel_brand").distinct().where(
        F.col("sel_allergen").isNotNull())
    combined = _matching_names(products, product_allergens, allergens_reference, product_categories,
                               categories_reference, product_brands, brands_reference)
    # One join on all three names: no selection meets products that only share its allergen.
    keyed = sel.withColumns({"_ck": _selection_key(F.col("sel_category")),
                             "_bk": _selection_key(F.col("sel_brand"))})
    return keyed.join(combined, ["sel_allergen", "_ck", "_bk"]).select(
        "sel_allergen", "sel_category", "sel_brand", "product_id",
        (F.col("pw") * F.col("aw") * F.col("cw") * F.col("bw")).alias("rows"))


def _request_selections(report_requests: DataFrame) -> DataFrame:
    return report_requests.select(
        "request_id", F.col("allergen_name").alias("sel_allergen"),
        F.col("category_name").alias("sel_category"), F.col("brand_name").alias("sel_brand"))


def request_match_counts(report_requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per request: rows (listing rows, repeats counted) and products (distinct ids)."""
    requests = _request_selections(report_requests)
    matches = selection_matches(requests, **tables)
    # selection_matches yields each (selection, product) once, so a plain count
    # is the distinct product count.
    per_sel = matches.groupBy("sel_allergen", "sel_category", "sel_brand").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("products"))
    joined = requests.join(per_sel, ["sel_allergen", "sel_category", "sel_brand"], "left")
    return joined.select("request_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                         F.coalesce("products", F.lit(0)).cast("bigint").alias("products"))


def drilldown_selection_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """allergen_name, category_name, brand_name and products of every selection that keeps a product.

    Category and brand may be 'All'. A product takes part in as many selections
    as its own names allow, so the work grows with the products, not with the
    number of possible selections.
    """
    def shown(name: str) -> Column:
        return F.when(F.col(name) == F.lit(ANY_NAME), F.lit(ALL)).otherwise(F.col(name))

    # A stored name that reads 'All' cannot be selected.
    found = _matching_names(**tables).where((F.col("_ck") != ALL) & (F.col("_bk") != ALL))
    return found.groupBy(F.col("sel_allergen").alias("allergen_name"), shown("_ck").alias("category_name"),
                         shown("_bk").alias("brand_name")).agg(F.count("*").alias("products"))


def _plain(name: Column) -> Column:
    """A name without outer spaces and in lower case."""
    return F.lower(F.trim(name))


def drilldown_requests_normalized(report_requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Answer selections whatever their case and outer spaces, and show the names they stand for.

    Columns: request_id, allergen_names, category_names, brand_names (stored
    names the selection matches, sorted; ``['All']`` where it switches the test
    off), rows and products as in ``request_match_counts``.
    """
    kinds = {"allergen": "allergens_reference", "category": "categories_reference",
             "brand": "brands_reference"}
    requests = report_requests.select("request_id", *[
        _plain(F.col(f"{kind}_name")).alias(f"{kind}_name") for kind in kinds])
    for kind in ("category", "brand"):
        name = F.col(f"{kind}_name")
        requests = requests.withColumn(f"{kind}_name", F.when(name == ALL.lower(), ALL).otherwise(name))
    plain = tables | {reference: tables[reference].withColumn(f"{kind}_name", _plain(F.col(f"{kind}_name")))
                      for kind, reference in kinds.items()}
    selections = requests.drop("request_id").distinct()
    # Numbering selections by their own names lets repeated requests share one answer.
    selections = selections.withColumn("request_id", F.struct(*selections.columns))
    out = selections.join(request_match_counts(selections, plain), "request_id")
    for kind, reference in kinds.items():
        name = f"{kind}_name"
        stored = tables[reference].where(F.col(name).isNotNull()).groupBy(_plain(F.col(name)).alias(name)).agg(
            F.array_sort(F.collect_set(name)).alias("_stored"))
        none = F.array().cast("array<string>")
        found = F.coalesce("_stored", none)
        if kind != "allergen":
            found = F.when(F.col(name) == ALL, F.array(F.lit(ALL))).otherwise(found)
        out = out.join(stored, name, "left").withColumn(f"{kind}_names", found).drop("_stored")
    answers = out.select(F.col("request_id").alias("_selection"), "allergen_names", "category_names",
                         "brand_names", "rows", "products")
    asked = requests.select("request_id", F.struct(*[f"{kind}_name" for kind in kinds]).alias("_selection"))
    return asked.join(answers, "_selection").drop("_selection")


def drilldown_requests_batch(report_requests: DataFrame, tables: dict[str, DataFrame],
                             product_ingredients: DataFrame, k: int = 10) -> DataFrame:
    """Top-k ingredient labels for every logged selection: request_id, position, ingredient_name, n.

    Each distinct selection is answered once; requests repeating it share the
    result. The per-selection limit is a window rank with a bound, which Spark
    pre-limits on each partition before the shuffle.
    """
    requests = _request_selections(report_requests)
    matches = selection_matches(requests, **tables).select(
        "sel_allergen", "sel_category", "sel_brand", "product_id")
    ingredients = product_ingredients.where(F.col("product_id").isNotNull()).select(
        "product_id", "ingredient_name").distinct()
    # (selection, product) and (product, label) are each unique, so every
    # (selection, label, product) row is too and a count is the distinct count.
    counts = matches.join(ingredients, "product_id").groupBy(
        "sel_allergen", "sel_category", "sel_brand", "ingredient_name").agg(
        F.count("*").alias("n"))
    w = Window.partitionBy("sel_allergen", "sel_category", "sel_brand").orderBy(
        F.col("n").desc(), F.col("ingredient_name").asc_nulls_last())
    top = counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    joined = requests.join(top, ["sel_allergen", "sel_category", "sel_brand"])
    return joined.select("request_id", F.col("position").cast("int").alias("position"),
                         "ingredient_name", F.col("n").cast("bigint").alias("n"))


def allergen_free_products_by_category(products: DataFrame, product_categories: DataFrame,
                                       categories_reference: DataFrame,
                                       product_allergens: DataFrame) -> DataFrame:
    """Per category name: products, allergen_free (no allergen row at all), share."""
    ids = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    members = product_categories.join(
        categories_reference.select("category_id", "category_name"), "category_id").where(
        F.col("category_name").isNotNull()).select("category_name", "product_id").distinct()
    members = members.join(ids, "product_id", "left_semi")
    with_allergen = product_allergens.where(F.col("product_id").isNotNull()).select(
        "product_id").distinct().withColumn("has_allergen", F.lit(True))
    flagged = members.join(with_allergen, "product_id", "left")
    out = flagged.groupBy("category_name").agg(
        F.count("*").alias("products"),
        F.count(F.when(F.col("has_allergen").isNull(), 1)).alias("allergen_free"))
    return out.select("category_name", "products", "allergen_free",
                      (F.col("allergen_free") / F.col("products")).alias("share"))


def brand_nutrient_bands(product_brands: DataFrame, nutrients_agg_df: DataFrame) -> DataFrame:
    """Per brand tag and ranked nutrient: products ranked, and how many fall in each band.

    Columns: brand_id, nutrient ('carbs', 'protein', 'calories'), products
    (distinct products of the brand with that nutrient ranked), low, high
    (distinct products banded low or high), low_share, high_share. Shows which
    brands lean towards low-sugar or high-protein ranges.
    """
    stacked = nutrients_agg_df.select("product_id", F.explode(F.array(*[
        F.struct(F.lit(prefix).alias("nutrient"),
                 F.col(f"{prefix}_per_serving_percentile").alias("percentile"),
                 F.col(f"{prefix}_per_serving_indicator").alias("band"))
        for prefix in ("carbs", "protein", "calories")])).alias("s"))
    ranked = stacked.where(F.col("s")["percentile"].isNotNull()).select(
        "product_id", F.col("s")["nutrient"].alias("nutrient"), F.col("s")["band"].alias("band")
    ).distinct()
    brands = product_brands.where(
        F.col("product_id").isNotNull() & F.col("brand_id").isNotNull()
    ).select("product_id", "brand_id").distinct()
    counts = brands.join(ranked, "product_id").groupBy("brand_id", "nutrient").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct(F.when(F.col("band") == "low", F.col("product_id"))).alias("low"),
        F.count_distinct(F.when(F.col("band") == "high", F.col("product_id"))).alias("high"))
    return counts.select("brand_id", "nutrient", "products", "low", "high",
                         (F.col("low") / F.col("products")).alias("low_share"),
                         (F.col("high") / F.col("products")).alias("high_share"))
