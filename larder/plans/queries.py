"""Named catalogue queries, each a function of (spark, folder) returning a DataFrame.

``folder`` holds the raw tables as ``feed_pages.parquet``,
``taxonomy_docs.parquet`` and ``report_requests.parquet``. Every query reads
them whole and builds its result lazily; nothing is collected.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import (
    containment, crawl, dimensions, duplicates, fetches as fetch_ops, history, normalize, prevalence,
    quality, ranking, reports,
)
from larder.plans.catalogue import Catalogue
from larder.sources import tables

#: Allergen of the drill-downs when the caller names none.
DEFAULT_ALLERGEN = "Milk"

#: Periods of the estimates when the caller names none.
DEFAULT_PERIODS = (("2026-01-01", "2026-01-31"), ("2026-02-15", "2026-05-14"), ("2026-01-01", "2026-06-30"))

#: Products that each brand has in each category, over the stored tables.
BRAND_CATEGORY_COUNTS = """
    SELECT category_name, brand_id, COUNT(DISTINCT product_id) AS products
    FROM product_categories
    JOIN product_brands USING (product_id)
    JOIN categories_reference USING (category_id)
    GROUP BY ALL
"""


def _cat(spark: SparkSession, folder: str, **kwargs) -> Catalogue:
    return Catalogue.from_folder(spark, folder, **kwargs)


def _facet_tables(c: Catalogue) -> dict[str, DataFrame]:
    return {"products": c.products, "product_allergens": c.product_allergens,
            "allergens_reference": c.allergens_reference,
            "product_categories": c.product_categories,
            "categories_reference": c.categories_reference,
            "product_brands": c.product_brands, "brands_reference": c.brands_reference}


def _all_tables(c: Catalogue) -> dict[str, DataFrame]:
    return {**c.data_tables(), **c.reference_tables()}


def _store(spark: SparkSession):
    from larder.plans.store import Store
    from larder.session import fresh_location
    return Store(spark, fresh_location(spark, "store"))


def _filled_store(spark: SparkSession, folder: str):
    """A new store with all fifteen tables."""
    from larder.plans import jobs

    store = _store(spark)
    jobs.ingest_product_pages(tables.read_feed_pages(spark, folder), store)
    jobs.refresh_dimensions(tables.read_taxonomy_docs(spark, folder), store)
    jobs.refresh_aggregates(store)
    return store


def _appended(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Append rows to a stored table and return the stored rows."""
    from larder.plans import jobs

    store = _store(spark)
    store.append(table, jobs.conform(df, table))
    return store.read(table)


def _replaced(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Replace a stored table whole and return it."""
    from larder.plans import jobs

    return jobs.replace_aggregate(_store(spark), table, df)


def _nutrients_agg(c: Catalogue) -> DataFrame:
    v = F.col("v")
    ranked = F.map_filter(v["nutriments"], lambda name, _: name.isin(*ranking.RANKED_NUTRIENTS))
    admitted = c.admitted_with(v["product_name"].alias("product_name"), ranked.alias("nutriments"))
    return ranking.nutrients_agg(normalize.product_nutrients(admitted), normalize.products(admitted))


# Fetch level -------------------------------------------------------------------------
def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope fields of every distinct fetch, malformed ones included."""
    return fetch_ops.envelope(_cat(spark, folder).fetches)


def quarantine_failed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Failed fetches with the first reason they fail."""
    from larder.plans import jobs

    return jobs.quarantine_failed_pages(tables.read_feed_pages(spark, folder), _store(spark))


def page_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fetch load counts and error flag."""
    counts = _cat(spark, folder).load_counts
    _appended(spark, "logging", counts)
    return counts


def page_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every product element of good fetches with its admission flag."""
    return _cat(spark, folder).page_products


def plan_page_range(spark: SparkSession, folder: str, start_page: int = 1) -> DataFrame:
    """Pages a crawl must cover, from start_page to the last page the feed total implies."""
    return quality.plan_page_range(_cat(spark, folder).fetches, start_page)


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Planned pages still lacking a good fetch."""
    return quality.missing_pages(_cat(spark, folder).fetches)


def latest_page_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Newest good fetch per page and the page's good-fetch count."""
    return quality.latest_page_fetch(_cat(spark, folder).fetches)


def page_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feed health by fetch date."""
    return quality.page_quality_daily(_cat(spark, folder).fetches)


def admission_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Offered and admitted products per language value."""
    return quality.admission_summary(_cat(spark, folder).page_products)


def conform_types_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values that would break the stored column types."""
    return quality.conform_types_violations(_cat(spark, folder).fetches)


# Product tables ----------------------------------------------------------------------
def products(spark: SparkSession, folder: str) -> DataFrame:
    """Product entity table."""
    return _appended(spark, "products", _cat(spark, folder).products)


def product_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Products to top-level ingredients."""
    return _appended(spark, "product_ingredients", _cat(spark, folder).product_ingredients)


def product_allergens(spark: SparkSession, folder: str) -> DataFrame:
    """Products to allergen tags."""
    return _appended(spark, "product_allergens", _cat(spark, folder).product_allergens)


def product_nutrients(spark: SparkSession, folder: str) -> DataFrame:
    """Every nutrient key and value of each admitted product."""
    return _appended(spark, "product_nutrients", _cat(spark, folder).product_nutrients)


def product_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Products to brand tags."""
    return _appended(spark, "product_brands", _cat(spark, folder).product_brands)


def product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Products to category tags."""
    return _appended(spark, "product_categories", _cat(spark, folder).product_categories)


def nested_ingredients_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Every ingredient at any depth of each admitted product's ingredient tree."""
    c = _cat(spark, folder, keep_ingredient_json=True)
    return normalize.nested_ingredients(c.admitted)


def catalogue_product_total(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products and product rows."""
    return prevalence.catalogue_product_total(_cat(spark, folder).products)


# Lookup tables -----------------------------------------------------------------------
def allergens_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Allergen lookup from the latest snapshot."""
    return _replaced(spark, "allergens_reference", _cat(spark, folder).allergens_reference)


def ingredients_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredient lookup from the latest snapshot."""
    return _replaced(spark, "ingredients_reference", _cat(spark, folder).ingredients_reference)


def nutrients_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level nutrient lookup from the latest snapshot."""
    return _replaced(spark, "nutrients_reference", _cat(spark, folder).nutrients_reference)


def brands_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Brand lookup from the latest snapshot."""
    return _replaced(spark, "brands_reference", _cat(spark, folder).brands_reference)


def categories_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Category lookup from the latest snapshot."""
    return _replaced(spark, "categories_reference", _cat(spark, folder).categories_reference)


def taxonomy_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids listed more than once within a latest snapshot."""
    return dimensions.taxonomy_duplicate_ids(_cat(spark, folder).taxonomy_docs)


# Aggregates --------------------------------------------------------------------------
def allergens_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Allergen prevalence with lookup names."""
    c = _cat(spark, folder)
    return _replaced(spark, "allergens_agg", prevalence.allergens_agg(
        c.product_allergens, c.allergens_reference, c.products))


def ingredients_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredient prevalence per id and printed label."""
    c = _cat(spark, folder)
    return _replaced(spark, "ingredients_agg", prevalence.ingredients_agg(c.product_ingredients, c.products))


def brand_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Brand prevalence with lookup names."""
    c = _cat(spark, folder)
    return prevalence.brand_prevalence(c.product_brands, c.brands_reference, c.products)


def category_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Category prevalence with lookup names."""
    c = _cat(spark, folder)
    return prevalence.category_prevalence(c.product_categories, c.categories_reference, c.products)


def nutrient_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile and band of every ranked nutrient row."""
    c = _cat(spark, folder)
    return ranking.nutrient_percentiles(c.product_nutrients, c.products)


def nutrients_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Wide per-product nutrient table."""
    return _replaced(spark, "nutrients_agg", _nutrients_agg(_cat(spark, folder)))


def nutrient_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Products per band of each ranked nutrient."""
    return ranking.nutrient_band_counts(_nutrients_agg(_cat(spark, folder)))


def category_nutrient_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Nutrient percentiles within each category tag."""
    c = _cat(spark, folder)
    return ranking.category_nutrient_percentiles(c.product_categories, c.product_nutrients,
                                                 c.products)


def nutrient_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, products, nulls and numbers per nutrient key."""
    return quality.nutrient_key_coverage(_cat(spark, folder).product_nutrients)


def nutrient_value_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Nutrient amounts that are not number text."""
    return quality.nutrient_value_parse_failures(_cat(spark, folder).product_nutrients)


def ingredient_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredient ids printed under several labels."""
    return quality.ingredient_name_variants(_cat(spark, folder).product_ingredients)


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose product id is missing from the product table."""
    c = _cat(spark, folder)
    return quality.orphan_child_rows(c.products, c.data_tables())


def duplicate_product_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Products loaded more than once."""
    return quality.duplicate_product_loads(_cat(spark, folder).products)


def products_missing_nutrients(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded products absent from the nutrient table."""
    c = _cat(spark, folder)
    return quality.products_missing_nutrients(
        c.products, ranking.nutrients_agg(c.product_nutrients, c.products))


def unknown_tag_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tag ids used by products but missing from their taxonomy."""
    return quality.unknown_tag_ids(_all_tables(_cat(spark, folder)))


def taxonomy_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Reported versus observed product counts per listed tag."""
    return quality.taxonomy_count_drift(_all_tables(_cat(spark, folder)))


def allergen_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Allergen pairs sharing products."""
    return quality.allergen_cooccurrence(_cat(spark, folder).product_allergens)


def brand_allergen_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each brand's products carrying each allergen."""
    c = _cat(spark, folder)
    return quality.brand_allergen_prevalence(c.product_brands, c.product_allergens)


def allergen_free_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Allergen-free products per category name."""
    c = _cat(spark, folder)
    return reports.allergen_free_products_by_category(
        c.products, c.product_categories, c.categories_reference, c.product_allergens)


# Reports -----------------------------------------------------------------------------
def top_allergens(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most common allergens with display shares."""
    c = _cat(spark, folder)
    agg = prevalence.allergens_agg(c.product_allergens, c.allergens_reference, c.products)
    return reports.top_allergens(agg, c.products, k)


def top_ingredients(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most common ingredient labels with display shares."""
    c = _cat(spark, folder)
    agg = prevalence.ingredients_agg(c.product_ingredients, c.products)
    return reports.top_ingredients(agg, c.products, k)


def low_carb_high_protein(spark: SparkSession, folder: str) -> DataFrame:
    """Products banded low in carbohydrates and high in protein."""
    return reports.low_carb_high_protein(_nutrients_agg(_cat(spark, folder)))


def low_calorie_high_protein(spark: SparkSession, folder: str) -> DataFrame:
    """Products banded low in calories and high in protein."""
    return reports.low_calorie_high_protein(_nutrients_agg(_cat(spark, folder)))


def allergen_options(spark: SparkSession, folder: str) -> DataFrame:
    """Allergen pick list."""
    return reports.allergen_options(_cat(spark, folder).allergens_reference)


def category_options(spark: SparkSession, folder: str, threshold: int = 4000) -> DataFrame:
    """Category pick list."""
    return reports.category_options(_cat(spark, folder).categories_reference, threshold)


def brand_options(spark: SparkSession, folder: str, threshold: int = 500) -> DataFrame:
    """Brand pick list."""
    return reports.brand_options(_cat(spark, folder).brands_reference, threshold)


def product_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Products with allergen, category and brand names."""
    return reports.product_facets(**_facet_tables(_cat(spark, folder)))


def products_with_allergen(spark: SparkSession, folder: str, allergen: str = DEFAULT_ALLERGEN,
                           category: str = "All", brand: str = "All") -> DataFrame:
    """Drill-down listing for one selection."""
    facets = reports.product_facets(**_facet_tables(_cat(spark, folder)))
    return reports.products_with_allergen(facets, allergen, category, brand)


def top_ingredients_with_allergen(spark: SparkSession, folder: str, allergen: str = DEFAULT_ALLERGEN,
                                  category: str = "All", brand: str = "All",
                                  k: int = 10) -> DataFrame:
    """Top ingredient labels among the products one selection matches."""
    c = _cat(spark, folder)
    chosen = reports.selected_products(**_facet_tables(c), allergen=allergen,
                                       category=category, brand=brand)
    return reports.top_ingredients_with_allergen(chosen, c.product_ingredients, k)


def drilldown_requests_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 ingredient answers for every logged selection."""
    c = _cat(spark, folder)
    return reports.drilldown_requests_batch(c.report_requests, _facet_tables(c),
                                            c.product_ingredients)


def request_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows and distinct products for every logged selection."""
    c = _cat(spark, folder)
    return reports.request_match_counts(c.report_requests, _facet_tables(c))


def drilldown_selection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Products behind every selection that finds any, for pick lists with counts."""
    return reports.drilldown_selection_counts(_facet_tables(_cat(spark, folder)))


def allergen_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Allergen tags that products gained or lost between fetches."""
    return history.allergen_changes(_cat(spark, folder).admitted)


def update_prevalence_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the prevalence tables up to date month by month and report what each landing day changed."""
    from larder.plans import prevalence_updates
    c = _cat(spark, folder)
    return prevalence_updates.catch_up(c.admitted, c.allergens_reference, _store(spark))


def drilldown_requests_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of every logged selection whatever its case and outer spaces."""
    c = _cat(spark, folder)
    return reports.drilldown_requests_normalized(c.report_requests, _facet_tables(c))


def publish_dashboard(spark: SparkSession, folder: str, allergen: str = DEFAULT_ALLERGEN,
                      category: str = "All", brand: str = "All") -> DataFrame:
    """Save the six dashboard reports under their headings and summarise their columns."""
    from larder.plans import jobs
    selection = (allergen, category, brand)
    # These reports keep the decoded fetches. Planned after them, the nutrients are read from there.
    built = {report.__name__: report(spark, folder) for report in (top_allergens, top_ingredients)}
    nutrients = _nutrients_agg(_cat(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)  # ranked once for two reports
    try:
        built |= {report.__name__: report(nutrients) for report in (
            reports.low_carb_high_protein, reports.low_calorie_high_protein)}
        built |= {report.__name__: report(spark, folder, *selection) for report in (
            products_with_allergen, top_ingredients_with_allergen)}
        return jobs.publish_reports(built, _store(spark))
    finally:
        nutrients.unpersist()


# Crawl and snapshots -----------------------------------------------------------------
def landing_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that ingest has not committed yet."""
    return crawl.landing_backlog(tables.read_landing_log(spark, folder), tables.read_checkpoint_log(spark, folder),
                                 tables.read_feed_pages(spark, folder))


def crawl_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Failures, unusable answers, missed pages and answer times per day."""
    return crawl.crawl_health_daily(tables.read_crawl_requests(spark, folder), _cat(spark, folder).fetches)


def taxonomy_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that the latest snapshot of each taxonomy adds, removes or changes."""
    return dimensions.taxonomy_snapshot_changes(tables.read_taxonomy_docs(spark, folder))


def approx_nutrient_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles of the ranked nutrient values."""
    c = _cat(spark, folder)
    nutrient_side, _ = ranking.nutrient_rank_inputs(c.product_nutrients, c.products)
    return ranking.nutrient_deciles(nutrient_side)


def allergen_tag_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of likely allergen tags for held-out products."""
    from larder.operators import learn
    admitted = _cat(spark, folder).admitted_with(*[
        F.col("v")[name].alias(name) for name in ("product_name", "ingredients", "allergens_tags")])
    return learn.allergen_tag_prediction(normalize.product_ingredients(admitted), normalize.product_allergens(admitted),
                                         normalize.products(admitted))


def calorie_estimate_from_macros(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per 100 g estimated from protein, carbohydrate and fat."""
    from larder.operators import learn
    return learn.calorie_estimate(_cat(spark, folder).product_nutrients)


# Jobs that write stored tables ---------------------------------------------------------
def ingest_product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One batch ingest run into a new store: rows appended per stored table."""
    from larder.plans import jobs
    return jobs.ingest_product_pages(tables.read_feed_pages(spark, folder), _store(spark))


def refresh_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the five lookup tables in a new store: rows per table."""
    from larder.plans import jobs
    return jobs.refresh_dimensions(tables.read_taxonomy_docs(spark, folder), _store(spark))


def refresh_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and refresh lookups into a new store, then rebuild the three aggregates."""
    from larder.plans import jobs
    store = _store(spark)
    jobs.ingest_product_pages(tables.read_feed_pages(spark, folder), store)
    jobs.refresh_dimensions(tables.read_taxonomy_docs(spark, folder), store)
    return jobs.refresh_aggregates(store)


def merge_products_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all fetches into a new keyed current-state table and return it."""
    from larder.plans import jobs
    return jobs.merge_products_latest(tables.read_feed_pages(spark, folder), _store(spark))


def product_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored name history in a new store and return it."""
    from larder.plans import jobs
    return jobs.product_name_history(tables.read_feed_pages(spark, folder), _store(spark))


def product_nutrient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored history of nutrient values in a new store and return it."""
    from larder.plans import jobs
    return jobs.product_nutrient_history(tables.read_feed_pages(spark, folder), _store(spark))


def save_query_result(spark: SparkSession, folder: str, query: str = BRAND_CATEGORY_COUNTS,
                      table: str = "brand_category_counts",
                      types: tuple[str, ...] = ("string", "string", "bigint")) -> DataFrame:
    """Fill a new store, run a query over its tables and save the result as a table."""
    from larder.plans import jobs
    return jobs.save_query_result(_filled_store(spark, folder), query, table, list(types))


def export_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a new store and write all its tables as files for bulk loading."""
    from larder.plans import load_files
    from larder.session import fresh_location
    return load_files.export_load_files(_filled_store(spark, folder), fresh_location(spark, "load-files"))


def publish_current_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the catalogue of latest product versions in a new store and count its tables."""
    from larder.plans import jobs
    return jobs.publish_current_catalogue(tables.read_feed_pages(spark, folder), _store(spark))


def ingredient_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Every ingredient that a compound ingredient may contain, with the links in between."""
    return containment.ingredient_containment(nested_ingredients_all_levels(spark, folder))


def product_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Products that are probably listed under several codes."""
    return duplicates.product_duplicate_clusters(history.current_versions(_cat(spark, folder).admitted))


def brand_nutrient_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and ranked nutrient, products in the low and high bands."""
    c = _cat(spark, folder)
    return reports.brand_nutrient_bands(c.product_brands,
                                        ranking.nutrients_agg(c.product_nutrients, c.products))
