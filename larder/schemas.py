"""Declared schemas of the raw inputs, the JSON documents inside them and the stored tables.

Schemas are always declared, never inferred: a feed page that lacks a field
must not change the shape of what the jobs produce.
"""

from __future__ import annotations

# Raw landed tables.
FEED_PAGES = "fetch_id BIGINT, page_no INT, fetched_at TIMESTAMP, landed_at TIMESTAMP, body STRING"
TAXONOMY_DOCS = "doc_id BIGINT, taxonomy STRING, fetched_at TIMESTAMP, body STRING"
REPORT_REQUESTS = ("request_id BIGINT, requested_at TIMESTAMP, allergen_name STRING, "
                   "brand_name STRING, category_name STRING")
CRAWL_REQUESTS = ("crawl_id BIGINT, page_no INT, sent_at TIMESTAMP, duration_ms INT, status INT, "
                  "fetch_id BIGINT")
LANDING_LOG = "delivery_id BIGINT, fetch_id BIGINT, file_id BIGINT"
CHECKPOINT_LOG = "entry_id BIGINT, batch_id BIGINT, file_id BIGINT, committed_at TIMESTAMP"

# Page envelope. `count` and `page` are read as text so that bare and quoted
# numbers both arrive; `products` keeps each element as JSON text so that key
# presence (a missing key versus a null value) can still be tested.
ENVELOPE = "count: STRING, page: STRING, products: ARRAY<STRING>"

# The product fields the jobs use. Ids are text so that over-long or
# non-numeric ids can be detected before they are stored as 64-bit integers.
PRODUCT = (
    "id STRING, _id STRING, lang STRING, product_name STRING, "
    "ingredients ARRAY<STRING>, "
    "allergens_tags ARRAY<STRING>, brands_tags ARRAY<STRING>, categories_tags ARRAY<STRING>, "
    "nutriments MAP<STRING, STRING>, last_modified_t BIGINT"
)

# One ingredient element. Elements are decoded one by one, so one that is not an
# object (plain text, say) costs its own fields and not the whole list.
INGREDIENT = "id STRING, text STRING"

# Taxonomy documents. `sameAs` is text: a string stays as is, an array becomes
# compact JSON text.
TAG_TAXONOMY = ("tags ARRAY<STRUCT<id: STRING, known: INT, name: STRING, products: INT, "
                "url: STRING, sameAs: STRING>>")
NUTRIENT_TAXONOMY = ("nutrients ARRAY<STRUCT<id: STRING, important: BOOLEAN, "
                     "display_in_edit_form: BOOLEAN, name: STRING>>")

TAXONOMIES = ("allergens", "ingredients", "nutrients", "brands", "categories")

# Stored tables, columns in stored order.
STORED = {
    "products": "product_id BIGINT, product_name STRING",
    "product_ingredients": "product_id BIGINT, ingredient_id STRING, ingredient_name STRING",
    "product_allergens": "product_id BIGINT, allergen_id STRING",
    "product_nutrients": "nutrient_name STRING, nutrient_value STRING, product_id BIGINT",
    "product_brands": "product_id BIGINT, brand_id STRING",
    "product_categories": "product_id BIGINT, category_id STRING",
    "logging": ("page INT, products INT, allergens INT, ingredients INT, nutrients INT, "
                "error_processing BOOLEAN"),
    "allergens_reference": ("allergen_id STRING, known INT, allergen_name STRING, products INT, "
                            "url STRING, same_as STRING"),
    "ingredients_reference": ("ingredient_id STRING, known INT, ingredient_name STRING, "
                              "products INT, url STRING, same_as STRING"),
    "nutrients_reference": ("nutrient_id STRING, important BOOLEAN, display_in_edit_form BOOLEAN, "
                            "nutrient_name STRING"),
    "brands_reference": "brand_id STRING, known INT, brand_name STRING, products INT, url STRING",
    "categories_reference": ("category_id STRING, known INT, category_name STRING, products INT, "
                             "url STRING"),
    "allergens_agg": ("allergen_id STRING, allergen_name STRING, num_products INT, "
                      "pct_products DOUBLE"),
    "ingredients_agg": ("ingredient_id STRING, ingredient_name STRING, num_products INT, "
                        "pct_products DOUBLE"),
    "nutrients_agg": (
        "product_id BIGINT, product_name STRING, "
        "carbs_per_serving DOUBLE, carbs_per_serving_percentile DOUBLE, "
        "carbs_per_serving_indicator STRING, "
        "protein_per_serving DOUBLE, protein_per_serving_percentile DOUBLE, "
        "protein_per_serving_indicator STRING, "
        "calories_per_serving DOUBLE, calories_per_serving_percentile DOUBLE, "
        "calories_per_serving_indicator STRING"),
}

DATA_TABLES = ("products", "product_ingredients", "product_allergens", "product_nutrients",
               "product_brands", "product_categories")
REFERENCE_TABLES = ("allergens_reference", "ingredients_reference", "nutrients_reference",
                    "brands_reference", "categories_reference")
AGGREGATE_TABLES = ("allergens_agg", "ingredients_agg", "nutrients_agg")
