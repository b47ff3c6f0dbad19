"""Small hand-built feeds with known answers, including malformed pages and odd values.

All pages, products, names and counts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.text import percent_text
from larder.operators import prevalence, quality, ranking, reports
from larder.plans import jobs
from larder.plans.catalogue import Catalogue
from larder.plans.store import Store

T0 = dt.datetime(2026, 1, 1)

GOOD_PAGE = {"count": 49, "page": 1, "products": [
    {"id": "0011", "_id": "0011", "lang": "en", "product_name": "Oat bar",
     "ingredients": [
         {"id": "en:oat", "text": "Oats", "ingredients": [{"id": "en:bran", "text": "bran"}]},
         {"id": "en:sugar", "text": "sugar"}, {"id": "en:sugar", "text": "sugar"}],
     "allergens_tags": ["en:gluten", "en:milk"],
     "nutriments": {"carbohydrates_serving": 30, "proteins_serving": "4.5",
                    "energy-kcal_serving": 190, "proteins_unit": "g"},
     "brands_tags": ["acme", "house"], "categories_tags": ["en:snacks", "en:bars"]},
    {"id": "12", "_id": "12", "lang": "en", "product_name": "Whey shake",
     "ingredients": [{"id": "en:whey", "text": "whey"}, {"id": "en:sugar", "text": "Sugar"}],
     "allergens_tags": ["en:milk", "en:unlisted"],
     "nutriments": {"carbohydrates_serving": 2, "proteins_serving": 25,
                    "energy-kcal_serving": 120},
     "brands_tags": ["acme"], "categories_tags": ["en:drinks"]},
    {"id": "13", "_id": "13", "lang": "en", "product_name": None,
     "allergens_tags": ["en:milk"], "ingredients": [], "nutriments": {}},
    {"id": "14", "_id": "14", "lang": "fr", "product_name": "Pain"},
    {"id": "15", "_id": "15", "lang": "en"},
]}


def feed(spark, bodies):
    rows = [(i + 1, i + 1, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i, minutes=1),
             b if (b is None or isinstance(b, str)) else json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def taxonomy(spark):
    def doc(i, name, records):
        return (i, name, T0, json.dumps({"count": len(records), "tags": records}))
    allergens = [{"id": "en:milk", "known": 1, "name": "Milk", "products": 900},
                 {"id": "en:gluten", "known": 1, "name": "Gluten", "products": 700,
                  "sameAs": ["https://x"]},
                 {"id": "en:egg", "known": 1, "name": "Egg", "products": 5, "sameAs": "s"}]
    brands = [{"id": "acme", "name": "Acme", "products": 501},
              {"id": "house", "name": "House", "products": 500}]
    categories = [{"id": "en:snacks", "name": "Snacks", "products": 9000},
                  {"id": "en:drinks", "name": "Drinks", "products": 4001},
                  {"id": "en:bars", "name": "Bars", "products": 4000}]
    old = (9, "allergens", T0 - dt.timedelta(days=1),
           json.dumps({"tags": [{"id": "en:old", "name": "Old", "products": 1}]}))
    rows = [doc(1, "allergens", allergens), doc(2, "brands", brands),
            doc(3, "categories", categories), old]
    return spark.createDataFrame(rows, schemas.TAXONOMY_DOCS)


@pytest.fixture(scope="module")
def good(spark):
    return Catalogue(feed(spark, [GOOD_PAGE]), taxonomy(spark))


def test_golden_tables(good):
    assert sorted(good.products.collect(), key=repr) == sorted(
        [(11, "Oat bar"), (12, "Whey shake"), (13, None)], key=repr)
    assert good.product_ingredients.count() == 5
    assert good.product_allergens.count() == 5
    assert good.product_nutrients.count() == 7
    assert good.product_brands.count() == 3
    assert good.product_categories.count() == 3
    assert [tuple(r) for r in good.load_counts.collect()] == [(1, 1, 3, 5, 5, 7, False)]
    values = {(r[0], r[2]): r[1] for r in good.product_nutrients.collect()}
    assert values[("proteins_serving", 11)] == "4.5"
    assert values[("carbohydrates_serving", 11)] == "30"


def test_golden_prevalence_and_report(good, spark):
    agg = prevalence.allergens_agg(good.product_allergens, good.allergens_reference, good.products)
    got = {(r[0], r[1]): (r[2], round(r[3], 6)) for r in agg.collect()}
    assert got == {("en:milk", "Milk"): (3, 1.0), ("en:gluten", "Gluten"): (1, round(1 / 3, 6)),
                   ("en:unlisted", None): (1, round(1 / 3, 6))}
    top = reports.top_allergens(agg, good.products).orderBy("position").collect()
    assert [(r[1], r[2], r[3]) for r in top] == [
        ("Milk", 3, "100.00%"), ("Gluten", 1, "33.33%"), (None, 1, "33.33%")]
    ing = reports.top_ingredients(
        prevalence.ingredients_agg(good.product_ingredients, good.products), good.products)
    first = ing.orderBy("position").first()
    assert (first["ingredient_name"], first["num_products"]) == ("Oats", 1)


def test_golden_nutrients_agg(good):
    wide = {r["product_id"]: r for r in ranking.nutrients_agg(
        good.product_nutrients, good.products).collect()}
    assert set(wide) == {11, 12}
    assert (wide[11]["carbs_per_serving"], wide[11]["carbs_per_serving_percentile"],
            wide[11]["carbs_per_serving_indicator"]) == (30.0, 1.0, "high")
    assert (wide[11]["protein_per_serving"], wide[11]["protein_per_serving_indicator"]) == (
        4.5, "low")
    assert (wide[12]["calories_per_serving"], wide[12]["calories_per_serving_indicator"]) == (
        120.0, "low")
    low_carb = reports.low_carb_high_protein(ranking.nutrients_agg(
        good.product_nutrients, good.products)).collect()
    assert [tuple(r) for r in low_carb] == [("Whey shake", 2.0, 25.0)]
    low_calorie = reports.low_calorie_high_protein(ranking.nutrients_agg(good.product_nutrients, good.products)).collect()
    assert [tuple(r) for r in low_calorie] == [("Whey shake", 120.0, 25.0)]
    bands = ranking.nutrient_band_counts(ranking.nutrients_agg(good.product_nutrients, good.products)).collect()
    assert sorted(tuple(r) for r in bands) == [
        (nutrient, band, 1) for nutrient in ("calories", "carbs", "protein") for band in ("high", "low")]


def test_golden_lookups_and_options(good):
    refs = {r["allergen_id"]: r for r in good.allergens_reference.collect()}
    assert set(refs) == {"en:milk", "en:gluten", "en:egg"}
    assert refs["en:gluten"]["same_as"] == '["https://x"]'
    assert refs["en:egg"]["same_as"] == "s" and refs["en:milk"]["same_as"] is None
    cats = reports.category_options(good.categories_reference).orderBy("position").collect()
    assert [(r[0], r[1]) for r in cats] == [(0, "All"), (1, "Drinks"), (2, "Snacks")]
    brands = reports.brand_options(good.brands_reference).orderBy("position").collect()
    assert [(r[0], r[1]) for r in brands] == [(0, "All"), (1, "Acme")]


def test_golden_drilldown(good):
    tables = {"products": good.products, "product_allergens": good.product_allergens,
              "allergens_reference": good.allergens_reference,
              "product_categories": good.product_categories,
              "categories_reference": good.categories_reference,
              "product_brands": good.product_brands, "brands_reference": good.brands_reference}
    facets = reports.product_facets(**tables)
    milk = reports.products_with_allergen(facets, "Milk").collect()
    assert len(milk) == 5
    assert len(reports.products_with_allergen(facets, "Milk", brand="Acme").collect()) == 3
    assert len(reports.products_with_allergen(facets, "Milk", "Bars", "Acme").collect()) == 1
    chosen = reports.selected_products(**tables, allergen="Milk")
    top = reports.top_ingredients_with_allergen(chosen, good.product_ingredients).collect()
    assert sorted((r[1], r[2]) for r in top) == [
        ("Oats", 1), ("Sugar", 1), ("sugar", 1), ("whey", 1)]


EDGE_CASES = [
    ("not json", "unreadable"),
    ("", "unreadable"),
    (None, "unreadable"),
    ('{"count": 5, "page": 2, "products": [', "unreadable"),
    ("<html>busy</html>", "unreadable"),
    ({}, "no_products"),
    ({"page": 1, "products": None}, "no_products"),
    ({"page": 1, "products": {"a": 1}}, "no_products"),
    ({"products": []}, "no_page"),
    ({"page": "x", "products": []}, "no_page"),
    ({"page": 1, "products": [{"id": "1", "product_name": "a"}]}, "no_lang"),
    ({"page": 1, "products": [{"lang": "en", "product_name": "a", "_id": "1"}]}, "bad_product"),
    ({"page": 1, "products": [{"lang": "en", "product_name": "a", "id": "1",
                               "nutriments": {}}]}, "bad_product"),
    ({"page": 1, "products": [{"lang": "en", "product_name": "a", "id": "1", "_id": "1",
                               "brands_tags": None}]}, "bad_product"),
    ({"page": 1, "products": [{"lang": "en", "product_name": "a", "id": "12x"}]}, "bad_id"),
    ({"page": 1, "products": [{"lang": "en", "product_name": "a",
                               "id": "99999999999999999999"}]}, "bad_id"),
    ({"page": 1, "products": [{"lang": "en", "product_name": "a" * 256, "id": "1"}]},
     "too_long"),
    ({"page": "3", "products": []}, None),
    ({"page": 1, "products": [{"lang": None, "product_name": "a"}]}, None),
    ({"page": 1, "products": [{"lang": "EN", "product_name": "a", "id": "zz"}]}, None),
    ({"page": 1, "products": [{"lang": "en", "product_name": "a", "id": None}]}, None),
    ({"page": 1, "products": [{"lang": "en", "product_name": "a", "id": "1", "_id": "bad",
                               "allergens_tags": []}]}, None),
    ({"page": 1, "products": [{"lang": "en", "product_name": "é" * 255, "id": "007"}]}, None),
]


def test_failure_reasons(spark):
    fetches = Catalogue(feed(spark, [b for b, _ in EDGE_CASES])).fetches
    got = {r["fetch_id"]: r["reason"] for r in fetches.collect()}
    assert [got[i + 1] for i in range(len(EDGE_CASES))] == [r for _, r in EDGE_CASES]


def test_failed_fetch_adds_only_its_log_row(spark):
    bad = dict(GOOD_PAGE, page=None)
    cat = Catalogue(feed(spark, [bad, GOOD_PAGE]))
    log = sorted(tuple(r) for r in cat.load_counts.collect())
    assert log == [(1, 1, 0, 0, 0, 0, True), (2, 2, 3, 5, 5, 7, False)]
    assert cat.products.count() == 3


def test_copies_count_once(spark):
    rows = [(7, 1, T0, T0, json.dumps(GOOD_PAGE))] * 2
    cat = Catalogue(spark.createDataFrame(rows, schemas.FEED_PAGES))
    assert cat.products.count() == 3 and cat.load_counts.count() == 1


RANK_CASES = [
    ([str(i) for i in range(11)], [i / 10 for i in range(11)]),
    (["0", "0", "0", "5", "5"], [0, 0, 0, 0.75, 0.75]),
    (["7"], [0.0]),
    (["1", "2", None], [0.0, 0.5, 1.0]),
    (["16777216", "16777217"], [0.0, 1.0]),
    (["10", "9", "1e1", "-0.5"], [2 / 3, 1 / 3, 2 / 3, 0.0]),
]


@pytest.mark.parametrize("values,expected", RANK_CASES)
def test_percent_rank_edge_cases(spark, values, expected):
    rows = [(i, "proteins_serving", v) for i, v in enumerate(values)]
    nutrients = spark.createDataFrame(rows, "product_id BIGINT, nutrient_name STRING, "
                                            "nutrient_value STRING")
    products = spark.createDataFrame([(i, f"p{i}") for i in range(len(values))],
                                     "product_id BIGINT, product_name STRING")
    got = {r["product_id"]: r["percentile"] for r in ranking.nutrient_percentiles(
        nutrients, products).collect()}
    assert [round(got[i], 12) for i in range(len(values))] == [round(e, 12) for e in expected]


def test_non_numeric_ranked_value_fails(spark):
    nutrients = spark.createDataFrame([(1, "proteins_serving", "1"), (2, "proteins_serving",
                                                                      "trace")],
                                      "product_id BIGINT, nutrient_name STRING, nutrient_value STRING")
    products = spark.createDataFrame([(1, "a"), (2, "b")], "product_id BIGINT, product_name STRING")
    with pytest.raises(Exception):
        ranking.nutrient_percentiles(nutrients, products).collect()


def test_repeated_loads_multiply_ranked_rows(spark):
    nutrients = spark.createDataFrame([(1, "proteins_serving", "9"), (1, "proteins_serving", "10"),
                                       (2, "proteins_serving", "1")],
                                      "product_id BIGINT, nutrient_name STRING, nutrient_value STRING")
    products = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")],
                                     "product_id BIGINT, product_name STRING")
    rows = ranking.nutrient_percentiles(nutrients, products).collect()
    assert len(rows) == 5
    assert sorted(round(r["percentile"], 6) for r in rows) == [0.0, 0.25, 0.25, 0.75, 0.75]
    wide = {r["product_id"]: r for r in ranking.nutrients_agg(nutrients, products).collect()}
    assert wide[1]["protein_per_serving_percentile"] == 0.75


def test_pivot_takes_each_maximum_separately(spark):
    nutrients = spark.createDataFrame([(1, "proteins_serving", "9"), (1, "proteins_serving", "10")],
                                      "product_id BIGINT, nutrient_name STRING, nutrient_value STRING")
    products = spark.createDataFrame([(1, "a")], "product_id BIGINT, product_name STRING")
    wide = ranking.nutrients_agg(nutrients, products).first()
    # Text maximum: '9' beats '10'; 'low' beats 'high'; percentiles compare as numbers.
    assert wide["protein_per_serving"] == 9.0
    assert wide["protein_per_serving_percentile"] == 1.0
    assert wide["protein_per_serving_indicator"] == "low"
    assert wide["carbs_per_serving"] is None


@pytest.mark.parametrize("num,den,text", [(1, 3, "33.33%"), (1, 32, "3.13%"), (1, 1, "100.00%"),
                                          (0, 5, "0.00%"), (2, 3, "66.67%"), (1, 0, None)])
def test_percent_text(spark, num, den, text):
    df = spark.createDataFrame([(num, den)], "n BIGINT, d BIGINT")
    assert df.select(percent_text(F.col("n"), F.col("d"))).first()[0] == text


def test_percent_rank_extreme_values(spark):
    values = ["1e999", "-1e999", "0", "-0.0", "1e300", "-5", None, "3"]
    rows = [(i, "energy-kcal_serving", v) for i, v in enumerate(values)]
    nutrients = spark.createDataFrame(rows, "product_id BIGINT, nutrient_name STRING, "
                                            "nutrient_value STRING")
    products = spark.createDataFrame([(i, f"p{i}") for i in range(len(values))],
                                     "product_id BIGINT, product_name STRING")
    got = {r["product_id"]: r["percentile"] for r in ranking.nutrient_percentiles(
        nutrients, products).collect()}
    # Order: -inf, -5, (0, -0.0 tied), 3, 1e300, inf, null.
    expected = {1: 0, 5: 1, 2: 2, 3: 2, 7: 4, 4: 5, 0: 6, 6: 7}
    assert {k: round(v * 7, 9) for k, v in got.items()} == expected


def test_values_that_break_column_types(spark):
    """Every kind of stored value is named with its place; equal values are named as often as they stand there."""
    long = {key: key[0] * 256 for key in ("name", "id", "text", "allergen", "brand", "category", "key", "value")}
    bad = {"lang": "en", "id": "x1", "_id": "9" * 20, "product_name": long["name"],
           "ingredients": [{"id": long["id"], "text": long["text"]}, {"id": "en:oat", "text": "é" * 255}],
           "allergens_tags": [long["allergen"]] * 2, "brands_tags": [long["brand"]], "categories_tags": [long["category"]],
           "nutriments": {long["key"]: 1, "fat_unit": long["value"]}}
    childless = {"lang": "en", "id": "5", "_id": "bad", "product_name": "Salt"}
    page = {"page": 1, "products": [{"lang": "fr", "id": "zz", "product_name": "Sel"}, bad, childless]}
    found = quality.conform_types_violations(Catalogue(feed(spark, [page, dict(page, page=None)])).fetches)
    want = [("id", "x1", "not_int64"), ("_id", "9" * 20, "not_int64")] + [(key, value, "over_255") for key, value in (
        ("product_name", long["name"]), ("ingredients.id", long["id"]), ("ingredients.text", long["text"]),
        ("allergens_tags", long["allergen"]), ("allergens_tags", long["allergen"]), ("brands_tags", long["brand"]),
        ("categories_tags", long["category"]), ("nutriments.key", long["key"]), ("nutriments.value", long["value"]))]
    assert sorted(tuple(r) for r in found.collect()) == sorted((1, 1, *row) for row in want)


def test_merging_batches_in_any_order_and_again(spark, tmp_path):
    def page(*names):
        return {"page": 1, "products": [{"lang": "en", "id": i, "product_name": n} for i, n in names]}

    pages = feed(spark, [page(("1", "old"), ("2", "kept")), page(("1", "middle"), ("1", "last in page")), page(("3", None))])
    for turn, order in enumerate(([1, 2, 3], [3, 2, 1, 2], [2, 1, 1, 3])):
        store = Store(spark, str(tmp_path / str(turn)))
        for number in order:
            merged = jobs.merge_products_latest(pages.where(F.col("fetch_id") == number), store)
        assert sorted((r["product_id"], r["product_name"], r["fetch_id"]) for r in merged.collect()) == [
            (1, "last in page", 2), (2, "kept", 1), (3, None, 3)]
