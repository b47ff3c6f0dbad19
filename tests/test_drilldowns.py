"""Drill-down reports against the plain seven-table facet join, row by row."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from larder.operators import reports
from larder.plans.catalogue import Catalogue
from table_folders import folder


@pytest.fixture(scope="module")
def setup(spark, data_dir):
    cat = Catalogue.from_folder(spark, folder(data_dir, "odd"))
    tables = {"products": cat.products, "product_allergens": cat.product_allergens,
              "allergens_reference": cat.allergens_reference,
              "product_categories": cat.product_categories,
              "categories_reference": cat.categories_reference,
              "product_brands": cat.product_brands, "brands_reference": cat.brands_reference}
    facets = reports.product_facets(**tables).collect()
    requests = cat.report_requests.collect()
    return cat, tables, facets, requests


def _keep(row, allergen, category, brand):
    if allergen is None or row["allergen_name"] != allergen:
        return False
    if category != "All" and (category is None or row["category_name"] != category):
        return False
    if brand != "All" and (brand is None or row["brand_name"] != brand):
        return False
    return True


def test_request_match_counts(setup):
    cat, tables, facets, requests = setup
    got = {r["request_id"]: (r["rows"], r["products"])
           for r in reports.request_match_counts(cat.report_requests, tables).collect()}
    assert set(got) == {r["request_id"] for r in requests}
    for req in requests:
        kept = [f for f in facets if _keep(f, req["allergen_name"], req["category_name"],
                                           req["brand_name"])]
        want = (len(kept), len({f["product_id"] for f in kept}))
        assert got[req["request_id"]] == want, req


def test_drilldown_requests_batch(setup):
    cat, tables, facets, requests = setup
    ingredients = defaultdict(set)
    for r in cat.product_ingredients.collect():
        ingredients[r["product_id"]].add(r["ingredient_name"])
    got = defaultdict(list)
    for r in reports.drilldown_requests_batch(cat.report_requests, tables,
                                              cat.product_ingredients).collect():
        got[r["request_id"]].append((r["position"], r["ingredient_name"], r["n"]))
    for req in requests:
        chosen = {f["product_id"] for f in facets
                  if _keep(f, req["allergen_name"], req["category_name"], req["brand_name"])}
        counts = Counter()
        for pid in chosen:
            for name in ingredients.get(pid, ()):
                counts[name] += 1
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        want = [(i + 1, name, n) for i, (name, n) in enumerate(ordered[:10])]
        assert sorted(got.get(req["request_id"], [])) == want, req


def test_single_selection_matches_listing(setup, spark):
    cat, tables, facets, _ = setup
    listing = reports.products_with_allergen(reports.product_facets(**tables), "Milk", "All",
                                             "All").collect()
    assert len(listing) == sum(1 for f in facets if _keep(f, "Milk", "All", "All"))
    chosen = reports.selected_products(**tables, allergen="Milk").collect()
    assert {r[0] for r in chosen} == {f["product_id"] for f in facets
                                      if _keep(f, "Milk", "All", "All")}
