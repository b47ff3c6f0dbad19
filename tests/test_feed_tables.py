"""The decoded feed tables against the row-by-row model, on the odd and smallest tables."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from larder.plans.catalogue import Catalogue
from model import Model
from table_folders import folder

FOLDERS = ["odd", "sf0.001", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def both(request, spark, data_dir):
    path = folder(data_dir, request.param)
    rows = pq.read_table(f"{path}/feed_pages.parquet").to_pylist()
    return Catalogue.from_folder(spark, path), Model(rows)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_fetch_reasons(both):
    cat, model = both
    got = {r["fetch_id"]: r["reason"] for r in cat.fetches.select("fetch_id", "reason").collect()}
    assert got == model.reasons


def test_products(both):
    cat, model = both
    assert bag(cat.products) == Counter(model.products)


def test_child_tables(both):
    cat, model = both
    assert bag(cat.product_ingredients) == Counter(model.ingredients)
    assert bag(cat.product_allergens) == Counter(model.allergens)
    assert bag(cat.product_nutrients) == Counter(model.nutrients)
    assert bag(cat.product_brands) == Counter(model.brands)
    assert bag(cat.product_categories) == Counter(model.categories)


def test_audit_log_laws(both):
    cat, model = both
    assert bag(cat.load_counts) == Counter(model.log)
    totals = cat.load_counts.groupBy().sum("products", "allergens", "ingredients", "nutrients")
    p, a, i, n = totals.first()
    assert (p or 0) == len(model.products)
    assert (a or 0) == len(model.allergens)
    assert (i or 0) == len(model.ingredients)
    assert (n or 0) == len(model.nutrients)
