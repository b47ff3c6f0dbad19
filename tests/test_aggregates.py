"""Prevalence, percentile ranks and the wide nutrient table against the row-by-row model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from larder.operators import prevalence, quality, ranking
from larder.plans.catalogue import Catalogue
from model import Model, close
from table_folders import folder


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def both(request, spark, data_dir):
    path = folder(data_dir, request.param)
    rows = pq.read_table(f"{path}/feed_pages.parquet").to_pylist()
    return Catalogue.from_folder(spark, path), Model(rows)


def test_allergens_agg(both):
    cat, model = both
    lookup = [(r[0], r[1]) for r in cat.allergens_reference.select(
        "allergen_id", "allergen_name").collect()]
    want = model.prevalence(model.allergens, lookup)
    total = model.distinct_products()
    got = prevalence.allergens_agg(cat.product_allergens, cat.allergens_reference,
                                   cat.products).collect()
    assert {(r[0], r[1]): r[2] for r in got} == want
    for r in got:
        assert close(r[3], r[2] / total if total else None)


def test_ingredients_agg(both):
    cat, model = both
    per = defaultdict(set)
    for pid, iid, name in model.ingredients:
        per[(iid, name)]
        if pid is not None:
            per[(iid, name)].add(pid)
    got = prevalence.ingredients_agg(cat.product_ingredients, cat.products).collect()
    assert {(r[0], r[1]): r[2] for r in got} == {k: len(v) for k, v in per.items()}


def test_nutrient_percentiles(both):
    cat, model = both
    got = ranking.nutrient_percentiles(cat.product_nutrients, cat.products).collect()
    bag = Counter((r[0], r[1], r[2], r[3], round(r[5], 12)) for r in got)
    assert bag == model.percent_ranks()
    for r in got:
        expect = "high" if r[5] >= 0.9 else "low" if r[5] <= 0.1 else None
        assert r[6] == expect


def test_nutrients_agg_matches_long_form(both):
    cat, _ = both
    long_rows = ranking.nutrient_percentiles(cat.product_nutrients, cat.products).collect()
    groups = defaultdict(list)
    for r in long_rows:
        groups[(r[0], r[1])].append(r)
    wide = {(r[0], r[1]): r for r in ranking.nutrients_agg(
        cat.product_nutrients, cat.products).collect()}
    assert set(wide) == set(groups)
    names = list(ranking.RANKED_NUTRIENTS)
    for key, rows in groups.items():
        w = wide[key]
        for i, name in enumerate(names):
            mine = [x for x in rows if x[2] == name]
            texts = [x[3] for x in mine if x[3] is not None]
            value = float(max(texts)) if texts else None
            pcts = [x[5] for x in mine]
            bands = [x[6] for x in mine if x[6] is not None]
            assert close(w[2 + 3 * i], value)
            assert close(w[3 + 3 * i], max(pcts) if pcts else None)
            assert w[4 + 3 * i] == (max(bands) if bands else None)


@pytest.mark.parametrize("kind,table", [("brand", "brands"), ("category", "categories")])
def test_named_tag_prevalence(both, kind, table):
    cat, model = both
    reference, bridge = getattr(cat, f"{table}_reference"), getattr(cat, f"product_{table}")
    lookup = [(r[0], r[1]) for r in reference.select(f"{kind}_id", f"{kind}_name").collect()]
    total = model.distinct_products()
    got = getattr(prevalence, f"{kind}_prevalence")(bridge, reference, cat.products).collect()
    assert {(r[0], r[1]): r[2] for r in got} == model.prevalence(getattr(model, table), lookup)
    assert all(close(r[3], r[2] / total if total else None) for r in got)


def test_products_missing_nutrients(both):
    cat, model = both
    ranked = {pid for name, _, pid in model.nutrients if name in ranking.RANKED_NUTRIENTS}
    want = Counter(pid for pid, _ in model.products if pid is not None and pid not in ranked)
    wide = ranking.nutrients_agg(cat.product_nutrients, cat.products)
    got = quality.products_missing_nutrients(cat.products, wide).collect()
    assert len(got) == len(want) and {r["product_id"]: r["loads"] for r in got} == want
