"""Published sets, page documents, load files, containment and duplicates on small made-up feeds."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import containment, duplicates, history
from larder.plans import jobs, load_files
from larder.plans.catalogue import Catalogue
from larder.plans.published import PublishedSet
from larder.plans.store import Store

AT = datetime(2026, 2, 1, tzinfo=timezone.utc)


def product(code: str, name: str | None = "Bar", **extra) -> dict:
    return {"id": code, "_id": code, "lang": "en", "product_name": name, **extra}


def page(*products, number: int = 1, count: int | None = None) -> str:
    return json.dumps({"count": count or len(products), "page": number, "products": list(products)}, indent=1)


def feed(spark, fetches):
    """Rows of (fetch_id, hour, body); all of page 1."""
    return spark.createDataFrame([(i, 1, AT + timedelta(hours=h), AT, body) for i, h, body in fetches], schemas.FEED_PAGES)


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


# Published sets ------------------------------------------------------------------------
def test_current_catalogue_holds_latest_versions_only(spark, tmp_path):
    old = product("007", "Old", allergens_tags=["en:milk", "en:egg"], nutriments={"a": 1}, brands_tags=["x"])
    new = product("7", "New", allergens_tags=["en:milk"], ingredients=[{"id": "en:oat", "text": "Oat"}])
    rows = [(1, 5, page(new)), (2, 1, page(old)), (3, 2, page(product("8", None))), (4, 9, "broken"), (1, 5, page(new))]
    store = Store(spark, str(tmp_path))
    for order in (rows, rows[::-1]):
        got = {r["table_name"]: (r["rows"], r["products"]) for r in
               jobs.publish_current_catalogue(feed(spark, order), store).collect()}
        assert got == {"products": (2, 2), "product_ingredients": (1, 1), "product_allergens": (1, 1),
                       "product_nutrients": (0, 0), "product_brands": (0, 0), "product_categories": (0, 0)}
    assert bag(PublishedSet(store, "current_catalogue").read("products")) == Counter([(7, "New"), (8, None)])


def test_broken_off_publication_leaves_the_set_before(spark, tmp_path):
    published = PublishedSet(Store(spark, str(tmp_path)), "set")
    assert published.read_all() == {}
    published.publish({"a": spark.range(3), "b": spark.range(4)})
    with pytest.raises(Exception):
        published.publish({"a": spark.range(9), "b": spark.range(9).select(F.raise_error(F.lit("broken")).alias("id"))})
    assert {name: df.count() for name, df in published.read_all().items()} == {"a": 3, "b": 4}
    assert published.publish({"a": spark.range(5)}, keep=True) == 2
    assert {name: df.count() for name, df in published.read_all().items()} == {"a": 5, "b": 4}
    assert published.read("a", version=1).count() == 3


# Load files ----------------------------------------------------------------------------
def test_files_keep_every_value(spark, tmp_path):
    odd = [None, "", " ", " a ", '"', '""', 'a"b', "\\", '\\"', "a\\nb", "a\nb", "a\r\nb", "\r", ",", "null", "\\N",
           "é 日本  ", "\t", "#", "﻿x"]
    store = Store(spark, f"{tmp_path}/store")
    for table, ddl in schemas.STORED.items():
        columns = [F.lit(None).cast(f.split()[1]).alias(f.split()[0]) for f in ddl.split(",")]
        store.append(table, spark.range(2).select(*columns))
    store.append("products", spark.createDataFrame([(i, v) for i, v in enumerate(odd * 2)], schemas.STORED["products"]))
    share = spark.createDataFrame([("en:milk", "Milk", 3, 1 / 3)], schemas.STORED["allergens_agg"])
    store.append("allergens_agg", share)
    got = load_files.export_load_files(store, f"{tmp_path}/files").collect()
    assert len(got) == sum(len(ddl.split(",")) for ddl in schemas.STORED.values())
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in got}
    assert found["products", "product_name"] == (2, "VARCHAR(255)", 42, 4)
    assert found["nutrients_agg", "carbs_per_serving_indicator"] == (5, "CHAR(4)", 2, 2)
    assert found["brands_reference", "url"][1] == "VARCHAR" and found["logging", "page"][1] == "INTEGER"
    assert bag(load_files.read_load_files(store, f"{tmp_path}/files", "products")) == bag(store.read("products"))
    definition = spark.read.text(f"{tmp_path}/files/products/definition", wholetext=True).first()[0]
    assert definition.strip() == "CREATE TABLE products (\n  product_id BIGINT,\n  product_name VARCHAR(255)\n);"


# Containment ---------------------------------------------------------------------------
def plain_containment(links: set[tuple[str, str]]) -> set[tuple[str, str, int]]:
    below, out = defaultdict(set), set()
    for a, b in links:
        below[a].add(b)
    for a in list(below):
        steps, todo = {}, deque([(a, 0)])
        while todo:
            at, n = todo.popleft()
            for b in below.get(at, ()):
                if b not in steps:
                    steps[b] = n + 1
                    todo.append((b, n + 1))
        out |= {(a, b, n) for b, n in steps.items()}
    return out


@pytest.mark.parametrize("seed, nodes, links", [(1, 12, 14), (2, 20, 24), (3, 6, 20)])
def test_containment_matches_a_plain_search(spark, seed, nodes, links):
    draw = random.Random(seed)
    edges = {(f"i{draw.randrange(nodes)}", f"i{draw.randrange(nodes)}") for _ in range(links)}
    rows = [*edges, *edges, (None, "i1"), ("i1", None)]
    got = containment.ingredient_containment(spark.createDataFrame(rows, "parent_id STRING, ingredient_id STRING"))
    assert bag(got) == Counter(plain_containment(edges))


def test_nothing_contained(spark):
    assert containment.ingredient_containment(spark.createDataFrame([], "parent_id STRING, ingredient_id STRING")).count() == 0


# Duplicates ----------------------------------------------------------------------------
def plain_clusters(products: list[tuple[int, str | None, list[str]]]) -> set[tuple]:
    top = {p: p for p, _, _ in products}

    def root(p):
        while top[p] != p:
            p = top[p]
        return p

    for a, one, first in products:
        for b, two, second in products:
            x, y = set(first) - {None}, set(second) - {None}
            if a < b and one and two and x and y and one.strip(" ").lower() == two.strip(" ").lower() != "" \
                    and 5 * len(x & y) >= 4 * len(x | y):
                low, high = sorted((root(a), root(b)))
                top[high] = low
    sizes = Counter(root(p) for p in top)
    return {(p, name, root(p), sizes[root(p)]) for p, name, _ in products if sizes[root(p)] > 1}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clusters_match_comparing_all_pairs(spark, seed):
    draw = random.Random(seed)
    common = [f"en:{i}" for i in range(14)]
    products = []
    for code in range(1, 260):
        own = draw.sample(common, draw.choice([0, 1, 4, 5, 9, 10, 12]))
        if products and draw.random() < 0.6:  # a changed copy
            own = [i for i in draw.choice(products)[2] if draw.random() < 0.93] + draw.choice([[], ["en:extra"], [None]])
        draw.shuffle(own)
        products.append((code, draw.choice(["Soup", " soup ", "SOUP", "Tea", "", None, "  "]), own + own[:1]))
    body = page(*[product(str(c), n, ingredients=[{"id": i} if i else {"text": "?"} for i in own]) for c, n, own in products])
    current = history.current_versions(Catalogue(feed(spark, [(1, 1, body)])).admitted)
    assert {tuple(r) for r in duplicates.product_duplicate_clusters(current).collect()} == plain_clusters(products)


# Rules of stored numbers and lookups -----------------------------------------------------
def test_bad_value_fails_the_report_only_if_its_product_is_stored(spark):
    from larder.operators import ranking
    nutrients = [("proteins_serving", "12", 1), ("proteins_serving", "much", 2)]
    table = spark.createDataFrame(nutrients, schemas.STORED["product_nutrients"])
    stored = spark.createDataFrame([(1, "Bar")], schemas.STORED["products"])
    for report in (ranking.nutrient_percentiles, ranking.nutrients_agg):
        assert [r["product_id"] for r in report(table, stored).collect()] == [1]
        with pytest.raises(Exception, match="not a number"):
            report(table, stored.union(spark.createDataFrame([(2, "Bun")], stored.schema))).collect()
    assert ranking.nutrient_deciles(ranking.nutrient_rank_inputs(table, stored)[0]).count() == 9


def test_text_after_a_lookup_document_stops_the_refresh(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    docs = spark.createDataFrame([(1, "brands", AT, '{"tags": []} tail')], schemas.TAXONOMY_DOCS)
    with pytest.raises(ValueError, match="brands doc 1"):
        jobs.refresh_dimensions(docs, store)
    assert not store.exists("brands_reference")


# Histories -----------------------------------------------------------------------------
@pytest.mark.parametrize("name", ["name_history", "nutrient_history"])
def test_histories_decode_pages_once(spark, tmp_path, monkeypatch, name):
    given, build = [], getattr(history, name)
    monkeypatch.setattr(history, name, lambda rows: given.append((rows, rows.storageLevel.useDisk)) or build(rows))
    rows = feed(spark, [(1, 1, page(product("1", "A", nutriments={"proteins_serving": 2, "salt_100g": 1})))])
    stored = getattr(jobs, f"product_{name}")(rows, Store(spark, f"{tmp_path}/store"))
    assert stored.count() >= 1
    (occurrences, kept), = given
    assert kept and not occurrences.storageLevel.useDisk  # kept while the history was built, released after
