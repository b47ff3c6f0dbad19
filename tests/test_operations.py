"""Crawl health, snapshot changes, nutrient history, saved queries and published reports."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from larder import schemas
from larder.operators import crawl, dimensions, fetches as fetch_ops, history, normalize, reports
from larder.operators.repeat import repeated
from larder.plans import jobs, queries
from larder.plans.catalogue import Catalogue
from larder.plans.store import Store
from table_folders import folder

START = datetime(2026, 3, 1, 9)


def hour(n: int) -> datetime:
    return START + timedelta(hours=n)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_rows_keep_their_number(spark):
    df = spark.createDataFrame([("a", 1), ("b", 25_001), ("c", 10_000)], "name STRING, n BIGINT")
    assert rows(repeated(df, "n").groupBy("name").count()) == [("a", 1), ("b", 25_001), ("c", 10_000)]


def test_landing_backlog(spark):
    landing = spark.createDataFrame(
        [(1, 10, 1), (2, 11, 1), (3, 11, 2), (4, 12, 2), (5, 12, 2), (6, 13, 3), (7, 99, 4)], schemas.LANDING_LOG)
    commits = spark.createDataFrame([(1, 1, 1, hour(5)), (2, 2, 2, None), (3, 3, 77, hour(6))], schemas.CHECKPOINT_LOG)
    feed = spark.createDataFrame([(10, 1, hour(0), hour(1), "x"), (11, 1, hour(0), hour(2), "é"),
                                  (11, 1, hour(0), hour(4), "é"), (12, 1, hour(0), hour(3), "abc"),
                                  (13, 1, hour(0), hour(3), None)], schemas.FEED_PAGES)
    assert rows(crawl.landing_backlog(landing, commits, feed)) == [
        (2, 2, 1, hour(2), hour(4), 5), (3, 1, 1, hour(3), hour(3), 0), (4, 1, 1, None, None, 0)]


def test_crawl_health_daily(spark):
    asked = [(1, 1, 200, 10), (2, 1, 500, None), (3, 2, None, None), (4, 3, 200, 11), (5, 4, 404, None)]
    requests = [(i, page, hour(0), i * 100, status, fetch) for i, page, status, fetch in asked]
    requests += [(100 + i, 9, hour(24), i, 200, 10) for i in range(1, 21)] + [(200, 9, hour(48), None, 200, None)]
    fetches = spark.createDataFrame([(10, None), (11, "no_page")], "fetch_id BIGINT, reason STRING")
    got = crawl.crawl_health_daily(spark.createDataFrame(requests, schemas.CRAWL_REQUESTS), fetches)
    day = date(2026, 3, 1)
    assert rows(got) == [(day, 5, 1, 2, 1, 3, 500), (day + timedelta(1), 20, 0, 0, 0, 0, 19),
                         (day + timedelta(2), 1, 0, 0, 0, 1, None)]


def test_taxonomy_snapshot_changes(spark):
    def doc(number, taxonomy, at, *tags, field="tags"):
        records = [{"id": i, "name": n, "products": p} for i, n, p in tags]
        return number, taxonomy, hour(at), json.dumps({field: records})

    docs = spark.createDataFrame([
        doc(1, "brands", 0, ("ancient", "A", 1)),
        doc(2, "brands", 1, ("same", "S", 1), ("gone", "G", 2), ("more", "M", 3), (None, "N", 1)),
        doc(3, "brands", 2, ("same", "T", 0), ("more", "M", 4)),
        doc(4, "brands", 2, ("same", "S", 1), ("new", None, None)),
        doc(5, "allergens", 2, ("only", "O", 1)),
        doc(6, "nutrients", 1, ("fat", "Fat", None), field="nutrients"),
        doc(7, "nutrients", 2, ("fat", "Fats", None), field="nutrients"),
    ], schemas.TAXONOMY_DOCS)
    assert rows(dimensions.taxonomy_snapshot_changes(docs)) == [
        ("brands", "gone", "removed", "G", None, 2, None), ("brands", "more", "changed", "M", "M", 3, 4),
        ("brands", "new", "added", None, None, None, None), ("nutrients", "fat", "changed", "Fat", "Fats", None, None)]


def test_nutrient_history(spark):
    def fetch(number, at, *amounts):
        products = [{"id": "5", "_id": "5", "lang": "en", "product_name": "Oats",
                     "nutriments": {} if a is None else {"proteins_serving": a}} for a in amounts]
        return number, 1, hour(at), hour(100 - at), json.dumps({"count": 1, "page": 1, "products": products})

    feed = spark.createDataFrame([
        fetch(1, 0, 12), fetch(2, 1, "12.0"), fetch(3, 30, 13, 14), fetch(4, 30, 15), fetch(5, 31, "trace"),
        fetch(6, 80, None), fetch(7, 81, 12)], schemas.FEED_PAGES)
    admitted = normalize.admitted_products(fetch_ops.parse_fetches(feed))
    versions = sorted(history.nutrient_history(admitted).collect(), key=lambda r: r["valid_from"])
    assert [tuple(r) for r in versions] == [
        (5, "proteins_serving", value, hour(start), end and hour(end))
        for value, start, end in ((12.0, 0, 30), (15.0, 30, 31), (None, 31, 81), (12.0, 81, None))]


def test_saved_query_replaces_its_table_or_leaves_it(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("products", jobs.conform(spark.range(3).selectExpr("id AS product_id", "'x' AS product_name"), "products"))
    count = "SELECT product_name AS name, count(*) AS n FROM products GROUP BY ALL"
    saved = jobs.save_query_result(store, count, "name_counts", ["string", "int"])
    assert saved.dtypes == [("name", "string"), ("n", "int")] and rows(saved) == [("x", 3)]
    with pytest.raises(Exception):
        jobs.save_query_result(store, "SELECT raise_error('broken'), 1 FROM products", "name_counts", ["string", "int"])
    assert rows(store.read("name_counts")) == [("x", 3)]
    assert not spark.catalog.tableExists("products")


def test_published_reports_keep_headings_and_order(spark, tmp_path):
    top = spark.createDataFrame([(2, "Egg", 5, "5%"), (1, "Milk", 9, "9%"), (3, None, 5, "5%")],
                                "position INT, allergen_name STRING, num_products INT, pct_products STRING")
    none = spark.createDataFrame([], "product_name STRING, a STRING, c STRING, b STRING")
    store = Store(spark, str(tmp_path))
    got = jobs.publish_reports({"top_allergens": top, "products_with_allergen": none}, store)
    assert rows(got)[-3:] == [("top_allergens", 1, "Allergen", 3, 2, 2), ("top_allergens", 2, "# Products", 3, 3, 2),
                              ("top_allergens", 3, "% Products", 3, 3, 2)]
    assert {r["rows"] for r in got.where("report = 'products_with_allergen'").collect()} == {0} and got.count() == 7
    assert [r["Allergen"] for r in store.read("top_allergens").collect()] == ["Milk", "Egg", None]


def test_selections_match_whatever_case_and_spaces(spark, data_dir):
    cat = Catalogue.from_folder(spark, folder(data_dir, "odd"))
    tables = queries._facet_tables(cat)
    found = reports.product_facets(**tables).collect()
    requests = cat.report_requests.collect()
    got = {r["request_id"]: r for r in reports.drilldown_requests_normalized(cat.report_requests, tables).collect()}
    assert set(got) == {r["request_id"] for r in requests}

    def plain(name):
        return None if name is None else name.strip(" ").lower()

    lookups = {"allergen": "allergens_reference", "category": "categories_reference", "brand": "brands_reference"}
    stored = {kind: {r[0] for r in tables[table].select(f"{kind}_name").collect()} - {None}
              for kind, table in lookups.items()}
    for request in requests:
        kept, answer = found, got[request["request_id"]]
        for kind, names in stored.items():
            name = plain(request[f"{kind}_name"])
            if kind != "allergen" and name == "all":
                assert answer[f"{kind}_names"] == ["All"]
                continue
            assert answer[f"{kind}_names"] == sorted(n for n in names if plain(n) == name)
            kept = [f for f in kept if name is not None and plain(f[f"{kind}_name"]) == name]
        assert (answer["rows"], answer["products"]) == (len(kept), len({f["product_id"] for f in kept}))
