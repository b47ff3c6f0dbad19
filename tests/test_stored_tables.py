"""Stored tables survive failed replaces, and jobs and reports see files that land later."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import fetches as fetch_ops, normalize, ranking
from larder.plans import jobs, queries
from larder.plans.store import Store
from larder.sources import tables

AT = datetime(2026, 2, 1, tzinfo=timezone.utc)


def page(*products, **extra) -> str:
    return json.dumps({"count": len(products), "page": 1, "products": list(products), **extra})


def product(code: str, **extra) -> dict:
    return {"id": code, "_id": code, "lang": "en", "product_name": "Bar " + code, **extra}


def feed(spark, bodies: list[str], first: int = 1):
    rows = [(first + i, 1, AT, AT, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def test_failed_replace_keeps_the_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("things", spark.range(5))
    with pytest.raises(Exception):
        store.replace("things", spark.range(9).select(F.raise_error(F.lit("broken")).alias("id")))
    assert store.read("things").count() == 5
    store.append("things", spark.range(2))
    assert store.read("things").count() == 7
    store.replace("things", store.read("things").limit(3))
    assert store.read("things").count() == 3


def test_later_files_are_seen_in_the_same_session(spark, tmp_path):
    folder = str(tmp_path)
    for name in ("taxonomy_docs", "report_requests"):
        spark.createDataFrame([], getattr(schemas, name.upper())).write.parquet(f"{folder}/{name}.parquet")
    feed(spark, [page(product("1"))]).write.parquet(f"{folder}/feed_pages.parquet")

    def loaded() -> tuple[int, int]:
        store = Store(spark, f"{folder}/store-{uuid.uuid4().hex}")
        jobs.ingest_product_pages(tables.read_feed_pages(spark, folder), store)
        return store.read("products").count(), queries.catalogue_product_total(spark, folder).first()["products"]

    assert loaded() == (1, 1)
    feed(spark, [page(product("2"))], first=2).write.mode("append").parquet(f"{folder}/feed_pages.parquet")
    assert loaded() == (2, 2)


def test_bodies_that_are_one_object(spark):
    good = page(product("1"))
    bodies = [good, good + " " * 60, good + "\n", good + good, good + " tail", good + "," + good,
              good + "],[" + good, good + "}", "[" + good + "]", "{}"]
    got = {r["fetch_id"]: r["parse_ok"] for r in fetch_ops.parse_fetches(feed(spark, bodies)).collect()}
    assert [got[i] for i in range(1, 11)] == [True] * 3 + [False] * 6 + [True]


def test_every_ingredient_element_is_a_row(spark):
    deep = {"id": "en:a", "text": "a"}
    for level in range(120):
        deep = {"id": f"en:{level}", "text": "x", "ingredients": [deep]}
    body = page(product("7", ingredients=[{"id": "en:salt", "text": "Salt"}, "plain text", deep]))
    fetches = fetch_ops.parse_fetches(feed(spark, [body]), keep_ingredient_json=True)
    admitted = normalize.admitted_products(fetches)
    top = normalize.product_ingredients(admitted).collect()
    nested = normalize.nested_ingredients(admitted).collect()
    assert len(top) == 3 and sorted(map(str, (r["ingredient_name"] for r in top))) == ["None", "Salt", "x"]
    assert sum(r["depth"] == 1 for r in nested) == 3 and max(r["depth"] for r in nested) == 121


def test_dashboard_ranks_nutrients_once(spark, tmp_path, monkeypatch):
    folder, ranked, rank = str(tmp_path), [], ranking.nutrients_agg
    for name in ("taxonomy_docs", "report_requests"):
        spark.createDataFrame([], getattr(schemas, name.upper())).write.parquet(f"{folder}/{name}.parquet")
    feed(spark, [page(product("1", nutriments={"proteins_serving": 2}))]).write.parquet(f"{folder}/feed_pages.parquet")
    monkeypatch.setattr(ranking, "nutrients_agg", lambda *given: ranked.append(rank(*given)) or ranked[-1])
    assert queries.publish_dashboard(spark, folder).select("report").distinct().count() == 6
    assert len(ranked) == 1 and not ranked[0].storageLevel.useDisk  # kept for both reports, released after
