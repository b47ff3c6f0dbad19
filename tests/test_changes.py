"""Changes over time against plain versions: prevalence by batch, periods, selections, allergens, stale pages.

All feeds are made up for the tests.
"""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import crawl, history, prevalence, reports
from larder.plans import prevalence_updates
from larder.plans.catalogue import Catalogue
from larder.plans.published import PublishedSet
from larder.plans.store import Store
from larder.streaming import feed_stream

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
TAGS = ["en:milk", "en:egg", "en:soy", None]


def random_feed(spark, seed: int, fetches: int = 60):
    """Pages of few products that are fetched again and again, some much later landed than fetched."""
    draw = random.Random(seed)
    rows = []
    for i in range(fetches):
        products = []
        for _ in range(draw.randint(0, 4)):
            code = str(draw.randint(1, 9))
            p = {"id": code, "_id": draw.choice([code, code, None]), "lang": "en", "product_name": "P" + code,
                 "brands_tags": draw.sample(["b1", "b2"], draw.randint(0, 2)), "categories_tags": draw.sample(["c1", "c2"], 1),
                 "ingredients": [{"id": draw.choice(["oat", None]), "text": draw.choice(["Oat", "oat"])}]}
            if draw.random() < 0.85:
                p["allergens_tags"] = draw.choices(TAGS, k=draw.randint(0, 4))
            products.append(p)
        at = START + timedelta(hours=draw.randint(0, 24 * 80))
        landed = at + timedelta(hours=draw.choice([0, 1, 1, 24 * 33]))
        body = draw.choice([json.dumps({"page": 1, "products": products})] * 6 + ["broken"])
        rows.append((i, draw.randint(1, 3), at, landed, body))
    return spark.createDataFrame(rows, schemas.FEED_PAGES), rows


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [("en:milk", "Milk"), ("en:milk", "Dairy"), ("en:egg", "Egg")]
    return spark.createDataFrame(rows, "allergen_id STRING, allergen_name STRING")


def test_prevalence_stays_equal_to_a_full_refresh(spark, tmp_path, lookup):
    feed, _ = random_feed(spark, 1)
    admitted = Catalogue(feed).admitted.cache()
    store, total = Store(spark, str(tmp_path)), Counter()

    def landed(df, first: int, last: int):
        return df.where(F.col("landed_at").between(F.lit(START + timedelta(days=first)), F.lit(START + timedelta(days=last))))

    for first, last in ((0, 20), (20, 50), (50, 200)):
        for replay in (False, True):
            changes = prevalence_updates.update_prevalence(landed(admitted, first, last), lookup, store).collect()
            assert not (replay and changes)
            for r in changes:
                total[r["table_name"], r["tag_id"], r["tag_name"]] += r["added"]
        seen = Catalogue(landed(feed, 0, last))
        full = {"allergens_agg": prevalence.allergens_agg(seen.product_allergens, lookup, seen.products),
                "ingredients_agg": prevalence.ingredients_agg(seen.product_ingredients, seen.products)}
        for table, want in full.items():
            assert bag(PublishedSet(store, "prevalence").read(table)) == bag(want)
    assert total == Counter({(t, r[0], r[1]): r[2] for t, df in full.items() for r in df.collect()})


def test_daily_changes_add_up(spark, tmp_path, lookup):
    feed, _ = random_feed(spark, 2)
    changes = prevalence_updates.catch_up(Catalogue(feed).admitted, lookup, Store(spark, str(tmp_path))).collect()
    running = Counter()
    for r in sorted(changes, key=lambda r: r["batch_date"]):
        key = (r["table_name"], r["tag_id"], r["tag_name"])
        assert r["added"] > 0 or key not in running
        running[key] += r["added"]
        assert running[key] == r["num_products"]


def test_selection_counts_equal_the_answers_to_requests(spark, lookup):
    feed, _ = random_feed(spark, 4)
    cat = Catalogue(feed)
    names = {"brands_reference": ("brand", [("b1", "One"), ("b2", "Two")]), "categories_reference": ("category", [("c1", "Cat"), ("c2", None)])}
    tables = {"products": cat.products, "product_allergens": cat.product_allergens, "allergens_reference": lookup,
              "product_categories": cat.product_categories, "product_brands": cat.product_brands}
    tables |= {t: spark.createDataFrame(rows, f"{k}_id STRING, {k}_name STRING") for t, (k, rows) in names.items()}
    asked = [(i, a, b, c) for i, (a, b, c) in enumerate(
        (a, b, c) for a in ("Milk", "Dairy", "Egg", "Soy") for b in ("One", "Two", "All", "x") for c in ("Cat", "All"))]
    requests = spark.createDataFrame(asked, "request_id LONG, allergen_name STRING, brand_name STRING, category_name STRING")
    answers = {r["request_id"]: r["products"] for r in reports.request_match_counts(requests, tables).collect()}
    got = {(r["allergen_name"], r["brand_name"], r["category_name"]): r["products"]
           for r in reports.drilldown_selection_counts(tables).collect()}
    assert got == {tuple(a): answers[i] for i, *a in asked if answers[i]}


def test_allergen_changes_match_a_walk_through_time(spark):
    feed, _ = random_feed(spark, 5, 150)
    admitted = Catalogue(feed).admitted
    seen = defaultdict(dict)
    for r in sorted(admitted.collect(), key=lambda r: (r["fetched_at"], r["fetch_id"], r["position"])):
        if r["v"]["allergens_tags"] is not None:
            seen[r["product_id"]][r["fetched_at"]] = set(r["v"]["allergens_tags"]) - {None}
    want = Counter()
    for product, times in seen.items():
        for (before, old), (now, new) in zip(times.items(), list(times.items())[1:]):
            want.update([(product, now, t, "added", before) for t in new - old] + [(product, now, t, "removed", before) for t in old - new])
    assert want and bag(history.allergen_changes(admitted)) == want


def plain_alerts(fetches, days: int) -> set[tuple]:
    """Tries every moment at which some fetch gets too old."""
    age, end, out = timedelta(days=days), max(f[3] for f in fetches), set()
    for page, _, fetched, _, _ in fetches:
        at = fetched + age
        landed = [f for f in fetches if f[0] == page and f[4] and f[3] <= at]
        fresh = any(f[2] > at - age for f in landed)
        fresh_before = any(f[2] > at - timedelta(microseconds=1) - age and f[3] < at for f in landed)
        if at <= end and not fresh and fresh_before:
            out.add((page, at, max(landed, key=lambda f: (f[2], f[1]))[1]))
    return out


@pytest.mark.parametrize("seed", [6, 7])
def test_stale_pages_across_restarts(spark, tmp_path, seed):
    feed, rows = random_feed(spark, seed, 50)
    good = {r["fetch_id"] for r in Catalogue(feed).good_fetches.select("fetch_id").collect()}
    want = plain_alerts([(page, i, at, landed, i in good) for i, page, at, landed, _ in rows], 12)
    narrow = Catalogue(feed).good_fetches.select("page_no", "fetch_id", "fetched_at", "landed_at")
    last = max(r[3] for r in rows)

    def found(df):
        return Counter((r["page_no"], r["stale_at"].astimezone(timezone.utc), r["last_fetch_id"]) for r in df.collect())

    assert want and found(crawl.stale_moments(narrow, 12).where(F.col("stale_at") <= F.lit(last))) == Counter(want)
    rows.sort(key=lambda r: r[3])
    landing, store = f"{tmp_path}/landing", Store(spark, f"{tmp_path}/store")
    for part in (rows[:20], rows[20:21], rows[21:]):  # each run goes on from the checkpoint
        spark.createDataFrame(part, schemas.FEED_PAGES).coalesce(1).write.mode("append").parquet(landing)
        alerts = feed_stream.stream_stale_pages(spark, landing, store, f"{tmp_path}/checkpoint", max_age_days=12)
    assert found(alerts) == Counter(want)
