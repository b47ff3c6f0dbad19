"""Physical plans: no Cartesian products, nested-loop joins or Python evaluation; top-k is bounded."""

from __future__ import annotations

import inspect
import re

import pytest

from larder import schemas
from larder.operators import fetches, normalize
from larder.plans import jobs, queries
from larder.plans.store import Store
from table_folders import folder

# Queries that write stored tables run jobs when called; their plans are covered
# by the operators they share with the lazy queries.
WRITERS = {"ingest_product_pages", "refresh_dimensions", "refresh_aggregates",
           "merge_products_latest", "product_name_history"}
LAZY = sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
              if fn.__module__ == queries.__name__ and not name.startswith("_")
              and name not in WRITERS)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_cartesian_or_python(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, folder(data_dir, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, node


@pytest.mark.parametrize("name", ["top_allergens", "top_ingredients"])
def test_top_k_keeps_k_rows_per_task(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, folder(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_decode_prunes_scan_columns(spark, data_dir):
    plan = _plan(queries.read_feed_pages(spark, folder(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("taxonomy" not in line for line in scan)


def test_per_request_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(queries.drilldown_requests_batch(spark, folder(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def _empty_feed(spark):
    return spark.range(1).selectExpr("id AS fetch_id", "1 AS page_no", "current_timestamp() AS fetched_at",
                                     "current_timestamp() AS landed_at", "CAST(id AS STRING) AS body")


def _analyzed(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_decode_reads_each_product_text_once(spark):
    plan = _analyzed(fetches.decode_fetches(_empty_feed(spark)))
    assert plan.count("from_json(StructField(id,StringType,true), StructField(_id,StringType,true)") == 1


def test_decode_reads_each_body_once(spark):
    plan = _analyzed(fetches.decode_fetches(_empty_feed(spark)))
    assert plan.count("from_json(ArrayType(") == 1


def test_unfolding_reads_each_ingredient_once(spark):
    plain, kept = [_analyzed(fetches.decode_fetches(_empty_feed(spark), keep)) for keep in (False, True)]
    assert plain.count("from_json(StructField(") == kept.count("from_json(StructField(")
    rows = spark.range(1).selectExpr("id AS child_id", "array(CAST(id AS STRING)) AS ingredients_json")
    plan = _analyzed(normalize.nested_ingredients(rows))
    assert plan.count("from_json(") - plan.count("from_json(element)") - plan.count("from_json(child)") == 2  # top level, others


@pytest.mark.parametrize("name", ["nutrient_band_counts", "allergen_tag_prediction"])
def test_repeated_passes_read_only_the_needed_fields(spark, tmp_path, name):
    for table, ddl in (("feed_pages", schemas.FEED_PAGES), ("taxonomy_docs", schemas.TAXONOMY_DOCS),
                       ("report_requests", schemas.REPORT_REQUESTS)):
        spark.createDataFrame([], ddl).write.parquet(f"{tmp_path}/{table}.parquet")
    kept = re.findall(r"InMemoryRelation \[([^\]]*)\]", _plan(getattr(queries, name)(spark, str(tmp_path))))
    assert {re.sub(r"#\d+L?", "", columns) for columns in kept} == {"product_id, child_id, v"}


def test_ranking_reads_the_stored_nutrients_once(spark, tmp_path):
    plans = {}

    class Watched(Store):
        def replace(self, name, df):
            leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
            plans[name] = [leaves.apply(i).toString() for i in range(leaves.size())]
            return super().replace(name, df)

    store = Watched(spark, f"{tmp_path}/store")
    for table in (*schemas.DATA_TABLES, *schemas.REFERENCE_TABLES):
        store.append(table, spark.createDataFrame([], schemas.STORED[table]))
    jobs.refresh_aggregates(store)
    assert any(leaf.startswith("InMemoryRelation") for leaf in plans["nutrients_agg"])
    assert not any(leaf.startswith("Relation") and "nutrient_value" in leaf for leaf in plans["nutrients_agg"])
