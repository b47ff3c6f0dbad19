"""Readers of the landed raw tables, with declared schemas.

Each reader takes the folder holding the table files. Only the columns a
job uses are read: the Parquet scan prunes the rest, and filters on plain
columns are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder import schemas


def _read(spark: SparkSession, folder: str, name: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered fetch of a feed page: fetch_id, page_no, fetched_at, landed_at, body."""
    return _read(spark, folder, "feed_pages", schemas.FEED_PAGES)


def read_taxonomy_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetched taxonomy document."""
    return _read(spark, folder, "taxonomy_docs", schemas.TAXONOMY_DOCS)


def read_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per drill-down selection made in the report."""
    return _read(spark, folder, "report_requests", schemas.REPORT_REQUESTS)


def read_crawl_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page request of the crawler, answered or not."""
    return _read(spark, folder, "crawl_requests", schemas.CRAWL_REQUESTS)


def read_landing_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetch delivered in a landed file."""
    return _read(spark, folder, "landing_log", schemas.LANDING_LOG)


def read_checkpoint_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file taken into an ingest batch; committed_at is null if the batch broke off."""
    return _read(spark, folder, "checkpoint_log", schemas.CHECKPOINT_LOG)
