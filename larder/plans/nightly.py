"""The nightly chain: incremental ingest, then lookup refresh, then aggregate refresh.

Each step runs only after the previous one succeeded; an exception stops
the chain and leaves the later tables as they were. On unchanged input a
second run adds no rows (the ingest checkpoint has nothing new) and rebuilds
the lookups and aggregates to the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder import schemas
from larder.plans import jobs
from larder.plans.store import Store
from larder.streaming import feed_stream

ALL_TABLES = (*schemas.DATA_TABLES, "logging", *schemas.REFERENCE_TABLES,
              *schemas.AGGREGATE_TABLES)


def nightly_refresh(spark: SparkSession, landing_path: str, taxonomy_docs: DataFrame,
                    store: Store, checkpoint: str) -> DataFrame:
    """Run the chain and return table_name, rows for the fifteen stored tables."""
    feed_stream.ingest_incremental(spark, landing_path, store, checkpoint)
    jobs.refresh_dimensions(taxonomy_docs, store)
    jobs.refresh_aggregates(store)
    return store.row_counts(ALL_TABLES)
