"""Incremental and streaming jobs over a landing folder of feed-page files.

Landed files hold rows of the raw feed table (fetch_id, page_no, fetched_at,
landed_at, body) and arrive in ``landed_at`` order. A fetch delivered twice
repeats its row; each ``fetch_id`` is taken once across micro-batches, in
whatever order files land.

Exactly-once stored output: every micro-batch writes its rows to a folder
named after its batch id, overwriting it, so a replayed batch (after a
crash anywhere inside it) rewrites the same files instead of adding
duplicates. The audit log is written last and marks the batch complete.
The checkpoint holds source progress and the de-duplication state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import crawl, fetches as fetch_ops, normalize
from larder.plans.jobs import LOG_COLUMNS, conform
from larder.plans.store import Store

DEDUP_DELAY = None
DATA_AND_LOG = (*schemas.DATA_TABLES, "logging")


def landing_stream(spark: SparkSession, landing_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of landed feed files with the declared feed schema."""
    reader = spark.readStream.schema(schemas.FEED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def distinct_fetches(stream: DataFrame, delay: str | None = DEDUP_DELAY) -> DataFrame:
    """Each fetch_id once across micro-batches.

    By default every id is remembered, so no fetch is lost however late its
    file lands. A ``delay`` bounds the state for feeds that are known to land
    in order; fetches later than that are then dropped.
    """
    if delay is None:
        return stream.dropDuplicates(["fetch_id"])
    return stream.withWatermark("landed_at", delay).dropDuplicatesWithinWatermark(["fetch_id"])


def _batch_folder(name: str, batch_id: int) -> str:
    return f"{name}/batch={batch_id:012d}"


def _run(query_df: DataFrame, checkpoint: str, handler, output_mode: str = "append",
         available_now: bool = True, processing_time: str | None = None):
    writer = (query_df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_incremental(spark: SparkSession, landing_path: str, store: Store, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       delay: str | None = DEDUP_DELAY) -> DataFrame:
    """Ingest newly landed fetches into the six data tables and the log; safe to restart.

    Runs until the landing folder is drained, then returns table_name,
    rows_total for the seven stored tables.
    """
    fetches = distinct_fetches(landing_stream(spark, landing_path, max_files_per_trigger), delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = fetch_ops.decode_fetches(batch).persist()
        try:
            admitted = normalize.admitted_products(parsed)
            tables = {
                "products": normalize.products(admitted),
                "product_ingredients": normalize.product_ingredients(admitted),
                "product_allergens": normalize.product_allergens(admitted),
                "product_nutrients": normalize.product_nutrients(admitted),
                "product_brands": normalize.product_brands(admitted),
                "product_categories": normalize.product_categories(admitted),
            }
            for name, df in tables.items():
                conform(df, name).write.mode("overwrite").parquet(
                    store.path(_batch_folder(name, batch_id)))
            log = fetch_ops.fetch_load_counts(parsed).select(*LOG_COLUMNS)
            conform(log, "logging").write.mode("overwrite").parquet(
                store.path(_batch_folder("logging", batch_id)))
        finally:
            parsed.unpersist()

    _run(fetches, checkpoint, handle)
    return store.row_counts(DATA_AND_LOG).withColumnRenamed("rows", "rows_total")


def stream_page_audit(spark: SparkSession, landing_path: str, store: Store, checkpoint: str,
                      max_files_per_trigger: int | None = None, delay: str | None = DEDUP_DELAY,
                      table: str = "page_audit_log") -> DataFrame:
    """Append each landed fetch's load counts and error flag to a stored audit log."""
    fetches = distinct_fetches(landing_stream(spark, landing_path, max_files_per_trigger), delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fetch_ops.fetch_load_counts(fetch_ops.decode_fetches(batch)).write.mode("overwrite").parquet(
            store.path(_batch_folder(table, batch_id)))

    _run(fetches, checkpoint, handle)
    return store.read(table)


def stream_allergen_prevalence(spark: SparkSession, landing_path: str, store: Store,
                               checkpoint: str, max_files_per_trigger: int | None = None,
                               delay: str | None = DEDUP_DELAY,
                               table: str = "allergen_prevalence_live") -> DataFrame:
    """Running distinct-product count per allergen tag, kept in streaming state.

    (allergen_id, product_id) pairs are de-duplicated in keyed state, so a
    product seen again never counts twice; the counts per tag are then a
    streaming aggregation whose full result replaces the stored table after
    every micro-batch.
    """
    fetches = distinct_fetches(landing_stream(spark, landing_path, max_files_per_trigger), delay)
    decoded = fetch_ops.decode_fetches(fetches)
    pairs = normalize.product_allergens(normalize.admitted_products(decoded))
    counts = pairs.dropDuplicates(["allergen_id", "product_id"]).groupBy("allergen_id").agg(
        F.count("product_id").alias("num_products"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.replace(table, batch)

    _run(counts, checkpoint, handle, output_mode="complete")
    return store.read(table)


def stream_fetches_per_hour(spark: SparkSession, landing_path: str, store: Store,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            delay: str | None = DEDUP_DELAY,
                            table: str = "fetches_per_hour") -> DataFrame:
    """Hourly windows of fetched_at: fetches, failed fetches and products offered.

    No watermark is set on fetched_at, so a fetch landing weeks late still
    updates its hour; the state holds one row per hour of the feed's period.
    """
    fetches = distinct_fetches(landing_stream(spark, landing_path, max_files_per_trigger), delay)
    decoded = fetch_ops.decode_fetches(fetches)
    good = F.col("reason").isNull()
    hourly = decoded.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count("*").alias("fetches"),
        F.count(F.when(~good, 1)).alias("failed"),
        F.sum(F.when(good, F.col("n_products")).otherwise(F.lit(0))).cast("bigint")
        .alias("products"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.replace(table, batch.select(F.col("w")["start"].alias("window_start"), "fetches", "failed", "products"))

    _run(hourly, checkpoint, handle, output_mode="complete")
    return store.read(table)


def stream_stale_pages(spark: SparkSession, landing_path: str, store: Store, checkpoint: str, max_age_days: int = 30,
                       max_files_per_trigger: int | None = None, table: str = "stale_page_alerts") -> DataFrame:
    """Append an alert whenever a page has had no good fetch for ``max_age_days``.

    Time goes by the fetches that land, in ``landed_at`` order. Each micro-batch
    stores its fetches without their bodies, then raises what fell due since the
    batch before, for which only fetches of the last ``max_age_days`` matter.
    """
    seen = f"{table}_fetches"
    age = F.make_dt_interval(F.lit(max_age_days))

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = fetch_ops.decode_fetches(batch).select(
            F.lit(batch_id).alias("batch_id"), "page_no", "fetch_id", "fetched_at", "landed_at", F.col("reason").isNull().alias("good"))
        judged.write.mode("overwrite").parquet(store.path(_batch_folder(seen, batch_id)))
        known = store.read(seen).where(F.col("batch_id") <= batch_id)  # a replayed batch sees what it saw before
        since, until = known.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("landed_at"))), F.max("landed_at")).first()
        recent = known.where("good")
        if since is not None:
            recent = recent.where(F.col("fetched_at") > F.lit(since) - age)
        due = crawl.stale_moments(recent, max_age_days).where(F.col("stale_at") <= F.lit(until))
        if since is not None:
            due = due.where(F.col("stale_at") > F.lit(since))
        due.write.mode("overwrite").parquet(store.path(_batch_folder(table, batch_id)))

    _run(distinct_fetches(landing_stream(spark, landing_path, max_files_per_trigger)), checkpoint, handle)
    return store.read(table)
