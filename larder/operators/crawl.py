"""Health of the crawl: files that wait for ingest, and failures by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import utc_date


def landing_backlog(landing_log: DataFrame, checkpoint_log: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """Landed files that no committed batch covers, with what a catch-up run would read.

    Columns: file_id, fetches, new_fetches (fetches that no covered file holds
    either), first_landed_at, last_landed_at, body_bytes.
    """
    covered = checkpoint_log.where(F.col("committed_at").isNotNull()).select("file_id").distinct()
    held = landing_log.select("file_id", "fetch_id").distinct()
    loaded = held.join(covered, "file_id", "left_semi").select("fetch_id", F.lit(True).alias("loaded")).distinct()
    # A fetch may land twice; its copies share one body.
    landed = feed_pages.groupBy("fetch_id").agg(
        F.min("landed_at").alias("first"), F.max("landed_at").alias("last"),
        F.max(F.octet_length("body")).alias("bytes"))
    waiting = held.join(covered, "file_id", "left_anti").join(loaded, "fetch_id", "left").join(
        landed, "fetch_id", "left")
    return waiting.groupBy("file_id").agg(
        F.count("*").alias("fetches"), F.count(F.when(F.col("loaded").isNull(), 1)).alias("new_fetches"),
        F.min("first").alias("first_landed_at"), F.max("last").alias("last_landed_at"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("body_bytes"))


def crawl_health_daily(crawl_requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Requests, failures, unusable answers, missed pages and answer times per UTC day.

    Columns: crawl_date, requests, unanswered, errors, bad_pages, pages_missed,
    p95_ms. ``fetches`` are the decoded fetches. A page is missed on a day when
    none of the day's requests for it brought a good fetch.
    """
    judged = fetches.select("fetch_id", F.col("reason").isNull().alias("good"))
    requests = crawl_requests.join(judged, "fetch_id", "left").withColumn("crawl_date", utc_date(F.col("sent_at")))
    status, good = F.col("status"), F.col("good")
    # Counted per page first: a day's requests never meet in one task.
    pages = requests.groupBy("crawl_date", "page_no").agg(
        F.count("*").alias("requests"), F.count(F.when(status.isNull(), 1)).alias("unanswered"),
        F.count(F.when(status >= 400, 1)).alias("errors"),
        F.count(F.when((status < 400) & ~good, 1)).alias("bad_pages"),
        F.coalesce(F.bool_or(good), F.lit(False)).alias("found"))
    days = pages.groupBy("crawl_date").agg(
        *[F.sum(c).alias(c) for c in ("requests", "unanswered", "errors", "bad_pages")],
        F.count(F.when(~F.col("found") & F.col("page_no").isNotNull(), 1)).alias("pages_missed"))
    # One row per day and distinct duration, so the running sums stay short.
    times = requests.where(F.col("duration_ms").isNotNull()).groupBy("crawl_date", "duration_ms").agg(
        F.count("*").alias("n"))
    day = Window.partitionBy("crawl_date")
    reached = 100 * F.sum("n").over(day.orderBy("duration_ms")) >= 95 * F.sum("n").over(day)
    p95 = times.withColumn("reached", reached).where("reached").groupBy("crawl_date").agg(
        F.min("duration_ms").alias("p95_ms"))
    return days.join(p95, "crawl_date", "left")


def stale_moments(fetches: DataFrame, max_age_days: int = 30) -> DataFrame:
    """When a page stopped being fresh: page_no, stale_at and last_fetch_id.

    ``fetches`` holds the good ones as (page_no, fetch_id, fetched_at,
    landed_at). A page is fresh while it has a landed fetch that is younger than
    the given age. So it turns stale at that age of a fetch that landed before,
    unless a later one has landed by then. Later ones are looked for within the
    UTC day and then in one row per page and day, as one page may be polled all
    the time.
    """
    stale_at = F.col("fetched_at") + F.make_dt_interval(F.lit(max_age_days))
    moments = fetches.groupBy("page_no", "fetched_at").agg(
        F.min("landed_at").alias("landed"), F.max(F.when(F.col("landed_at") <= stale_at, F.col("fetch_id"))).alias("last_fetch_id"))
    moments = moments.withColumns({"stale_at": stale_at, "day": utc_date(F.col("fetched_at"))})

    def next_landed(column: str, group: list[str], order: str):
        after = Window.partitionBy(*group).orderBy(order).rowsBetween(1, Window.unboundedFollowing)
        return F.min(column).over(after)

    days = moments.groupBy("page_no", "day").agg(F.min("landed").alias("first"))
    days = days.select("page_no", "day", next_landed("first", ["page_no"], "day").alias("later_day"))
    moments = moments.withColumn("later", next_landed("landed", ["page_no", "day"], "fetched_at")).join(days, ["page_no", "day"])
    later = F.least("later", "later_day")
    return moments.where((F.col("landed") < F.col("stale_at")) & (later.isNull() | (later > F.col("stale_at")))).select(
        "page_no", "stale_at", "last_fetch_id")
