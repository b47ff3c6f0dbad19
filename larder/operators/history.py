"""Current-state and history tables of products across fetches.

The latest version of a product is a maximum over (fetched_at, fetch_id,
position): a commutative, associative and idempotent choice, so merging
batches in any order, or replaying one, yields the same table. It is one
grouped ``max`` of a struct, partially aggregated on each partition, so a
product fetched a great many times never gathers its rows in one task.

The histories mark a new version wherever a product's name or nutrient value
differs from its previous occurrence in fetch order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import size_or_zero, utc_date
from larder.operators.ranking import RANKED_NUTRIENTS, numeric_value

CURRENT_STATE = ("product_id BIGINT, product_name STRING, fetch_id BIGINT, "
                 "fetched_at TIMESTAMP, n_allergens INT, last_modified_t BIGINT, "
                 "position INT")


def product_versions(admitted: DataFrame) -> DataFrame:
    """Candidate rows for the current-state table, one per admitted product occurrence."""
    return admitted.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("v")["product_name"].alias("product_name"), "fetch_id", "fetched_at",
        size_or_zero(F.col("v")["allergens_tags"]).cast("int").alias("n_allergens"),
        F.col("v")["last_modified_t"].alias("last_modified_t"),
        F.col("position").cast("int").alias("position"))


def _latest(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("fetched_at", "fetch_id", "position", "product_name", "n_allergens",
                          "last_modified_t"))
    agg = rows.groupBy("product_id").agg(best.alias("b"))
    return agg.select("product_id", "b.product_name", "b.fetch_id", "b.fetched_at",
                      "b.n_allergens", "b.last_modified_t", "b.position")


def current_versions(admitted: DataFrame) -> DataFrame:
    """The admitted product elements that are the latest version of their product, one for each product_id."""
    newest = F.struct("fetched_at", "fetch_id", "position")
    columns = [c for c in admitted.columns if c != "product_id"]
    picked = admitted.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max_by(F.struct(*columns), newest).alias("b"))
    return picked.select("product_id", "b.*")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of product versions into the current state; newest fetch wins."""
    rows = batch if current is None else current.unionByName(batch)
    return _latest(rows)


def current_state_view(state: DataFrame) -> DataFrame:
    """The current-state table without its tie-break column."""
    return state.drop("position")


def name_history(admitted: DataFrame) -> DataFrame:
    """product_id, product_name, valid_from, valid_to: one row per name version.

    Occurrences are ordered by fetched_at, fetch_id, then array position.
    """
    occurrences = admitted.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("v")["product_name"].alias("product_name"), "fetched_at", "fetch_id", "position")
    return _versions(occurrences, ["product_id"], "product_name", ["fetched_at", "fetch_id", "position"])


def nutrient_history(admitted: DataFrame) -> DataFrame:
    """Versions of each product's carbohydrate, protein and calorie values per serving.

    Columns: product_id, nutrient_name, value, valid_from, valid_to. Of several
    occurrences at one time the last by fetch_id and array position counts. An
    amount that is missing or not number text is null. A product that never had
    a value for a nutrient has no rows for it.
    """
    amounts = F.struct(*[F.try_element_at(F.col("v")["nutriments"], F.lit(name)).alias(name)
                         for name in RANKED_NUTRIENTS])
    occurrences = admitted.where(F.col("product_id").isNotNull()).groupBy("product_id", "fetched_at").agg(
        F.max(F.struct("fetch_id", "position", amounts.alias("amounts")))["amounts"].alias("amounts"))
    values = F.array(*[F.struct(F.lit(name).alias("nutrient_name"),
                                numeric_value(F.col("amounts")[name], "null").alias("value"))
                       for name in RANKED_NUTRIENTS])
    keys = ["product_id", "nutrient_name"]
    rows = occurrences.select("product_id", "fetched_at", F.inline(values))
    known = rows.where(F.col("value").isNotNull()).select(*keys).distinct()
    return _versions(rows.join(known, keys, "left_semi"), keys, "value", ["fetched_at"])


def allergen_changes(admitted: DataFrame) -> DataFrame:
    """Allergen tags that a product gained or lost from one fetch to the next.

    Columns: product_id, changed_at, allergen_id, change ('added' or 'removed'),
    previous_at. Occurrences without a tag list are passed over; of several at
    one time the last by fetch_id and array position counts. As in ``_versions``
    the occurrence before is looked for within the UTC day first and then in one
    row per product and day, so products polled all the time stay in small groups.
    """
    tags = F.array_sort(F.array_distinct(F.filter(F.col("v")["allergens_tags"], lambda t: t.isNotNull())))
    found = admitted.where(F.col("product_id").isNotNull() & F.col("v")["allergens_tags"].isNotNull()).groupBy(
        "product_id", "fetched_at").agg(F.max(F.struct("fetch_id", "position", tags.alias("tags")))["tags"].alias("tags"))
    own = F.struct("fetched_at", "tags")
    found = found.withColumn("_day", utc_date(F.col("fetched_at")))
    before = F.lag(own, 1).over(Window.partitionBy("product_id", "_day").orderBy("fetched_at"))
    days = found.groupBy("product_id", "_day").agg(F.max(own).alias("_last")).select(
        "product_id", "_day", F.lag("_last", 1).over(Window.partitionBy("product_id").orderBy("_day")).alias("_earlier"))
    pairs = found.withColumn("_before", before).join(days, ["product_id", "_day"]).withColumn(
        "_before", F.coalesce("_before", "_earlier"))

    def changed(these: Column, those: Column, change: str) -> Column:
        return F.transform(F.array_except(these, those), lambda t: F.struct(t.alias("allergen_id"), F.lit(change).alias("change")))

    changes = F.concat(changed(F.col("tags"), F.col("_before.tags"), "added"),
                       changed(F.col("_before.tags"), F.col("tags"), "removed"))
    return pairs.where(F.col("_before").isNotNull()).select(
        "product_id", F.col("fetched_at").alias("changed_at"), F.inline(changes),
        F.col("_before.fetched_at").alias("previous_at"))


def _versions(occurrences: DataFrame, keys: list[str], value: str, order: list[str]) -> DataFrame:
    """Keys, value, valid_from and valid_to: a version starts where the value differs from the one before.

    ``order`` starts with fetched_at. A product fetched very often (a page
    polled all day) would put all its occurrences in one task under a window
    per product, so the order is cut into (keys, UTC day) buckets: the previous
    occurrence is found inside the bucket, or for a bucket's first occurrence in
    the previous bucket's summary (one row per product and day). The next
    version's start is found the same way.
    """
    bucket = [*keys, "_day"]
    in_bucket = Window.partitionBy(*bucket).orderBy(*order)
    over_days = Window.partitionBy(*keys).orderBy("_day")
    occ = occurrences.withColumn("_day", F.to_date("fetched_at"))
    occ = occ.withColumn("_prev", F.lag(F.struct(F.col(value).alias("n")), 1).over(in_bucket))
    last = occ.groupBy(*bucket).agg(F.max(F.struct(*order, value)).alias("_last"))
    last = last.select(*bucket, F.lag(F.struct(F.col("_last")[value].alias("n")), 1).over(over_days).alias("_prev_day"))
    prev = F.coalesce("_prev", "_prev_day")
    starts = occ.join(last, bucket).where(prev.isNull() | ~prev["n"].eqNullSafe(F.col(value)))
    starts = starts.withColumn("_next", F.lead("fetched_at", 1).over(in_bucket))
    # Outside the bucket, the next start is the first one of a later day.
    first = starts.groupBy(*bucket).agg(F.min("fetched_at").alias("_first"))
    first = first.select(*bucket, F.lead("_first", 1).over(over_days).alias("_next_day"))
    return starts.join(first, bucket).select(
        *keys, value, F.col("fetched_at").alias("valid_from"), F.coalesce("_next", "_next_day").alias("valid_to"))
