"""Exact percentile ranks, bands and the wide nutrient table.

``percent_rank`` here equals SQL ``PERCENT_RANK() OVER (PARTITION BY g ORDER
BY v)`` with nulls last: ``(rank - 1) / (rows - 1)``, ties sharing the lowest
rank and a lone row ranking 0. A plain window would put each group in one
task, and the ranked groups are few and large (three nutrients). Instead:

1. rows are collapsed to (group, value, weight) with a partial aggregation;
2. each group's distinct values are cut into ordered, log-spaced buckets of
   the value, so a large group is spread over many tasks;
3. each bucket's weight is summed (a table of at most groups x buckets rows)
   and turned into offsets;
4. a running sum within each (group, bucket) plus the offset gives the
   number of rows below each value.

Rows are never sorted in one place, and repeated values are counted once
with a weight. Callers join the ranked values back where they need
per-row output.

The nutrient rank counts each product-nutrient row once per product row it
joins (a product loaded n times and listed n times gives n * n rows). The
weight ``nutrient rows x product rows`` per (product, value) gives the same
ranks without building those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import is_number_text
from larder.operators.repeat import repeated

RANKED_NUTRIENTS = {"carbohydrates_serving": "carbs", "proteins_serving": "protein",
                    "energy-kcal_serving": "calories"}
LOW_CUTOFF = 0.1
HIGH_CUTOFF = 0.9
# Rank buckets per doubling of a value's magnitude, and the bucket of nulls.
# Buckets only balance the work; the ranks are exact whatever they are.
BUCKETS_PER_DOUBLING = 8
MAX_DOUBLINGS = 2048.0
NULL_BUCKET = 1 << 20


def numeric_value(text: Column, on_bad_value: str = "fail") -> Column:
    """Nutrient text as a double; a non-null non-number fails the job (or becomes null)."""
    value = F.when(is_number_text(text), text.try_cast("double"))
    if on_bad_value == "fail":
        return F.when(text.isNotNull() & value.isNull(), F.raise_error(
            F.concat(F.lit("nutrient value is not a number: "), text))).otherwise(value)
    return value


def band(percentile: Column, low: float = LOW_CUTOFF, high: float = HIGH_CUTOFF) -> Column:
    """'high' at or above ``high``, 'low' at or below ``low``, otherwise null."""
    return F.when(percentile >= high, F.lit("high")).when(percentile <= low, F.lit("low"))


def ranked_values(values: DataFrame, group_cols: list[str], value_col: str,
                  weight_col: str | None = None) -> DataFrame:
    """Exact percent rank of each distinct value within its group.

    ``values`` holds one row per ranked row (or per value with a weight
    column). Returns group columns, ``value_col``, ``rows_at`` (weight of the
    value), ``rows_below``, ``group_rows`` and ``percentile``; nulls rank last.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    v = F.col(value_col)
    counts = values.groupBy(*group_cols, value_col).agg(F.sum(weight).cast("bigint").alias("_w"))
    # Buckets: a monotone, log-spaced function of the value (about eight per
    # doubling of magnitude, negatives mirrored, nulls last), so ordering by
    # (bucket, value) is ordering by value, the bucket needs no pass over the
    # data, and every evaluation assigns the same one.
    bucket = F.when(v.isNull(), F.lit(NULL_BUCKET)).otherwise(
        (F.signum(v) * F.floor(F.least(F.log2(F.abs(v) + 1), F.lit(MAX_DOUBLINGS))
                               * BUCKETS_PER_DOUBLING)).cast("int"))
    bucketed = counts.select(*group_cols, v, "_w", bucket.alias("_bucket"))
    within = bucketed.withColumn("_before", F.coalesce(F.sum("_w").over(
        Window.partitionBy(*group_cols, "_bucket").orderBy(v.asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per (group, bucket): a small table.
    totals = bucketed.groupBy(*group_cols, "_bucket").agg(F.sum("_w").alias("_bucket_w"))
    group_window = Window.partitionBy(*group_cols)
    keys = [*group_cols, "_bucket"]
    offsets = totals.select(
        *[F.col(k).alias(f"_o{k}") for k in keys],
        F.coalesce(F.sum("_bucket_w").over(group_window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_bucket_w").over(group_window).alias("group_rows"))
    joined = within.join(offsets, [F.col(k).eqNullSafe(F.col(f"_o{k}")) for k in keys])
    below = (F.col("_offset") + F.col("_before")).cast("bigint")
    return joined.select(
        *group_cols, value_col,
        F.col("_w").alias("rows_at"), below.alias("rows_below"),
        F.col("group_rows"),
        F.when(F.col("group_rows") <= 1, F.lit(0.0)).otherwise(
            below / (F.col("group_rows") - 1)).alias("percentile"))


def nutrient_rank_inputs(product_nutrients: DataFrame, products: DataFrame,
                         on_bad_value: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Weighted inputs of the nutrient rank.

    Returns ``(nutrient_side, product_side)``: nutrient rows of the three ranked
    nutrients counted per (product_id, nutrient_name, nutrient_value), for
    products in the product table, with that product's number of rows
    (``p_rows``); and product rows counted per (product_id, product_name). A
    value of a product that is not in the table is never read as a number.
    """
    nutrients = product_nutrients.where(
        F.col("nutrient_name").isin(list(RANKED_NUTRIENTS)) & F.col("product_id").isNotNull())
    product_side = products.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", "product_name").agg(F.count("*").alias("name_rows"))
    per_product = product_side.groupBy("product_id").agg(F.sum("name_rows").alias("p_rows"))
    counted = nutrients.groupBy("product_id", "nutrient_name", "nutrient_value").agg(F.count("*").alias("n_rows"))
    # The condition on the product's side keeps the reading of values after the join.
    value = F.when(F.col("p_rows") > 0, numeric_value(F.col("nutrient_value"), on_bad_value))
    return counted.join(per_product, "product_id").withColumn("value", value), product_side


def nutrient_value_ranks(nutrient_side: DataFrame) -> DataFrame:
    """Percentile of every (nutrient_name, value) over the joined nutrient rows."""
    weighted = nutrient_side.select("nutrient_name", "value", (F.col("n_rows") * F.col("p_rows")).alias("w"))
    return ranked_values(weighted, ["nutrient_name"], "value", "w")


def _attach_ranks(nutrient_side: DataFrame, ranks: DataFrame) -> DataFrame:
    r = ranks.select(F.col("nutrient_name").alias("_rn"), F.col("value").alias("_rv"), "percentile")
    return nutrient_side.join(r, (nutrient_side["nutrient_name"] == r["_rn"])
                              & nutrient_side["value"].eqNullSafe(r["_rv"])).drop("_rn", "_rv")


def nutrient_percentiles(product_nutrients: DataFrame, products: DataFrame,
                         on_bad_value: str = "fail") -> DataFrame:
    """One row per (nutrient row x matching product row) of the three ranked nutrients.

    Columns: product_id, product_name, nutrient_name, nutrient_value, value,
    percentile, indicator. The rows are expanded from weighted counts only
    after ranking.
    """
    nutrient_side, product_side = nutrient_rank_inputs(product_nutrients, products, on_bad_value)
    ranks = nutrient_value_ranks(nutrient_side)
    ranked = _attach_ranks(nutrient_side, ranks)
    joined = ranked.join(product_side, "product_id")
    return repeated(joined.select(
        "product_id", "product_name", "nutrient_name", "nutrient_value", "value",
        "percentile", band(F.col("percentile")).alias("indicator"),
        (F.col("n_rows") * F.col("name_rows")).alias("_rows")), "_rows")


def nutrients_agg(product_nutrients: DataFrame, products: DataFrame,
                  on_bad_value: str = "fail") -> DataFrame:
    """Wide per-product table: value, percentile and band of carbs, protein and calories.

    One row per distinct (product_id, product_name) with at least one ranked
    nutrient. Each maximum is taken separately; the value maximum is over the
    text (so '9' beats '10'), then read as a double.
    """
    return wide_nutrients(*nutrient_rank_inputs(product_nutrients, products, on_bad_value))


def wide_nutrients(nutrient_side: DataFrame, product_side: DataFrame) -> DataFrame:
    """``nutrients_agg`` from the inputs of the rank; it passes over ``nutrient_side`` several times."""
    ranks = nutrient_value_ranks(nutrient_side)
    ranked = _attach_ranks(nutrient_side, ranks).withColumn(
        "indicator", band(F.col("percentile")))
    # Multiplicities do not change maxima, so join distinct names only.
    names = product_side.select("product_id", "product_name")
    rows = ranked.join(names, "product_id")
    aggs = []
    for nutrient, prefix in RANKED_NUTRIENTS.items():
        hit = F.col("nutrient_name") == F.lit(nutrient)
        aggs += [
            F.max(F.when(hit, F.col("nutrient_value"))).cast("double").alias(f"{prefix}_per_serving"),
            F.max(F.when(hit, F.col("percentile"))).alias(f"{prefix}_per_serving_percentile"),
            F.max(F.when(hit, F.col("indicator"))).alias(f"{prefix}_per_serving_indicator"),
        ]
    return rows.groupBy("product_id", "product_name").agg(*aggs)


def nutrient_band_counts(nutrients_agg_df: DataFrame) -> DataFrame:
    """Rows per (nutrient, band) among products with that nutrient's percentile.

    Columns: nutrient ('carbs', 'protein', 'calories'), band, rows.
    """
    stacked = nutrients_agg_df.select(F.explode(F.array(*[
        F.struct(F.lit(prefix).alias("nutrient"),
                 F.col(f"{prefix}_per_serving_percentile").alias("percentile"),
                 F.col(f"{prefix}_per_serving_indicator").alias("band"))
        for prefix in RANKED_NUTRIENTS.values()])).alias("s")).select("s.*")
    return stacked.where(F.col("percentile").isNotNull()).groupBy("nutrient", "band").agg(
        F.count("*").alias("rows"))


def category_nutrient_percentiles(product_categories: DataFrame, product_nutrients: DataFrame,
                                  products: DataFrame, on_bad_value: str = "fail") -> DataFrame:
    """Percentile of each ranked nutrient value within each category tag.

    Rows are the distinct (category_id, product_id, nutrient_name,
    nutrient_value) of category rows joined to ranked-nutrient rows, for
    products present in the product table.
    """
    known = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    nutrients = product_nutrients.where(
        F.col("nutrient_name").isin(list(RANKED_NUTRIENTS)) & F.col("product_id").isNotNull()
    ).select("product_id", "nutrient_name", "nutrient_value").distinct()
    cats = product_categories.where(F.col("product_id").isNotNull()).select(
        "product_id", "category_id").distinct()
    rows = (cats.join(nutrients, "product_id").join(known, "product_id", "left_semi")
            .withColumn("value", numeric_value(F.col("nutrient_value"), on_bad_value)))
    ranks = ranked_values(rows, ["category_id", "nutrient_name"], "value")
    r = ranks.select(F.col("category_id").alias("_c"), F.col("nutrient_name").alias("_n"),
                     F.col("value").alias("_v"), "percentile")
    out = rows.join(r, rows["category_id"].eqNullSafe(r["_c"])
                    & (rows["nutrient_name"] == r["_n"]) & rows["value"].eqNullSafe(r["_v"]))
    return out.select("category_id", "product_id", "nutrient_name", "nutrient_value", "percentile")


def nutrient_deciles(nutrient_side: DataFrame,
                     quantiles: tuple[float, ...] = tuple(i / 10 for i in range(1, 10))) -> DataFrame:
    """Deciles of the ranked nutrients over the joined nutrient rows (non-null values).

    Computed from the weighted cumulative counts of the rank: the q-quantile
    is the smallest value whose at-most fraction reaches q. Columns:
    nutrient_name, q, value.
    """
    weighted = nutrient_side.where(F.col("value").isNotNull()).select(
        "nutrient_name", "value", (F.col("n_rows") * F.col("p_rows")).alias("w"))
    ranks = ranked_values(weighted, ["nutrient_name"], "value", "w")
    at_most = ranks.select("nutrient_name", "value",
                           ((F.col("rows_below") + F.col("rows_at")) / F.col("group_rows"))
                           .alias("frac"))
    qs = F.array(*[F.lit(float(round(q, 10))) for q in quantiles])
    hits = at_most.select("nutrient_name", "value", F.explode(
        F.filter(qs, lambda q: F.col("frac") >= q - F.lit(1e-12))).alias("q"))
    return hits.groupBy("nutrient_name", "q").agg(F.min("value").alias("value"))
