"""Models learned from the catalogue with plain Spark aggregations.

Allergen tags from ingredients: each ingredient id gets the share of
training products carrying it that have the tag, shrunk towards the tag's
overall rate when the ingredient is rare; a product's score is the largest
share among its ingredients (a tag is implied by any one telling
ingredient, so evidence is not summed over the many common ones). The
counts per (ingredient, allergen) are grouped aggregations; scoring is a
join of each held-out product's ingredients to those shares and a max per
product. Nothing but four per-allergen totals leaves the executors.

Energy from macronutrients: least squares on protein, carbohydrate and fat
per 100 g. The normal equations are sums over all training products (one
aggregate row of 20 numbers); the 4 x 4 solve is done on the driver and the
fitted line is applied as a column expression.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import is_number_text

PREDICTED_ALLERGENS = ("en:milk", "en:gluten", "en:soybeans", "en:eggs")
# Pseudo-count pulling a rare ingredient's share towards the tag's overall rate.
SMOOTHING = 5.0


def _holdout(pid, modulus: int):
    return F.pmod(pid, F.lit(modulus)) == 0


def allergen_tag_prediction(product_ingredients: DataFrame, product_allergens: DataFrame,
                            products: DataFrame, allergens: tuple[str, ...] = PREDICTED_ALLERGENS,
                            holdout_modulus: int = 5, alpha: float = SMOOTHING) -> DataFrame:
    """product_id, allergen_id, score in [0, 1] for held-out products with ingredient rows.

    Products whose id is divisible by ``holdout_modulus`` are held out; the
    rest train.
    """
    known = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    feats = product_ingredients.where(
        F.col("product_id").isNotNull() & F.col("ingredient_id").isNotNull()
    ).select("product_id", "ingredient_id").distinct().join(known, "product_id", "left_semi")
    labels = product_allergens.where(
        F.col("product_id").isNotNull() & F.col("allergen_id").isin(list(allergens))
    ).select("product_id", "allergen_id").distinct()

    held = _holdout(F.col("product_id"), holdout_modulus)
    train_feats = feats.where(~held)
    train_ids = train_feats.select("product_id").distinct()
    n_train = train_ids.agg(F.count("*").alias("n")).scalar()
    targets = F.array(*[F.lit(a) for a in allergens])
    # Four rows, one per predicted allergen: a bounded broadcast.
    positives = train_ids.join(labels, "product_id").groupBy("allergen_id").agg(
        F.count("*").alias("k_a"))
    spark = products.sparkSession
    per_allergen = (spark.range(1).select(F.explode(targets).alias("allergen_id"))
                    .join(positives, "allergen_id", "left")
                    .select("allergen_id", F.coalesce("k_a", F.lit(0)).alias("k_a"),
                            n_train.alias("n")))
    per_allergen = F.broadcast(per_allergen)

    n_i = train_feats.groupBy("ingredient_id").agg(F.count("*").alias("n_i"))
    k_ia = train_feats.join(labels, "product_id").groupBy("ingredient_id", "allergen_id").agg(
        F.count("*").alias("k_ia"))
    grid = n_i.select("ingredient_id", "n_i", F.explode(targets).alias("allergen_id"))
    stats = grid.join(k_ia, ["ingredient_id", "allergen_id"], "left").join(
        per_allergen, "allergen_id")
    k = F.coalesce(F.col("k_ia"), F.lit(0))
    a = F.lit(alpha)
    rate = F.col("k_a") / F.col("n")
    share = (k + a * rate) / (F.col("n_i") + a)
    shares = stats.select("ingredient_id", "allergen_id", share.alias("p"))

    held_feats = feats.where(held)
    best = held_feats.join(shares, "ingredient_id").groupBy("product_id", "allergen_id").agg(
        F.max("p").alias("best"))
    # Every held-out product with ingredient rows is scored, even when none of
    # its rows carries an id (it then gets the tag's overall rate).
    held_ids = product_ingredients.where(F.col("product_id").isNotNull() & held).select(
        "product_id").distinct().join(known, "product_id", "left_semi").select(
        "product_id", F.explode(targets).alias("allergen_id"))
    scored = held_ids.join(best, ["product_id", "allergen_id"], "left").join(
        per_allergen, "allergen_id")
    return scored.select("product_id", "allergen_id",
                         F.coalesce(F.col("best"), F.col("k_a") / F.col("n")).alias("score"))


ENERGY_KEY = "energy-kcal_100g"
MACRO_KEYS = ("proteins_100g", "carbohydrates_100g", "fat_100g")


def macro_table(product_nutrients: DataFrame) -> DataFrame:
    """Per distinct product id, the greatest numeric value of energy and the three macros."""
    keys = (ENERGY_KEY, *MACRO_KEYS)
    rows = product_nutrients.where(
        F.col("product_id").isNotNull() & F.col("nutrient_name").isin(list(keys))
        & is_number_text(F.col("nutrient_value")))
    rows = rows.select("product_id", "nutrient_name",
                       F.col("nutrient_value").try_cast("double").alias("x"))
    return rows.groupBy("product_id").agg(*[
        F.max(F.when(F.col("nutrient_name") == k, F.col("x"))).alias(k) for k in keys])


def calorie_estimate(product_nutrients: DataFrame, holdout_modulus: int = 10) -> DataFrame:
    """product_id, est_kcal_100g, held_out for held-out products and products lacking energy."""
    table = macro_table(product_nutrients)
    has_macros = F.lit(True)
    for key in MACRO_KEYS:
        has_macros = has_macros & F.col(key).isNotNull()
    held = _holdout(F.col("product_id"), holdout_modulus)
    complete = has_macros & F.col(ENERGY_KEY).isNotNull()
    train = table.where(complete & ~held)

    xs = [F.lit(1.0)] + [F.col(k) for k in MACRO_KEYS]
    y = F.col(ENERGY_KEY)
    sums = [F.sum(xi * xj).alias(f"a{i}{j}") for i, xi in enumerate(xs) for j, xj in enumerate(xs)
            if j >= i]
    sums += [F.sum(xi * y).alias(f"b{i}") for i, xi in enumerate(xs)]
    row = train.agg(*sums).first()
    dim = len(xs)
    a_mat = np.zeros((dim, dim))
    b_vec = np.zeros(dim)
    for i in range(dim):
        b_vec[i] = row[f"b{i}"] or 0.0
        for j in range(i, dim):
            a_mat[i, j] = a_mat[j, i] = row[f"a{i}{j}"] or 0.0
    coef = np.linalg.lstsq(a_mat, b_vec, rcond=None)[0]
    coef = [0.0 if not math.isfinite(c) else float(c) for c in coef]
    estimate = F.lit(coef[0])
    for c, key in zip(coef[1:], MACRO_KEYS):
        estimate = estimate + F.lit(c) * F.col(key)
    wanted = has_macros & ((complete & held) | F.col(ENERGY_KEY).isNull())
    return table.where(wanted).select(
        "product_id", estimate.alias("est_kcal_100g"),
        (F.col(ENERGY_KEY).isNotNull() & held).alias("held_out"))
