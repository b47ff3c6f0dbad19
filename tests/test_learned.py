"""Held-out quality of the two learned queries."""

from __future__ import annotations

import numpy as np
import pytest

from larder.operators import learn
from larder.plans.catalogue import Catalogue
from table_folders import folder


@pytest.fixture(scope="module")
def cat(spark, data_dir):
    return Catalogue.from_folder(spark, folder(data_dir, "sf0.01"))


def _auc(pos, neg):
    pos, neg = np.asarray(pos), np.asarray(neg)
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_allergen_scores_rank_held_out_products(cat):
    scores = learn.allergen_tag_prediction(cat.product_ingredients, cat.product_allergens,
                                           cat.products).toPandas()
    assert scores.product_id.mod(5).eq(0).all()
    assert scores.score.between(0, 1).all()
    assert not scores.duplicated(["product_id", "allergen_id"]).any()
    tags = {tuple(r) for r in cat.product_allergens.select("product_id", "allergen_id")
            .distinct().collect()}
    for allergen in learn.PREDICTED_ALLERGENS:
        part = scores[scores.allergen_id == allergen]
        label = np.array([(p, allergen) in tags for p in part.product_id])
        assert _auc(part.score[label], part.score[~label]) >= 0.85, allergen


def test_calorie_estimates_are_close_on_held_out_products(cat):
    est = learn.calorie_estimate(cat.product_nutrients).toPandas()
    truth = learn.macro_table(cat.product_nutrients).toPandas().set_index("product_id")
    held = est[est.held_out].set_index("product_id")
    assert len(held) > 0 and held.index.to_series().mod(10).eq(0).all()
    true = truth.loc[held.index, learn.ENERGY_KEY]
    rel = (held.est_kcal_100g - true).abs() / true.abs()
    assert rel.median() <= 0.10
    lacking = est[~est.held_out]
    assert truth.loc[lacking.product_id, learn.ENERGY_KEY].isna().all()
