"""Test the fitted values of tree models and that held-out rows never leak into training."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.numeric import seeded_hash
from shelfwise.models import boosting, trees
from shelfwise.models.decision_tree import fit_decision_tree
from shelfwise.models.settings import ModelSettings
from shelfwise.operators.sampling import Labelled
from shelfwise.plans import classification
from shelfwise.sources.inputs import read_table
from shelfwise.vocabulary import FEATURES


@pytest.fixture(scope="module")
def products(spark, shop_dir):
    return Labelled.count(read_table(spark, shop_dir, "labeled_products"))


def test_boosted_leaf_values_match_regularised_newton_step(products):
    model = boosting.fit_boosted_trees(products, max_rounds=3, max_depth=2)
    table = products.rows.withColumn("key", seeded_hash("trees", "pdt_id")).toArrow()
    block = SimpleNamespace(keys=table["key"].to_numpy().view(np.uint64))
    bins = model.bins.of(table)
    logits = np.tile(model.priors[:, None], len(table))
    for boost_round in model.rounds:
        probs = np.exp(logits) / np.exp(logits).sum(0)
        sample_mask = boost_round.criterion.is_drawn(block)
        assert (
            sample_mask.mean() == pytest.approx(0.5, abs=0.05)
            and boost_round.values.any()
        )
        for segment, prob in enumerate(probs):
            leaves = boost_round.splits.leaves(segment, bins)
            for leaf in set(leaves):
                leaf_mask = sample_mask & (leaves == leaf)
                gradient = (prob - (table["cluster"].to_numpy() == segment))[
                    leaf_mask
                ].sum()
                thresholded_gradient = np.sign(gradient) * max(abs(gradient) - 10, 0)
                newton_step = np.clip(
                    -thresholded_gradient / ((prob * (1 - prob))[leaf_mask].sum() + 1),
                    -5,
                    5,
                )
                assert boost_round.values[segment, leaf] == pytest.approx(
                    0.3 * newton_step, abs=1e-4
                )
        logits = logits + boost_round.scores(bins)


@pytest.mark.parametrize(
    "job",
    [
        classification.random_forest,
        classification.boosted_trees,
        classification.model_leaderboard,
    ],
)
def test_held_out_rows_do_not_leak_into_training(spark, awkward_dir, monkeypatch, job):
    ids_per_call = []

    def make_spy(func):
        def wrapper(train, *args, **kwargs):
            ids_per_call.append({row.pdt_id for row in train.rows.collect()})
            return func(train, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(trees.Bins, "fit", make_spy(trees.Bins.fit))
    for module in boosting, trees:
        monkeypatch.setattr(module, "binned_blocks", make_spy(module.binned_blocks))
    settings = ModelSettings(
        forest_trees=2, forest_depth=1, boosting_rounds=1, boosting_depth=1
    )
    job(spark, awkward_dir, settings)
    train_rows = (
        classification.stratified_split(spark, awkward_dir)
        .filter("split = 'train'")
        .collect()
    )
    assert len(ids_per_call) >= 2 and all(
        ids == {row.pdt_id for row in train_rows} for ids in ids_per_call
    )


def test_truncated_tree_matches_tree_fitted_to_same_depth(products):
    assert fit_decision_tree(products, 4).cut_to(2) == fit_decision_tree(products, 2)


def test_bin_thresholds_are_computed_from_all_rows(spark):
    features = (
        F.expr(f"IF(id = {7_919 * i}, -1, id) AS {name}")
        for i, name in enumerate(FEATURES)
    )
    df = spark.range(400_000).select(F.lit(0).alias("cluster"), *features)
    assert [
        thresholds[0] for thresholds in trees.Bins.fit(Labelled.count(df), 4).thresholds
    ] == [-1] * 9
