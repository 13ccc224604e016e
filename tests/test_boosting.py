import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pricewright.functions import mape, r2
from pricewright.models import boosting, training_set
from pricewright.models.binning import bin_features
from pricewright.models.boosting import BoostingParams, fit_squared_log, gbt_fit
from pricewright.models.search import SearchOptions, evaluate_trial
from pricewright.models.stopping import fit_with_early_stopping, find_stopping_point
from pricewright.operators.splits import DEFAULT_SEED
from pricewright.sources.tables import create_small_table
from pricewright.workspace import materialize

PARAMS = BoostingParams(
    max_depth=3, learning_rate=0.5, n_estimators=4, shrink_first_tree=False
)


def vectors(spark, features, labels):
    rows = zip(range(len(labels)), np.asarray(features, dtype=float).tolist(), labels)
    df = create_small_table(
        spark, rows, "id int, features array<double>, logprice double"
    )
    return df.withColumn("features", array_to_vector(F.col("features"))).coalesce(2)


def sample(spark, seed, noise=0.05, n_rows=300):
    rng = np.random.default_rng(seed)
    features = rng.random((n_rows, 4))
    labels = 2 + features @ [2, 1, 0.5, 0] + rng.normal(0, noise, n_rows)
    return vectors(spark, features, labels)


@pytest.fixture(scope="module")
def many_rows(spark):
    return materialize(sample(spark, 1, noise=0.3, n_rows=6000))


def get_sampled_row_counts(booster):
    return [
        tree._java_obj.rootNode().impurityStats().rawCount()
        for tree in booster.ensemble.trees
    ]


def predictions(booster, df):
    return [row.prediction for row in booster.predict(df).orderBy("id").collect()]


@pytest.mark.parametrize("shrink_first_tree", [False, True])
def test_boosting_generalizes_and_is_deterministic(spark, shrink_first_tree):
    train_df = sample(spark, 1)
    holdout_df = sample(spark, 2)
    params = replace(PARAMS, shrink_first_tree=shrink_first_tree, base_score=3.75)
    booster = gbt_fit(train_df, params)
    assert booster.predict(holdout_df).agg(r2()).first()[0] > 0.8
    assert predictions(gbt_fit(train_df, params), holdout_df) == predictions(
        booster, holdout_df
    )


@pytest.mark.parametrize("fit", [gbt_fit, fit_squared_log])
def test_fit_accepts_zero_subsample_but_rejects_empty_input(spark, fit):
    train_df = sample(spark, 1)
    booster = fit(train_df, replace(PARAMS, subsample=0.0, n_estimators=2))
    assert np.isfinite(predictions(booster, train_df)).all()
    with pytest.raises(ValueError, match="no rows"):
        fit(train_df.limit(0), PARAMS)


def test_seed_controls_row_subsampling(spark):
    df = sample(spark, 1)
    params = replace(PARAMS, shrink_first_tree=True, subsample=0.5, n_estimators=1)
    baseline, same_seed, different_seed = (
        predictions(gbt_fit(df, replace(params, seed=seed)), df) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed


def test_default_fit_respects_subsample_and_max_depth(many_rows):
    booster = gbt_fit(many_rows, BoostingParams(subsample=0.05, n_estimators=2))
    assert get_sampled_row_counts(booster) == pytest.approx([300, 300], rel=0.2)
    deep_booster = gbt_fit(many_rows, BoostingParams(max_depth=10, n_estimators=1))
    assert (
        get_sampled_row_counts(deep_booster) == [6000]
        and (deep_booster.ensemble.totalNumNodes + 1) / 2 > 500
    )


def test_min_child_weight_affects_trial_tree_size_and_score(spark, many_rows):
    trial_params = {"max_depth": 8, "n_estimators": 1}
    validation_df = sample(spark, 2)
    (low_weight_booster, low_weight_score), (high_weight_booster, high_weight_score) = (
        evaluate_trial(
            many_rows,
            validation_df,
            trial_params | {"min_child_weight": min_weight, "base_score": 3},
        )
        for min_weight in (0.2, 0.8)
    )
    assert (
        low_weight_booster.ensemble.totalNumNodes
        > high_weight_booster.ensemble.totalNumNodes
    )
    assert low_weight_score != high_weight_score


def test_predictions_match_for_binned_and_raw_features(many_rows):
    binned_df = bin_features(many_rows, max_bins=16, seed=DEFAULT_SEED)
    assert len({row.features[0] for row in binned_df.collect()}) == 16
    booster = gbt_fit(many_rows, BoostingParams(n_estimators=2, max_bins=16))
    assert predictions(booster, many_rows) == predictions(booster, binned_df)


def test_deep_trees_use_fewer_partitions_within_size_limit(many_rows, monkeypatch):
    def count_partitions(max_depth):
        coalesced_df = training_set.coalesce_for_tree_training(
            many_rows.repartition(8), max_depth, max_bins=32
        )
        return coalesced_df.select(F.spark_partition_id()).distinct().count()

    assert (count_partitions(2), count_partitions(12)) == (8, 2)
    monkeypatch.setattr(training_set, "_MAX_PARTITION_CELLS", 6000)
    assert count_partitions(12) == 4


def test_empty_subsample_leaves_predictions_at_base_score(spark):
    df = sample(spark, 1)
    booster = gbt_fit(
        df, BoostingParams(subsample=1e-9, n_estimators=2, base_score=0.25)
    )
    assert booster.n_trees == 2 and set(predictions(booster, df)) == {0.25}


def test_shrink_first_tree_starts_from_base_score(spark):
    df = vectors(spark, [[0], [1]], [2.0, 6.0])
    booster = gbt_fit(
        df, replace(PARAMS, shrink_first_tree=True, n_estimators=2, base_score=4)
    )
    assert predictions(booster.first(1), df) == pytest.approx([3.0, 5.0])
    assert predictions(booster, df) == pytest.approx([2.5, 5.5])
    assert booster.mape_curve(df) == pytest.approx([1 / 3, 1 / 6])


def test_squared_log_fit_takes_newton_steps_from_base_score(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    label_groups = [np.array([1.0, 2.0]), np.array([4.0, 6.0])]
    df = vectors(
        spark, [[0], [0], [1], [1], [1]], [*label_groups[0], *label_groups[1], -1.0]
    )
    booster = fit_squared_log(
        df, replace(PARAMS, base_score=0.3, min_child_weight=0.01)
    )
    expected = []
    for labels in label_groups:
        prediction = 0.3
        for _ in range(PARAMS.n_estimators):
            log_residuals = np.log1p(labels) - math.log1p(prediction)
            prediction += (
                PARAMS.learning_rate
                * (1 + prediction)
                * log_residuals.sum()
                / (1 + log_residuals).sum()
            )
        expected.append(prediction)
    assert predictions(booster, df)[1:3] == pytest.approx(expected)


def test_leaf_hessian_must_reach_min_child_weight(spark):
    df = vectors(spark, [[0], [1], [1], [1]], [1.0, 3.0, 3.0, 3.0])
    single_tree_params = replace(PARAMS, n_estimators=1, base_score=1.0)
    # The first row is predicted exactly, so its Hessian is 1 / (1 + 1)².
    for min_weight, n_leaves in [(0.24, 2), (0.26, 1)]:
        booster = fit_squared_log(
            df, replace(single_tree_params, min_child_weight=min_weight)
        )
        assert len(set(predictions(booster, df))) == n_leaves


def test_squared_log_fit_subsamples_features_per_tree(spark):
    booster = fit_squared_log(sample(spark, 1), replace(PARAMS, subsample=0.25))
    features_per_tree = [
        tuple(tree.featureImportances.indices) for tree in booster.ensemble.trees
    ]
    assert {len(features) for features in features_per_tree} == {1}
    assert len(set(features_per_tree)) > 1


@pytest.mark.parametrize(
    ("errors", "patience", "expected"),
    [
        ([0.5, 0.3, 0.4, 0.35, 0.1], 2, (2, 4)),
        ([0.5, 0.3, 0.4, 0.35, 0.1], 3, (5, 5)),
        ([0.3, 0.3, 0.3], 250, (1, 3)),
    ],
)
def test_patience_counts_from_earliest_best_iteration(errors, patience, expected):
    assert find_stopping_point(errors, patience) == expected


def test_early_stopping_truncates_overfit_model_to_best_iteration(spark):
    train_df = sample(spark, 1, noise=0.6)
    validation_df = sample(spark, 2)
    params = replace(PARAMS, max_depth=4, learning_rate=1.0, n_estimators=8)
    result = fit_with_early_stopping(train_df, validation_df, params, patience=3)
    assert len(result.validation_curve) == result.kept.n_trees + 3 < params.n_estimators
    for n_trees, error in enumerate(result.validation_curve, start=1):
        expected_error = (
            result.grown.first(n_trees).predict(validation_df).agg(mape()).first()[0]
        )
        assert error == pytest.approx(expected_error)
    refit_booster = gbt_fit(train_df, replace(params, n_estimators=result.kept.n_trees))
    assert predictions(result.kept, validation_df) == pytest.approx(
        predictions(refit_booster, validation_df)
    )


def test_training_stops_when_patience_is_exhausted(spark):
    # Predictions move from 4 towards 2 and 6, matching the validation labels at the second tree.
    train_df, validation_df = (
        vectors(spark, [[0], [1]], labels) for labels in ([2.0, 6.0], [2.5, 5.5])
    )
    params = replace(PARAMS, shrink_first_tree=True, n_estimators=500, base_score=4)
    result = fit_with_early_stopping(train_df, validation_df, params, patience=2)
    assert (result.kept.n_trees, result.grown.n_trees) == (2, 4)
    curves_df = result.learning_curves(train_df, validation_df).select(
        "round_no", "is_best", "max_rounds"
    )
    assert curves_df.collect() == [
        (round_no, round_no == 2, 500) for round_no in range(1, 5)
    ]
