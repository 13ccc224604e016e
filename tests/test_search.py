"""Test hyperparameter search trial tracking, stubbing expensive fits with a known objective."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pricewright.models import search
from pricewright.models.search import SearchOptions, Trial, bayes_search, get_best_trial

OPTIONS = SearchOptions(random_trials=4, guided_trials=3)


@pytest.fixture
def run(spark, tmp_path):
    def run_search(
        name,
        options=OPTIONS,
        stop_after=None,
        n_rows=3,
        label_expr="id",
        feature_expr="id",
    ):
        features = array_to_vector(F.expr(f"array(double({feature_expr}))")).alias(
            "features"
        )
        df = spark.range(n_rows).select(
            features, F.expr(f"double({label_expr}) AS logprice")
        )
        return bayes_search(df, df, str(tmp_path / name), options, stop_after)

    return run_search


def test_best_trial_is_earliest_on_ties_and_params_round_half_to_even():
    point = {"max_depth": 6.5, "n_estimators": 101.5}
    trials = [
        Trial(trial_no, 1, "random", point, score)
        for trial_no, score in enumerate([0.8, 0.9, 0.9])
    ]
    assert get_best_trial(trials) is trials[1]
    params = OPTIONS.params_at(point)
    assert (params.max_depth, params.n_estimators) == (6, 102)
