"""Tests for model queries: output rows, derived metrics and holdout accuracy."""

import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pricewright.queries import scoring
from tests.brute_force import errors


def ids(df):
    return sorted(df.drug_id)


def compute_error_metrics(df):
    return errors(df.logprice, df.prediction)


def assert_same_prices(actual, expected):
    actual, expected = (
        df.sort_values(["drug_id", "price"]) for df in (actual, expected)
    )
    assert ids(actual) == ids(expected) != []
    np.testing.assert_allclose(actual.price, expected.price)


@pytest.fixture(scope="module")
def run(result):
    return lambda query: result(query).to_pandas()


@pytest.fixture(scope="module")
def submission(run):
    return run(scoring.score_price_submission)


@pytest.fixture(scope="module")
def holdout(training_rows):
    return training_rows.query("part == 'test'")


def test_score_price_submission(submission, scoring_rows):
    assert ids(submission) == ids(scoring_rows)
    log_price_by_drug = np.log(submission.groupby("drug_id").price.mean())
    assert (
        log_price_by_drug.corr(scoring_rows.groupby("drug_id").count_comprime.mean())
        > 0.5
    )


def test_price_per_drug(run, submission):
    actual = run(scoring.price_per_drug).set_index("drug_id").sort_index()
    expected = submission.groupby("drug_id").price.agg(
        ["size", lambda prices: np.exp(np.log(prices).mean()), "min", "max"]
    )
    np.testing.assert_allclose(actual, expected)


def test_model_save_load(run, submission):
    df = run(scoring.model_save_load)
    assert df.from_latest.equals(df.before_save) and not df.from_v2.equals(
        df.before_save
    )
    assert_same_prices(df.assign(price=np.exp(df.from_latest)), submission)
