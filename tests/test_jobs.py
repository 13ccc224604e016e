"""Tests for the training and scoring CLI jobs and their persisted outputs."""

from dataclasses import replace
from datetime import date

import pytest

from pricewright import CycleMode, DateOptions, run_scoring
from pricewright.__main__ import main
from pricewright.plans import score
from pricewright.plans.upsert import DeliveredDrugs
from pricewright.queries.inputs import DataFolder
from pricewright.sources.submissions import read_submission
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def data(spark, catalogue_dir):
    return DataFolder(spark, catalogue_dir)


@pytest.fixture(scope="module")
def unpriced(data):
    return data.csv_inputs("drugs_test")


def run_job(job, inputs, models_dir, options):
    path_args = [
        f"--{name}={getattr(inputs, name)}"
        for name in ("drugs", "packaging", "ingredients")
    ]
    main([job, *path_args, f"--models={models_dir}", *options.split()])


@pytest.fixture(scope="module")
def models(data, tmp_path_factory):
    models_dir = str(tmp_path_factory.mktemp("models"))
    tuning_options = (
        "--random-trials 2 --guided-trials 1 --trees 6 6 --folds 2 --min-leaf-share 0.1"
    )
    options = f"--version v1 --as-of 2022-06-01 --cycle elapsed --max-bins 32 {tuning_options}"
    run_job("train", data.csv_inputs("drugs_train"), models_dir, options)
    return models_dir


def test_scoring_can_override_as_of_date(
    spark, unpriced, models, tmp_path, monkeypatch
):
    captured_dates = []
    original_scoring_rows = score.scoring_rows

    def spy_scoring_rows(drugs, lookups, dates, keep):
        captured_dates.append(dates)
        return original_scoring_rows(drugs, lookups, dates, keep)

    monkeypatch.setattr(score, "scoring_rows", spy_scoring_rows)
    run_scoring(spark, unpriced, models, str(tmp_path), "v1", as_of=date(2030, 1, 1))
    assert captured_dates == [DateOptions(date(2030, 1, 1), CycleMode.ELAPSED)]


def test_latest_is_a_literal_version_name(spark, unpriced, models, tmp_path):
    with pytest.raises(FileNotFoundError, match="'latest' is absent"):
        run_scoring(spark, unpriced, models, str(tmp_path))


def test_delivery_upsert_is_idempotent_and_order_independent(spark, data, tmp_path):
    deliveries = data["drug_deliveries"]
    single_batch, incremental = (
        DeliveredDrugs(spark, str(tmp_path / name)) for name in "ab"
    )
    single_batch.merge(deliveries)
    for batch_filter in ("= 2", "> 2", "< 2", "> 1"):
        incremental.merge(deliveries.filter(f"delivery_id {batch_filter}"))
    assert_same_rows(incremental.read(), single_batch.read())
