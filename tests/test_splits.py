from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricewright.operators import splits
from tests.brute_force import shuffle_keys
from tests.support import get_final_plan


def get_splits_in_shuffle_order(df, split_col, seed):
    split_by_key = dict(df.select("id", split_col).distinct().collect())
    return [split_by_key[key] for key in shuffle_keys(split_by_key, seed)]


@pytest.mark.parametrize(
    ("n_keys", "sizes"),
    [(101, (21, 16, 64)), (100, (20, 16, 64)), (1, (1, 0, 0)), (0, (0, 0, 0))],
)
def test_splits_have_exact_sizes_and_follow_hash_order(spark, n_keys, sizes):
    df = spark.range(n_keys)
    n_test, n_validation, n_train = sizes
    expected = ["test"] * n_test + ["validation"] * n_validation + ["train"] * n_train
    assert (
        get_splits_in_shuffle_order(df, splits.validation_split(df, "id"), 120)
        == expected
    )
    expected = ["test"] * n_test + ["train"] * (n_validation + n_train)
    assert (
        get_splits_in_shuffle_order(df, splits.holdout_split(df, "id"), 120) == expected
    )


def test_split_size_is_not_inflated_by_floating_point_error(spark):
    df = spark.range(100)
    assert (
        df.filter(splits.holdout_split(df, "id", test_size=0.07) == "test").count() == 7
    )


def test_hot_key_is_counted_once(spark):
    df = spark.range(150).select(F.least("id", F.lit(99)).alias("id")).repartition(7)
    assignments = get_splits_in_shuffle_order(
        df, splits.holdout_split(df, "id", seed=5), 5
    )
    assert assignments == ["test"] * 20 + ["train"] * 80


def test_large_buckets_are_subdivided_before_collecting_keys(spark, monkeypatch):
    monkeypatch.setattr(splits, "_DIGITS_PER_PASS", 1)
    monkeypatch.setattr(splits, "_BUCKETS_PER_PASS", 16)
    df = spark.range(10_002)
    folds = get_splits_in_shuffle_order(
        df, splits.compute_fold_number(df, "id", repeat_no=1), 43
    )
    assert folds == sorted(folds)
    assert list(Counter(folds).values()) == [2001, 2001, 2000, 2000, 2000]


@pytest.mark.parametrize(
    ("n_keys", "folds"), [(12, [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]), (2, [0, 1])]
)
def test_kfold_assigns_each_key_to_one_fold_per_repeat(spark, n_keys, folds):
    assigned_df = splits.kfold_assign(spark.range(n_keys), "id", folds=5, repeats=2)
    for repeat_no in range(2):
        repeat_df = assigned_df.filter(F.col("repeat_no") == repeat_no)
        assert get_splits_in_shuffle_order(repeat_df, "fold", 42 + repeat_no) == folds


def test_split_assignment_requires_no_shuffle(spark):
    df = spark.range(50)
    assert "Exchange" not in get_final_plan(
        df.select(splits.validation_split(df, "id"))
    )


def test_invalid_split_parameters_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.holdout_split(spark.range(5), "id", test_size=1)
    with pytest.raises(ValueError, match="at least 2 folds"):
        splits.compute_fold_number(spark.range(5), "id", folds=1)
