import math

import pytest
from pyspark.sql import functions as F

from pricewright.operators import categories, statistics
from pricewright.operators.baseline import cross_validate_group_mean, predict_group_mean
from pricewright.operators.dedup import dedup_subset, find_new_rows
from pricewright.operators.ranking import flag_best_fold, add_group_row_numbers
from pricewright.sources.tables import create_small_table
from tests.support import assert_same_rows


def test_dedup_treats_nulls_as_equal_and_keeps_first_row(spark):
    values = [(None, "b", 2), (None, "z", 1), (0.0, "c", 4), (-0.0, "d", 3)]
    df = create_small_table(spark, values, "key double, note string, arrived int")
    assert_same_rows(
        dedup_subset(df, ["key"], ["arrived"]), [(None, "z", 1, 2), (0.0, "d", 3, 2)]
    )
    assert_same_rows(dedup_subset(df, ["key"]), [(None, "b", 2, 2), (0.0, "c", 4, 2)])


def test_find_new_rows_uses_null_safe_equality(spark):
    schema = "name string, amount double"
    incoming_df = create_small_table(
        spark, [(None, None), ("a", None), ("a", 0.0)], schema
    )
    existing_df = create_small_table(
        spark, [(None, None), ("a", None), ("b", 1.0)], schema
    )
    assert_same_rows(find_new_rows(incoming_df, existing_df), [("a", 0.0)])


def test_row_numbers_are_contiguous_across_partitions_in_code_point_order(spark):
    groups = {
        "large": [f"same prefix {n}" for n in range(900)],
        "small": ["é", "Z", "1", "a", ""],
    }
    records = [(group, value) for group, values in groups.items() for value in values]
    df = create_small_table(spark, records, "name string, value string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = add_group_row_numbers(df, "name", "value", "number")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(numbered_df.inputFiles()) > 4
    expected = [
        (group, value, sorted(groups[group]).index(value)) for group, value in records
    ]
    assert_same_rows(numbered_df, expected)
    assert add_group_row_numbers(df.limit(0), "name", "value", "number").collect() == []


@pytest.mark.parametrize(
    ("errors", "best"),
    [([None, 0.3, 0.2, 0.2], [(1, 0)]), ([None, None, None, None], [])],
)
def test_best_fold_is_earliest_with_lowest_error(spark, errors, best):
    folds = [(*divmod(index, 2), error) for index, error in enumerate(errors)]
    scores_df = flag_best_fold(
        create_small_table(spark, folds, "repeat_no int, fold int, mape double")
    )
    assert_same_rows(scores_df.filter("is_best").select("repeat_no", "fold"), best)


def test_column_means_ignore_null_and_nan_and_are_not_truncated(spark):
    values = [(0, math.nan, None), (1, 2.0, None), (1, 4.0, None), (None, None, None)]
    df = create_small_table(
        spark, values, "flag int, `net weight` double, empty double"
    )
    expected = [("flag", 3, 1, 2 / 3), ("net weight", 2, 2, 3.0), ("empty", 0, 4, 0.0)]
    assert_same_rows(statistics.compute_column_means(df, df.columns), expected)
    assert_same_rows(
        statistics.compute_column_means(df.limit(0), ["flag"]), [("flag", 0, 0, 0.0)]
    )


def test_approx_quantiles_are_within_rank_error(spark):
    df = spark.range(200_000).select("id", F.lit(None).cast("double").alias("empty"))
    for row in statistics.approx_quantiles(df, df.columns, [1, 50, 99]).collect():
        expected = (
            pytest.approx(row.pct * 2000, abs=200) if row.feature_name == "id" else None
        )
        assert row.approx_value == expected


def test_approx_distinct_counts_empty_strings_but_not_nulls(spark):
    values = {
        "many": F.array(F.col("id").cast("string")),
        "few": F.lit(["", "a", None]),
    }
    actual = dict(
        (name, counts)
        for name, *counts in statistics.approx_distinct(
            spark.range(200_000), values
        ).collect()
    )
    assert actual == {
        "many": [200_000, pytest.approx(200_000, rel=0.03)],
        "few": [400_000, 2],
    }
    assert_same_rows(
        statistics.approx_distinct(spark.range(0), values),
        [("many", 0, 0), ("few", 0, 0)],
    )


def test_mode_tie_breaks_and_category_codes_use_code_point_order(spark):
    values = [
        (value, None)
        for value in ("oui", "non", "1-x", "Z", "<unknown>", "non", "Z", None)
    ]
    df = create_small_table(
        spark, values + [(None, None)] * 2, "answer string, empty string"
    )
    counts_df = categories.category_counts(df, df.columns)
    expected_modes = [("answer", "Z", 2, 3), ("empty", "<unknown>", 0, 10)]
    assert_same_rows(
        categories.compute_column_modes(counts_df, df.columns), expected_modes
    )
    entries = [
        ("1-x", 0, 1),
        ("<unknown>", 1, 1),
        ("Z", 2, 2),
        ("non", 3, 2),
        ("oui", 4, 1),
    ]
    expected = [("answer", *entry) for entry in entries] + [
        ("empty", "<unknown>", 0, 0)
    ]
    assert_same_rows(
        categories.build_category_dictionary(counts_df, df.columns), expected
    )


def test_baseline_groups_nulls_and_falls_back_to_global_mean(spark):
    schema = "form string, logprice double"
    train_df = create_small_table(spark, [("a", 1.0), ("a", 2.0), (None, 6.0)], schema)
    test_df = create_small_table(spark, [("a", 0.0), (None, 0.0), ("new", 0.0)], schema)
    expected = [("a", 0.0, 1.5), (None, 0.0, 6.0), ("new", 0.0, 3.0)]
    assert_same_rows(predict_group_mean(train_df, test_df, "form"), expected)
    untrained_predictions_df = predict_group_mean(train_df.limit(0), test_df, "form")
    assert {row.prediction for row in untrained_predictions_df.collect()} == {None}


def test_single_fold_cross_validation_has_no_training_rows(spark):
    folds_df = create_small_table(
        spark,
        [(0, 0, "a", 1.0)],
        "repeat_no int, fold int, form string, logprice double",
    )
    assert_same_rows(cross_validate_group_mean(folds_df, "form"), [(0, 0, 0, 1, None)])
