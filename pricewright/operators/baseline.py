"""The group-mean baseline: the simplest price model, which a trained one should beat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions import mape
from pricewright.operators.joins import skew_aware_join
from pricewright.spec import LABEL, PREDICTION
from pricewright.workspace import materialize

_FOLD_KEYS = ["repeat_no", "fold"]


def predict_group_mean(train_df: DataFrame, df: DataFrame, group_col: str) -> DataFrame:
    """Predict each row's group mean label from ``train_df``, falling back to the global mean."""
    totals = _aggregate_label_totals(
        _with_null_safe_group_key(train_df, group_col), ["_group"]
    )
    global_mean = totals.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]
    group_means = totals.select(
        "_group", (F.col("total") / F.col("n")).alias(PREDICTION)
    )
    return (
        skew_aware_join(
            _with_null_safe_group_key(df, group_col), group_means, ["_group"], "left"
        )
        .withColumn(PREDICTION, F.coalesce(PREDICTION, F.lit(global_mean)))
        .drop("_group")
    )


def cross_validate_group_mean(folds_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the baseline's ``mape`` per fold, fitting on the other folds of the same repeat.

    All fits share one aggregation: an out-of-fold sum is the total minus the fold's own sum.
    """
    keyed_df = _with_null_safe_group_key(folds_df, group_col)
    totals = _aggregate_label_totals(keyed_df, [*_FOLD_KEYS, "_group"])
    group_means = totals.select(
        *_FOLD_KEYS,
        "_group",
        _out_of_fold_mean("repeat_no", "_group").alias("group_mean"),
    )
    fold_stats = (
        totals.groupBy(*_FOLD_KEYS)
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select(
            *_FOLD_KEYS,
            _out_of_fold_sum("n", "repeat_no").alias("n_fit_rows"),
            _out_of_fold_mean("repeat_no").alias("overall_mean"),
        )
    )
    # `fold_stats` is safe to broadcast: it has one row per fold and repeat at any data size.
    return (
        skew_aware_join(keyed_df, group_means, [*_FOLD_KEYS, "_group"], "left")
        .join(F.broadcast(fold_stats), _FOLD_KEYS)
        .groupBy(*_FOLD_KEYS, "n_fit_rows")
        .agg(
            F.count("*").alias("n_validation_rows"),
            mape(LABEL, F.coalesce("group_mean", "overall_mean")).alias("mape"),
        )
    )


def _with_null_safe_group_key(df: DataFrame, group_col: str) -> DataFrame:
    """Wrap the group key in a struct so that nulls match in joins and form their own group."""
    return df.withColumn("_group", F.struct(group_col))


def _aggregate_label_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    totals = df.groupBy(*keys).agg(F.sum(LABEL).alias("total"), F.count("*").alias("n"))
    return materialize(totals, "label-totals")


def _out_of_fold_sum(column: str, *partition_cols: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*partition_cols)) - F.col(column)


def _out_of_fold_mean(*partition_cols: str) -> Column:
    return F.try_divide(
        _out_of_fold_sum("total", *partition_cols),
        _out_of_fold_sum("n", *partition_cols),
    )
