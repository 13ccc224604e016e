"""Queries for dataset splits and baseline model metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import functions
from pricewright.drugs import DRUG_ID, PRICE
from pricewright.operators import ranking, splits
from pricewright.operators.baseline import cross_validate_group_mean, predict_group_mean
from pricewright.operators.splits import SPLIT_COLUMN, TEST, TRAIN
from pricewright.queries.inputs import DataFolder
from pricewright.spec import LABEL, PREDICTION
from pricewright.workspace import materialize

FOLDS = 5
REPEATS = 2
BASELINE_GROUP = "dosage_form"


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each drug to train or test, holding out exactly 20% (rounded up) for testing."""
    drugs_df = _count_rows_per_drug(spark, data_dir)
    return drugs_df.select(
        DRUG_ID, splits.holdout_split(drugs_df, DRUG_ID).alias(SPLIT_COLUMN), "n_rows"
    )


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each drug to a tuning split: 64% train, 16% validation, 20% test (the holdout set)."""
    drugs_df = _count_rows_per_drug(spark, data_dir)
    return drugs_df.select(
        DRUG_ID,
        splits.validation_split(drugs_df, DRUG_ID).alias(SPLIT_COLUMN),
        "n_rows",
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each non-holdout drug to a validation fold, reshuffling for each repeat."""
    return _assign_folds(_count_rows_per_drug(spark, data_dir)).select(
        "repeat_no", DRUG_ID, "fold", "n_rows"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout MAPE, MSE and R-squared for the baseline (mean log price per dosage form)."""
    return _predict_baseline_holdout(spark, data_dir).agg(
        F.lit("log_price").alias("metric_scale"),
        F.count("*").alias("n_rows"),
        *functions.error_metrics(),
    )


def mape_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's MAPE on log price and price, with no guard against zero actuals."""
    columns_by_scale = {
        "log_price": (LABEL, PREDICTION),
        "price": (PRICE, functions.exp_prediction(PREDICTION)),
    }
    metric_structs = [
        F.struct(
            F.lit(scale).alias("metric_scale"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(actual) == 0).alias("n_zero"),
            functions.mape_percent(actual, predicted).alias("mape_percent"),
        )
        for scale, (actual, predicted) in columns_by_scale.items()
    ]
    return (
        _predict_baseline_holdout(spark, data_dir)
        .agg(F.array(*metric_structs).alias("scales"))
        .select(F.inline("scales"))
    )


def best_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's error per repeat and fold, and flag the lowest."""
    df = DataFolder(spark, data_dir).stored_training([DRUG_ID, BASELINE_GROUP, LABEL])
    return ranking.flag_best_fold(
        cross_validate_group_mean(_assign_folds(df), BASELINE_GROUP)
    )


def _count_rows_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    df = DataFolder(spark, data_dir).training
    return materialize(df.groupBy(DRUG_ID).agg(F.count("*").alias("n_rows")), "drugs")


def _assign_folds(df: DataFrame) -> DataFrame:
    train_df = df.filter(splits.holdout_split(df, DRUG_ID) == TRAIN)
    return splits.kfold_assign(train_df, DRUG_ID, FOLDS, REPEATS)


def _predict_baseline_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    df = DataFolder(spark, data_dir).stored_training(
        [DRUG_ID, BASELINE_GROUP, PRICE, LABEL]
    )
    split = splits.holdout_split(df, DRUG_ID)
    return predict_group_mean(
        df.filter(split == TRAIN), df.filter(split == TEST), BASELINE_GROUP
    )
