"""Early stopping: truncate the ensemble at the round with the lowest validation error."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions import mape
from pricewright.models.booster import Booster
from pricewright.models.boosting import BoostingParams, gbt_fit
from pricewright.sources.tables import create_small_table

DEFAULT_PATIENCE = 250


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The best model (``kept``) and the validation MAPE per round, up to the stopping point."""

    kept: Booster
    validation_curve: list[float]
    grown: Booster
    max_trees: int

    @property
    def validation_mape(self) -> float:
        return self.validation_curve[self.kept.n_trees - 1]

    def learning_curves(
        self, train_df: DataFrame, validation_df: DataFrame
    ) -> DataFrame:
        """Return the train and validation MAPE per round, with the best model's ``kept_mape``."""
        curves = zip(count(1), self.grown.mape_curve(train_df), self.validation_curve)
        schema = "round_no int, train_mape double, validation_mape double"
        n_validation, best_mape = (
            self.kept.predict(validation_df).agg(F.count("*"), mape()).first()
        )
        return create_small_table(train_df.sparkSession, curves, schema).select(
            "round_no",
            F.lit(train_df.count()).cast("bigint").alias("n_fit_rows"),
            F.lit(n_validation).cast("bigint").alias("n_validation_rows"),
            "train_mape",
            "validation_mape",
            (F.col("round_no") == self.kept.n_trees).alias("is_best"),
            F.lit(best_mape).alias("kept_mape"),
            F.lit(self.max_trees).alias("max_rounds"),
        )


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    params: BoostingParams = BoostingParams(),
    patience: int = DEFAULT_PATIENCE,
) -> EarlyStoppingResult:
    """Train until validation MAPE has not improved for ``patience`` rounds; keep the best model.

    Validation runs only when training could stop, and then evaluates all trees so far in one pass.
    """

    def get_target_tree_count(booster: Booster) -> int:
        n_best, _ = find_stopping_point(booster.mape_curve(validation_df), patience)
        return n_best + patience

    full_booster = gbt_fit(
        train_df,
        params,
        get_target_tree_count if patience < params.n_estimators else None,
    )
    curve = full_booster.mape_curve(validation_df)
    n_best, n_evaluated = find_stopping_point(curve, patience)
    return EarlyStoppingResult(
        full_booster.first(n_best),
        curve[:n_evaluated],
        full_booster,
        params.n_estimators,
    )


def find_stopping_point(errors: Sequence[float], patience: int) -> tuple[int, int]:
    """Return the best number of trees and the number evaluated before stopping."""
    best_idx = 0
    for idx, error in enumerate(errors):
        if error < errors[best_idx]:
            best_idx = idx
        if idx - best_idx >= patience:
            return best_idx + 1, idx + 1
    return best_idx + 1, len(errors)
