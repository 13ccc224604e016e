"""Gradient boosting on log price, with each tree's training distributed across the cluster.

MLlib's booster has no base score, applies no shrinkage to its first tree and supports few loss
functions. Fits that need more use Newton boosting, adding MLlib regression trees one at a time.
Packed features, which MLlib would have to unpack, use the same algorithm in ``packed_trees``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName, as_column
from pricewright.models.binning import bin_features
from pricewright.models.booster import Booster
from pricewright.models.packed_booster import PackedBooster
from pricewright.models.packed_trees import PackedFit, StepFn
from pricewright.models.packing import Bins, is_packed
from pricewright.models.training_set import coalesce_for_tree_training
from pricewright.models.tree_kernels import Block, take_block_rows
from pricewright.operators.splits import DEFAULT_SEED
from pricewright.spec import FEATURES, LABEL, PREDICTION
from pricewright.workspace import RollingCheckpoint, get_checkpoint_root

# Lower bounds that keep a Newton step finite where the squared-log loss is undefined or concave.
_MIN_SHIFTED_PREDICTION = 1e-3
_MIN_RELATIVE_CURVATURE = 0.1
# MLlib requires minWeightFractionPerNode to be strictly less than 0.5.
_MAX_LEAF_SHARE = math.nextafter(0.5, 0)
_TREES_PER_CHECKPOINT = 100
_ROW, _STORED = "row_no", "stored_prediction"

# Callback that returns the target tree count for the current model. It is called after the first
# tree and whenever the target is reached. Training stops once the target no longer increases.
TreeCountFn = Callable[[Booster], int]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a single fit. The first six form the tuning search space.

    ``base_score`` is the initial prediction, and ``min_child_weight`` is the minimum Hessian sum
    in a leaf. A tree's training cost is roughly its node count times the total number of feature
    bins, so two options trade resolution for speed: lowering ``max_bins``, and raising
    ``min_leaf_share``, the minimum fraction of the tree's Hessian sum each leaf must also hold.
    """

    subsample: float = 1.0
    max_depth: int = 6
    learning_rate: float = 0.3
    n_estimators: int = 100
    base_score: float = 0.5
    min_child_weight: float = 1.0
    min_leaf_share: float = 0.0
    max_bins: int = 256
    shrink_first_tree: bool = True
    seed: int = DEFAULT_SEED


def gbt_fit(
    train: DataFrame,
    params: BoostingParams = BoostingParams(),
    tree_goal: TreeCountFn | None = None,
) -> Booster:
    """Fit with squared-error loss, using ``subsample`` as the fraction of rows sampled per tree.

    A tree with an empty sample contributes nothing. If ``shrink_first_tree`` is false, the first
    tree has full weight and absorbs ``base_score``. That mode is MLlib's built-in booster, which
    bins the features only once: it is faster for shallow trees but less accurate for deep ones.
    """
    rows = train.select(FEATURES, LABEL)
    if rows.isEmpty():
        raise ValueError("there are no rows to fit on")
    if is_packed(rows):
        skip_first_shrinkage = not params.shrink_first_tree and params.subsample > 0
        return _fit_packed(
            rows, _squared_error_steps(params), params, tree_goal, skip_first_shrinkage
        )
    if not params.shrink_first_tree and params.subsample > 0:
        return _fit_with_mllib(rows, params, tree_goal)
    rng = np.random.default_rng(params.seed)

    def compute_steps(predictions_df: DataFrame) -> DataFrame:
        random_value = (
            F.pmod(F.xxhash64(_ROW, F.lit(int(rng.integers(2**31)))), F.lit(2**52))
            / 2**52
        )
        sampled_df = predictions_df.filter(random_value < params.subsample)
        return sampled_df.select(FEATURES, F.col(LABEL) - F.col(PREDICTION), F.lit(1.0))

    return _fit_newton_steps(rows, compute_steps, params, tree_goal)


def is_valid_log_label(label: ColumnOrName = LABEL) -> Column:
    """Check that the label exceeds -1, as required by ln(1 + label) in the squared-log loss."""
    return as_column(label) > -1


def fit_squared_log(
    train: DataFrame, params: BoostingParams = BoostingParams()
) -> Booster:
    """Fit with the squared-log loss, (ln(1 + prediction) - ln(1 + label))**2 / 2.

    Here ``subsample`` is the fraction of features sampled per tree. Rows for which the loss is
    undefined are dropped.
    """
    rows = train.filter(is_valid_log_label()).select(FEATURES, LABEL)
    first_row = rows.first()
    if first_row is None:
        raise ValueError("there are no rows with a log price above -1 to fit on")
    if is_packed(rows):
        return _fit_packed(
            rows, _squared_log_steps(Bins.of(rows).shown, params), params
        )
    n_features = len(first_row[FEATURES])
    rng = np.random.default_rng(params.seed)
    shifted_pred = F.greatest(1 + F.col(PREDICTION), F.lit(_MIN_SHIFTED_PREDICTION))
    log_residual = F.log1p(LABEL) - F.log(shifted_pred)
    scaled_hessian = F.greatest(1 + log_residual, F.lit(_MIN_RELATIVE_CURVATURE))

    def compute_steps(predictions_df: DataFrame) -> DataFrame:
        # Mask features by zeroing them, so that the tree still applies to full-length vectors.
        # A constant feature has a single bin and adds almost no cost to the split search.
        mask = Vectors.dense(
            rng.permutation(n_features) < max(1, int(params.subsample * n_features))
        )
        masker = ElementwiseProduct(
            scalingVec=mask, inputCol=FEATURES, outputCol="shown"
        )
        return masker.transform(predictions_df).select(
            "shown",
            log_residual * shifted_pred / scaled_hessian,
            scaled_hessian / shifted_pred**2,
        )

    return _fit_newton_steps(rows, compute_steps, params)


def _squared_error_steps(params: BoostingParams) -> Iterator[StepFn]:
    """Yield one function per tree that subsamples packed rows and computes their residuals."""
    rng = np.random.default_rng(params.seed)
    fraction = params.subsample
    while True:
        multipliers = rng.integers(2**64, size=2, dtype=np.uint64) | 1

        def compute_steps(block: Block, multipliers: np.ndarray = multipliers) -> Block:
            if fraction < 1:
                hashes = block[1]["key"] * multipliers[0]
                random_values = (hashes ^ hashes >> 32) * multipliers[1] / 2.0**64
                block = take_block_rows(block, np.flatnonzero(random_values < fraction))
            return block[0], {"descent": block[1]["label"] - block[1]["prediction"]}

        yield compute_steps


def _squared_log_steps(features: list[int], params: BoostingParams) -> Iterator[StepFn]:
    """Yield one function per tree that subsamples packed features and computes Newton steps."""
    rng = np.random.default_rng(params.seed)
    n_features = len(features)
    while True:
        mask = rng.permutation(n_features) < max(1, int(params.subsample * n_features))
        sampled_features = np.array(features)[mask]

        def compute_steps(
            block: Block, sampled_features: np.ndarray = sampled_features
        ) -> Block:
            shifted_pred = np.maximum(
                1 + block[1]["prediction"], _MIN_SHIFTED_PREDICTION
            )
            log_residual = np.log1p(block[1]["label"]) - np.log(shifted_pred)
            scaled_hessian = np.maximum(1 + log_residual, _MIN_RELATIVE_CURVATURE)
            groups = [
                (positions[is_sampled], table[is_sampled], codes)
                for positions, table, codes in block[0]
                if (is_sampled := np.isin(positions, sampled_features)).any()
            ]
            return groups, {
                "descent": log_residual / shifted_pred,
                "curvature": scaled_hessian / shifted_pred**2,
            }

        yield compute_steps


def _fit_packed(
    rows: DataFrame,
    step_fns: Iterator[StepFn],
    params: BoostingParams,
    tree_goal: TreeCountFn | None = None,
    skip_first_shrinkage: bool = False,
) -> PackedBooster:
    base_score = 0.0 if skip_first_shrinkage else float(params.base_score)
    learning_rate = params.learning_rate
    min_child_weight = params.min_child_weight
    min_leaf_share = params.min_leaf_share

    def get_min_leaf_weight(hessian_sum: float) -> float:
        min_weight = max(min_child_weight, min_leaf_share * hessian_sum)
        return (
            min_weight
            if skip_first_shrinkage
            else min(min_weight, _MAX_LEAF_SHARE * hessian_sum)
        )

    learning_rates = chain(
        [1.0 if skip_first_shrinkage else learning_rate], repeat(learning_rate)
    )
    n_trees = 0
    target_trees = max(1, params.n_estimators if tree_goal is None else 1)
    with closing(
        PackedFit(rows, params.max_depth, params.max_bins, base_score)
    ) as trainer:
        while n_trees < target_trees:
            trainer.add_tree(next(step_fns), next(learning_rates), get_min_leaf_weight)
            n_trees += 1
            if n_trees == target_trees < params.n_estimators:
                target_trees = min(tree_goal(trainer.booster()), params.n_estimators)
        return trainer.booster()


def _fit_with_mllib(
    rows: DataFrame, params: BoostingParams, tree_goal: TreeCountFn | None
) -> Booster:
    """Fit with MLlib. It has no warm start, so refit with twice the target whenever that grows."""
    # MLlib truncates its lineage every few trees, but only if a checkpoint directory is set.
    get_checkpoint_root(rows.sparkSession)
    regressor = GBTRegressor(
        labelCol=LABEL,
        maxDepth=params.max_depth,
        # MLlib fits each tree to twice the residual.
        stepSize=params.learning_rate / 2,
        subsamplingRate=params.subsample,
        minInstancesPerNode=max(1, math.ceil(params.min_child_weight)),
        minWeightFractionPerNode=params.min_leaf_share,
        maxBins=params.max_bins,
        seed=params.seed,
    )
    n_trees = params.n_estimators if tree_goal is None else 1
    while True:
        booster = Booster(regressor.setMaxIter(n_trees).fit(rows))
        if (
            n_trees == params.n_estimators
            or (target_trees := tree_goal(booster)) <= n_trees
        ):
            return booster
        n_trees = min(2 * target_trees, params.n_estimators)


def _fit_newton_steps(
    rows: DataFrame,
    compute_steps: Callable[[DataFrame], DataFrame],
    params: BoostingParams,
    tree_goal: TreeCountFn | None = None,
) -> Booster:
    """Run Newton boosting, adding one tree at a time.

    ``compute_steps`` maps rows with current predictions to the next tree's training data, which
    has three columns: the features, the Newton step (-gradient / Hessian) and the Hessian.
    """
    base_score = float(params.base_score)
    learning_rate = params.learning_rate
    trees, recent_trees = [], []
    # Sample by row ID so that the sample does not depend on how checkpoints are read.
    indexed_df = bin_features(rows, params.max_bins, params.seed).withColumns(
        {_ROW: F.monotonically_increasing_id(), PREDICTION: F.lit(base_score)}
    )
    target_trees = params.n_estimators if tree_goal is None else 1
    with closing(RollingCheckpoint("boosting")) as checkpoint:

        def save_checkpoint(df: DataFrame) -> DataFrame:
            return coalesce_for_tree_training(
                checkpoint.cut(df), params.max_depth, params.max_bins
            )

        checkpoint_df = predictions_df = save_checkpoint(indexed_df)
        while True:
            tree = _fit_tree(compute_steps(predictions_df), params) or _fit_zero_tree(
                rows, params
            )
            trees.append(tree)
            if len(trees) >= target_trees:
                booster = Booster.of(trees, [learning_rate] * len(trees), base_score)
                if target_trees < params.n_estimators:
                    target_trees = min(tree_goal(booster), params.n_estimators)
                if len(trees) >= target_trees:
                    return booster
            # Apply all trees since the last checkpoint as one model to unpack each vector once.
            recent_trees.append(tree)
            recent_booster = Booster.of(
                recent_trees, [learning_rate] * len(recent_trees), 0.0
            )
            scored_df = recent_booster.predict(
                checkpoint_df.withColumnRenamed(PREDICTION, _STORED)
            )
            total_prediction = (F.col(_STORED) + F.col(PREDICTION)).alias(PREDICTION)
            predictions_df = scored_df.select(FEATURES, LABEL, _ROW, total_prediction)
            if len(recent_trees) == _TREES_PER_CHECKPOINT:
                checkpoint_df = predictions_df = save_checkpoint(predictions_df)
                recent_trees.clear()


def _fit_tree(
    steps_df: DataFrame, params: BoostingParams
) -> DecisionTreeRegressionModel | None:
    """Fit one tree to the Newton steps, or return ``None`` if there are no rows.

    Summing the Hessian also materializes the cache for MLlib's later passes.
    """
    steps_df = steps_df.toDF(FEATURES, "step", "curvature").persist()
    try:
        hessian_sum = steps_df.agg(F.sum("curvature")).first()[0]
        if hessian_sum is None:
            return None
        min_weight_fraction = max(
            params.min_child_weight / hessian_sum, params.min_leaf_share
        )
        return DecisionTreeRegressor(
            labelCol="step",
            weightCol="curvature",
            maxDepth=params.max_depth,
            minWeightFractionPerNode=min(min_weight_fraction, _MAX_LEAF_SHARE),
            maxBins=params.max_bins,
            seed=params.seed,
        ).fit(steps_df)
    finally:
        steps_df.unpersist()


def _fit_zero_tree(
    rows: DataFrame, params: BoostingParams
) -> DecisionTreeRegressionModel:
    return _fit_tree(rows.limit(1).select(FEATURES, F.lit(0.0), F.lit(1.0)), params)
