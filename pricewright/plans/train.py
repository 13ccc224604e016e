"""Training job: tune, evaluate and save a model from labeled rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.drugs import DRUG_SPEC, LABELED_DRUG_COLUMNS
from pricewright.features.components import TextOptions
from pricewright.features.featurizer import Featurizer
from pricewright.functions import (
    DateOptions,
    error_metrics,
    is_usable_price,
    log_target,
)
from pricewright.models.boosting import BoostingParams, gbt_fit
from pricewright.models.folds import kfold_train
from pricewright.models.packing import is_packed
from pricewright.models.price_model import DEFAULT_VERSION, PriceModel, model_save
from pricewright.models.search import (
    SearchOptions,
    bayes_search,
    get_best_trial,
    build_trials_table,
)
from pricewright.models.stopping import DEFAULT_PATIENCE
from pricewright.models.training_set import training_set
from pricewright.operators.splits import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    VALIDATION,
    validation_split,
)
from pricewright.plans.audit import validate_inputs
from pricewright.plans.csv_inputs import CsvInputs
from pricewright.plans.prepare import training_slices, unusable_prices
from pricewright.session import run_together, limit_codegen_method_size
from pricewright.sources.run_reports import RunReports
from pricewright.spec import FEATURES, LABEL, FeatureSpec, require_columns
from pricewright.workspace import (
    ScratchSpace,
    materialize,
    create_scratch_dir,
    eager_shuffle_cleanup,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingOptions:
    """Configuration for a training run. The search seed also determines the holdout split.

    By default the featurizer is fitted on all rows, so it sees the holdout's features but never
    its labels. Set ``hide_holdout`` to exclude the holdout from that fit.
    """

    search: SearchOptions = SearchOptions()
    folds: int = 5
    repeats: int = 1
    patience: int = DEFAULT_PATIENCE
    test_size: float = 0.2
    hide_holdout: bool = False
    text: TextOptions = TextOptions()
    dates: DateOptions = DateOptions()

    def __post_init__(self) -> None:
        if self.folds < 2 or self.repeats < 1:
            raise ValueError("training needs at least 2 folds and 1 repeat")


@dataclass(frozen=True)
class Experiment:
    """Cached feature vectors, each assigned to train, validation or test in ``split_name``."""

    featurizer: Featurizer
    vectors: DataFrame

    def part(self, *split_names: str) -> DataFrame:
        return self.vectors.filter(F.col(SPLIT_COLUMN).isin(*split_names))

    @property
    def outside_holdout(self) -> DataFrame:
        """Train and validation rows for the final model. Only tuning uses them separately."""
        return self.part(TRAIN, VALIDATION)


@dataclass(frozen=True)
class TrainingResult:
    """The selected model, its ``holdout`` predictions, and the trial and fold scores."""

    model: PriceModel
    holdout: DataFrame
    trials: DataFrame
    folds: DataFrame


def labelled_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Filter any product table to rows with a valid price and add the log price as the label."""
    require_columns(df, spec.columns, "the product table")
    valid_df = df.filter(is_usable_price(spec.target))
    return valid_df.select(*spec.columns, log_target(spec.target).alias(LABEL))


@contextmanager
def experiment(
    rows: DataFrame | Sequence[DataFrame],
    spec: FeatureSpec,
    options: TrainingOptions = TrainingOptions(),
    keep: Sequence[str] = (),
) -> Iterator[Experiment]:
    """Split and featurize labeled rows once, for reuse across fits inside the ``with`` block.

    ``rows`` may be a sequence of slices, which are computed sequentially.
    """
    slices = [rows] if isinstance(rows, DataFrame) else rows
    required_columns = dict.fromkeys([spec.id_column, *spec.inputs, LABEL, *keep])
    require_columns(slices[0], required_columns, "the training table")
    with ScratchSpace(slices[0].sparkSession, "training-rows") as scratch:
        staged_df = scratch.compact_table(
            *(slice_df.select(*required_columns) for slice_df in slices)
        )
        split_df, featurizer = _split_and_fit(staged_df, spec, options)
        is_held_out = F.col(SPLIT_COLUMN) != TRAIN
        with training_set(
            split_df, featurizer, [SPLIT_COLUMN, *keep], hidden=is_held_out
        ) as vectors:
            if is_packed(vectors):
                # Packed rows have their own table and are never recomputed from the staged rows.
                scratch.close()
            yield Experiment(featurizer, vectors)


def _split_and_fit(
    rows: DataFrame, spec: FeatureSpec, options: TrainingOptions
) -> tuple[DataFrame, Featurizer]:
    def assign_splits() -> DataFrame:
        split_col = validation_split(
            rows, spec.id_column, options.test_size, options.search.seed
        )
        return rows.withColumn(SPLIT_COLUMN, split_col)

    with limit_codegen_method_size(rows.sparkSession), eager_shuffle_cleanup(
        rows.sparkSession
    ):
        if options.hide_holdout:
            split_df = assign_splits()
            featurizer = Featurizer.fit(
                split_df.filter(F.col(SPLIT_COLUMN) != TEST), spec, options.text
            )
        else:
            split_df, featurizer = run_together(
                rows.sparkSession,
                [assign_splits, lambda: Featurizer.fit(rows, spec, options.text)],
            )
    return split_df, featurizer


def fit_and_predict(data: Experiment, params: BoostingParams) -> DataFrame:
    """Fit one untuned model on the non-holdout rows and predict on both train and test rows."""
    predictions_df = (
        gbt_fit(data.outside_holdout, params).predict(data.vectors).drop(FEATURES)
    )
    train_test_split = F.when(F.col(SPLIT_COLUMN) == TEST, TEST).otherwise(TRAIN)
    return materialize(
        predictions_df.withColumn(SPLIT_COLUMN, train_test_split), "predictions"
    )


def train_model(
    rows: DataFrame | Sequence[DataFrame],
    spec: FeatureSpec,
    options: TrainingOptions = TrainingOptions(),
    trials_dir: str | None = None,
    keep: Sequence[str] = (),
) -> TrainingResult:
    """Tune hyperparameters, cross-validate the best ones, and evaluate the best fold's model.

    If ``trials_dir`` is set, a rerun after a failure fits only the unfinished trials.
    The ``keep`` columns are passed through to the holdout predictions.
    """
    with experiment(rows, spec, options, keep) as data:
        spark = data.vectors.sparkSession
        trials_dir = trials_dir or create_scratch_dir(spark, "trials")
        trials = bayes_search(
            data.part(TRAIN), data.part(VALIDATION), trials_dir, options.search
        )
        params = options.search.params_at(get_best_trial(trials).point)
        log.info("best of %d trials: %s", len(trials), params)
        folds = kfold_train(
            data.outside_holdout,
            spec.id_column,
            params,
            options.folds,
            options.repeats,
            options.patience,
        )
        booster = folds.best.booster
        holdout_df = materialize(
            booster.predict(data.part(TEST)).drop(FEATURES, SPLIT_COLUMN), "holdout"
        )
        n_fit_rows = (
            data.outside_holdout if options.hide_holdout else data.vectors
        ).count()
    summary = {
        "params": asdict(params),
        "n_trials": len(trials),
        "n_folds": options.folds,
        "n_trees": booster.n_trees,
        "n_fit_rows": n_fit_rows,
        "n_features": len(data.featurizer.layout),
        "metric_scale": "log_price",
        **holdout_df.agg(*error_metrics()).first().asDict(),
    }
    log.info("holdout on log price: MAPE %(mape)s, MSE %(mse)s, R2 %(r2)s", summary)
    model = PriceModel(data.featurizer, booster, options.dates, summary)
    return TrainingResult(
        model,
        holdout_df,
        build_trials_table(spark, trials, options.search),
        folds.scores(spark),
    )


def run_training(
    spark: SparkSession,
    inputs: CsvInputs,
    output_dir: str,
    version: str = DEFAULT_VERSION,
    options: TrainingOptions = TrainingOptions(),
    trials_dir: str | None = None,
) -> TrainingResult:
    """Train on the drug CSV files and save the model to ``<output_dir>/model_<version>``.

    Reports are written to ``<output_dir>/training_<version>``: ``rejected_records``,
    ``unusable_prices``, the input validation ``findings``, ``trials`` and ``folds``.
    """
    reports = RunReports(spark, output_dir, "training", version)
    drugs, lookups, rejected_df = inputs.read(spark, LABELED_DRUG_COLUMNS)
    reports.write(
        rejected_records=rejected_df,
        unusable_prices=unusable_prices(drugs),
        findings=validate_inputs({"drugs_train": drugs}, options.dates),
    )
    result = train_model(
        training_slices(drugs, lookups, options.dates), DRUG_SPEC, options, trials_dir
    )
    model_save(spark, result.model, output_dir, version)
    reports.write(trials=result.trials, folds=result.folds)
    return result
