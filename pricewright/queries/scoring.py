"""Queries for model persistence and batch scoring."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.drugs import DRUG_ID, DRUG_SPEC
from pricewright.models.boosting import gbt_fit
from pricewright.models.price_model import (
    DEFAULT_VERSION,
    PriceModel,
    model_load,
    model_save,
)
from pricewright.operators.joins import skew_aware_join
from pricewright.plans import score
from pricewright.plans.evaluate import evaluate_model
from pricewright.plans.prepare import prepare_in_slices
from pricewright.plans.train import Experiment, experiment
from pricewright.plans.upsert import DeliveredDrugs, PriceList
from pricewright.queries.budgets import QUICK_FIT_PARAMS
from pricewright.queries.inputs import DataFolder, get_output_table
from pricewright.session import run_together
from pricewright.sources.submissions import read_submission
from pricewright.workspace import materialize, materialize_slices, create_scratch_dir


def score_price_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end scoring job on CSV inputs and return the submission it writes."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark, "submissions")
    model_dir, inputs = run_together(
        spark, [partial(save_quick_model, data), partial(data.csv_inputs, "drugs_test")]
    )
    score.run_scoring(spark, inputs, model_dir, output_dir)
    return read_submission(spark, DRUG_SPEC, output_dir, DEFAULT_VERSION)


def price_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per drug, rather than one per pack and ingredient as in a submission."""
    data = DataFolder(spark, data_dir)
    model = model_load(spark, save_quick_model(data))
    scored_slices = prepare_in_slices(
        partial(score.price_drugs, model=model), data["drugs_test"], data.lookups
    )
    return score.aggregate_price_per_drug(materialize_slices(scored_slices, "prices"))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a model's predictions before saving and after loading, plus a later version's."""
    data = DataFolder(spark, data_dir)
    model_dir = create_scratch_dir(spark, "models")
    params_by_version = {
        "latest": QUICK_FIT_PARAMS,
        "v2": replace(QUICK_FIT_PARAMS, max_depth=3, n_estimators=5),
    }
    with experiment(data.training_slices, DRUG_SPEC) as training_run:
        boosters = run_together(
            spark,
            [
                partial(gbt_fit, training_run.vectors, params)
                for params in params_by_version.values()
            ],
        )
    models = [PriceModel(training_run.featurizer, booster) for booster in boosters]
    df = data.stored_scoring([DRUG_ID, *DRUG_SPEC.inputs])
    df = materialize(models[0].predict(df, df.columns, "before_save"), "predictions")
    for version, model in zip(params_by_version, models, strict=True):
        model_save(spark, model, model_dir, version)
    for version in params_by_version:
        df = model_load(spark, model_dir, version).predict(
            df, df.columns, f"from_{version}"
        )
    return df.drop(*DRUG_SPEC.inputs)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved model's predictions and errors on unseen labeled drugs.

    Drugs without packaging data are included.
    """
    data = DataFolder(spark, data_dir)
    with experiment(data.training_slices, DRUG_SPEC) as training_run:
        model_dir = _fit_and_save(training_run, training_run.outside_holdout)
        train_ids_df = materialize(
            training_run.outside_holdout.select(DRUG_ID).distinct(), "drugs"
        )
    unseen_df = skew_aware_join(
        data["drugs_train"], train_ids_df, [DRUG_ID], "left_anti"
    )
    # Materialize to avoid recomputing the anti join: scoring reads its input up to three times.
    unseen_df = materialize(unseen_df, "drugs", release_shuffles=True)
    return evaluate_model(unseen_df, data.lookups, model_load(spark, model_dir))


def upsert_price_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score only newly delivered drugs, upsert them into a stored price list and return it.

    Writes the ``price_list``, ``delivered_drugs`` and ``rejected_records`` tables.
    """
    data = DataFolder(spark, data_dir)
    root = output_dir or create_scratch_dir(spark, "price-list")
    delivered_drugs = DeliveredDrugs(spark, f"{root}/delivered_drugs")
    model_dir, rejected_df = run_together(
        spark,
        [
            partial(save_quick_model, data),
            partial(delivered_drugs.merge, data["drug_deliveries"]),
        ],
    )
    get_output_table(spark, root, "rejected_records").replace(rejected_df)
    model = model_load(spark, model_dir)
    price_list = PriceList(
        spark, f"{root}/price_list", model, data.lookups.materialized()
    )
    price_list.start(data["drugs_test"])
    price_list.merge(delivered_drugs.read())
    return price_list.read()


def save_quick_model(data: DataFolder) -> str:
    """Fit an untuned model on all training rows, save it as ``latest`` and return its directory."""
    with experiment(data.training_slices, DRUG_SPEC) as training_run:
        return _fit_and_save(training_run, training_run.vectors)


def _fit_and_save(training_run: Experiment, vectors_df: DataFrame) -> str:
    spark = vectors_df.sparkSession
    model_dir = create_scratch_dir(spark, "models")
    model_save(
        spark,
        PriceModel(training_run.featurizer, gbt_fit(vectors_df, QUICK_FIT_PARAMS)),
        model_dir,
    )
    return model_dir
