"""Scoring job: predict drug prices with a saved model, without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.drugs import DRUG_ID, PRICE, UNLABELED_DRUG_COLUMNS
from pricewright.functions import exp_prediction
from pricewright.models.price_model import DEFAULT_VERSION, PriceModel, model_load
from pricewright.plans.csv_inputs import CsvInputs
from pricewright.plans.prepare import LookupTables, scoring_rows
from pricewright.sources.run_reports import RunReports
from pricewright.sources.submissions import csv_sink


def price_drugs(
    drugs: DataFrame, lookups: LookupTables, model: PriceModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``drug_id``, the ``keep`` columns and the predicted ``price`` for each joined row.

    Missing packaging features are imputed with training means. Drugs with no ingredients are
    dropped.
    """
    return model.price(
        scoring_rows(drugs, lookups, model.dates, keep), [DRUG_ID, *keep]
    )


def aggregate_price_per_drug(predictions_df: DataFrame) -> DataFrame:
    """Aggregate to one row per drug with the geometric mean, minimum and maximum price."""
    return predictions_df.groupBy(DRUG_ID).agg(
        F.count("*").alias("n_rows"),
        exp_prediction(F.avg(F.log(PRICE))).alias(PRICE),
        F.min(PRICE).alias("lowest_price"),
        F.max(PRICE).alias("highest_price"),
    )


def run_scoring(
    spark: SparkSession,
    inputs: CsvInputs,
    model_dir: str,
    output_dir: str,
    version: str = DEFAULT_VERSION,
    as_of: date | None = None,
) -> str:
    """Score the drugs in the CSV inputs and return the path of ``submission_<version>``.

    Ages are computed relative to ``as_of``, which defaults to the model's as-of date. Malformed
    records are written to ``<output_dir>/scoring_<version>/rejected_records``.
    """
    model = model_load(spark, model_dir, version)
    if as_of is not None:
        model = replace(model, dates=replace(model.dates, as_of=as_of))
    drugs, lookups, rejected_df = inputs.read(spark, UNLABELED_DRUG_COLUMNS)
    RunReports(spark, output_dir, "scoring", version).write(
        rejected_records=rejected_df
    )
    return csv_sink(
        price_drugs(drugs, lookups, model), model.featurizer.spec, output_dir, version
    )
