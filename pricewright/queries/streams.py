"""Streaming queries that backfill a full table in micro-batches, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.models.price_model import model_load
from pricewright.queries.inputs import DataFolder, get_output_table
from pricewright.queries.scoring import save_quick_model
from pricewright.sources.stored_table import StoredTable
from pricewright.streaming.enrich import (
    CollectPacksHandler,
    PrepareDrugsHandler,
    ScoreDeliveriesHandler,
)
from pricewright.streaming.runner import backfill
from pricewright.streaming.totals import IncrementalFeatureState, CategoryMonitor
from pricewright.workspace import create_scratch_dir


def stream_prepare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming drugs and join them to the lookup tables to build the scoring input."""
    data = DataFolder(spark, data_dir)
    prepared_table = _create_scratch_table(spark, "prepared")
    backfill(
        data["drugs_test"],
        PrepareDrugsHandler(data.lookups.materialized(), prepared_table),
    )
    return prepared_table.read()


def stream_dedup_packaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming packaging rows and return the distinct packs."""
    packs_table = _create_scratch_table(spark, "packs")
    backfill(DataFolder(spark, data_dir)["packaging"], CollectPacksHandler(packs_table))
    return packs_table.read()


def stream_score_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every delivered record with a saved model as files arrive.

    Appends predictions to ``prices`` and rejects to ``rejected_records``. Both tables must be new.
    """
    data = DataFolder(spark, data_dir)
    prices_table = get_output_table(spark, output_dir, "prices")
    model = model_load(spark, save_quick_model(data))
    quarantine_table = get_output_table(spark, output_dir, "rejected_records")
    handler = ScoreDeliveriesHandler(
        model, data.lookups.materialized(), prices_table, quarantine_table
    )
    backfill(data["drug_deliveries"], handler)
    return prices_table.read()


def stream_fitted_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update imputation values, category codes and term weights as labeled drugs arrive."""
    data = DataFolder(spark, data_dir)
    state = IncrementalFeatureState(
        data.lookups.materialized(), _create_scratch_table(spark, "state")
    )
    backfill(data["drugs_train"], state)
    return state.read()


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered records per week with a category that is missing or unseen in training."""
    data = DataFolder(spark, data_dir)
    weekly_table = _create_scratch_table(spark, "weekly")
    backfill(
        data["drug_deliveries"], CategoryMonitor(data.fit_dictionary(), weekly_table)
    )
    return weekly_table.read()


def _create_scratch_table(spark: SparkSession, label: str) -> StoredTable:
    return StoredTable(spark, create_scratch_dir(spark, label))
