"""Upsert drugs and prices from late-arriving, duplicate or corrected files.

Both merges are idempotent and write only the changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.drugs import DRUG_ID, UNLABELED_DRUG_COLUMNS
from pricewright.models.price_model import PriceModel
from pricewright.operators.joins import skew_aware_join
from pricewright.plans.prepare import LookupTables
from pricewright.plans.score import price_drugs
from pricewright.sources.deliveries import DELIVERY_ID, SENT_AT, scan_deliveries
from pricewright.sources.stored_table import StoredTable
from pricewright.workspace import materialize


class DeliveredDrugs:
    """Table of each drug's records from the latest delivery that contains the drug."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, key=DRUG_ID)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Upsert a batch of delivered files and return the rejected files and records.

        Deliveries are ordered by ``sent_at``, with ties going to the higher ``delivery_id``.
        """
        records_df, rejected_df = scan_deliveries(deliveries, UNLABELED_DRUG_COLUMNS)
        records_df = materialize(records_df, "delivered").filter(F.isnotnull(DRUG_ID))
        latest_df = _get_latest_delivery(records_df, "offered")
        if self._table.exists():
            existing_df = skew_aware_join(
                self.read(), latest_df.select(DRUG_ID), [DRUG_ID], "left_semi"
            )
            is_newer = F.isnull("held") | (F.col("offered") > F.col("held"))
            latest_df = latest_df.join(
                _get_latest_delivery(existing_df, "held"), DRUG_ID, "left"
            ).filter(is_newer)
        latest_df = materialize(
            latest_df.select(DRUG_ID, "offered.*"), release_shuffles=True
        )
        updates_df = skew_aware_join(
            records_df, latest_df, latest_df.columns, "left_semi"
        )
        self._table.add(updates_df.select(records_df.columns))
        return rejected_df


class PriceList:
    """Table of one model's predicted prices, with each drug's latest delivery ID."""

    def __init__(
        self, spark: SparkSession, path: str, model: PriceModel, lookups: LookupTables
    ) -> None:
        self._table = StoredTable(spark, path, key=DRUG_ID)
        self._model = model
        self._lookups = lookups

    def read(self) -> DataFrame:
        return self._table.read()

    def start(self, drugs: DataFrame) -> None:
        """Overwrite the table with an initial load of scored ``drugs``, with null delivery IDs."""
        initial_df = drugs.withColumn(DELIVERY_ID, F.lit(None).cast("bigint"))
        self._table.replace(
            price_drugs(initial_df, self._lookups, self._model, [DELIVERY_ID])
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Score only the records in ``updates_df`` and replace all stored rows for those drugs."""
        with self._lookups.for_batch(updates_df) as lookups:
            self._table.add(
                price_drugs(updates_df, lookups, self._model, [DELIVERY_ID])
            )


def _get_latest_delivery(records_df: DataFrame, output_col: str) -> DataFrame:
    return records_df.groupBy(DRUG_ID).agg(
        F.max(F.struct(SENT_AT, DELIVERY_ID)).alias(output_col)
    )
