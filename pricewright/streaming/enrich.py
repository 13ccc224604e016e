"""Append-only streaming handlers for prepared drugs, prices and deduplicated packaging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricewright.drugs import DRUG_ID, PRICE, UNLABELED_DRUG_COLUMNS
from pricewright.functions import DateOptions
from pricewright.models.price_model import PriceModel
from pricewright.operators.dedup import find_new_rows
from pricewright.plans.prepare import LookupTables, dedup_packaging, scoring_rows
from pricewright.plans.score import price_drugs
from pricewright.sources.deliveries import DELIVERY_ID, scan_deliveries
from pricewright.sources.stored_table import StoredTable
from pricewright.workspace import ScratchSpace


@dataclass(frozen=True)
class PrepareDrugsHandler:
    """Cleans incoming drugs, joins them to the static lookups and appends them to ``prepared``."""

    lookups: LookupTables
    prepared: StoredTable
    dates: DateOptions = DateOptions()

    def __call__(self, drugs: DataFrame, batch_id: int) -> None:
        if not self.prepared.has_batch(batch_id):
            with self.lookups.for_batch(drugs) as lookups:
                self.prepared.add(scoring_rows(drugs, lookups, self.dates), batch_id)


@dataclass(frozen=True)
class ScoreDeliveriesHandler:
    """Appends predicted drug prices to ``prices`` and rejected records to ``quarantine``."""

    model: PriceModel
    lookups: LookupTables
    prices: StoredTable
    quarantine: StoredTable

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        records, rejected = scan_deliveries(deliveries, UNLABELED_DRUG_COLUMNS)
        if not self.quarantine.has_batch(batch_id):
            self.quarantine.add(rejected, batch_id)
        if self.prices.has_batch(batch_id):
            return
        with ScratchSpace(deliveries.sparkSession, "delivered") as scratch:
            # Materialize the records, or the joins would re-parse the files on every read.
            records = scratch.table(records)
            with self.lookups.for_batch(records) as lookups:
                scored = price_drugs(records, lookups, self.model, keep=[DELIVERY_ID])
                self.prices.add(scored.select(DELIVERY_ID, DRUG_ID, PRICE), batch_id)


@dataclass(frozen=True)
class CollectPacksHandler:
    """Appends new packaging rows to ``packs``, deduplicating against its full history."""

    packs: StoredTable

    def __call__(self, packaging: DataFrame, batch_id: int) -> None:
        if not self.packs.has_batch(batch_id):
            new_packs = dedup_packaging(packaging).drop("n_copies")
            if self.packs.exists():
                new_packs = find_new_rows(new_packs, self.packs.read())
            self.packs.add(new_packs, batch_id)
