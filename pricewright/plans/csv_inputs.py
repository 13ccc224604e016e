"""The three CSV inputs of a training or scoring run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.drugs import INGREDIENT_COLUMNS, PACKAGING_COLUMNS
from pricewright.operators.skew import repartition_small_scan
from pricewright.plans.prepare import LookupTables
from pricewright.session import run_together
from pricewright.sources.csv_files import csv_scan
from pricewright.sources.tables import union_all


@dataclass(frozen=True)
class CsvInputs:
    """Paths to CSV files with header rows, or to directories of such files."""

    drugs: str
    packaging: str
    ingredients: str

    def read(
        self, spark: SparkSession, drug_columns: Mapping[str, str]
    ) -> tuple[DataFrame, LookupTables, DataFrame]:
        """Return the drugs, their lookup tables, and the rejected records from all three inputs."""
        inputs = [
            (self.drugs, drug_columns),
            (self.packaging, PACKAGING_COLUMNS),
            (self.ingredients, INGREDIENT_COLUMNS),
        ]
        jobs = [
            partial(csv_scan, spark, path, column_types)
            for path, column_types in inputs
        ]
        scans = run_together(spark, jobs)
        drugs, packaging, ingredients = (scan.rows for scan in scans)
        rejected = union_all(scan.rejected for scan in scans)
        return (
            repartition_small_scan(drugs),
            LookupTables.from_raw(packaging, ingredients),
            rejected,
        )
