"""Shared query inputs: source tables, prepared rows and fitted feature state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from pricewright.drugs import CATEGORICAL_FEATURES, DRUG_SPEC
from pricewright.features.components import TextComponents, pca_fit
from pricewright.features.tfidf import build_corpus, count_documents, tfidf_fit
from pricewright.operators.categories import category_counts, build_category_dictionary
from pricewright.operators.skew import repartition_small_scan, estimate_size_bytes
from pricewright.plans.csv_inputs import CsvInputs
from pricewright.plans.prepare import (
    LookupTables,
    prepare_in_slices,
    scoring_rows,
    training_rows,
    training_slices,
)
from pricewright.session import run_together
from pricewright.sources.csv_files import write_csv
from pricewright.sources.stored_table import StoredTable
from pricewright.sources.tables import read_table
from pricewright.workspace import materialize, materialize_slices, create_scratch_dir

RAW_TABLES = ("drugs_train", "drugs_test", "packaging", "ingredients")
# Uncompressed CSV is several times larger than Parquet, so tables above this size are compressed.
MAX_PLAIN_EXPORT_BYTES = 2**25


def get_output_table(
    spark: SparkSession, output_dir: str | None, name: str
) -> StoredTable:
    """Return the table at ``<output_dir>/<name>``.

    Without ``output_dir``, the table is temporary and lasts until the application ends.
    """
    return StoredTable(
        spark, f"{output_dir or create_scratch_dir(spark, 'output')}/{name}"
    )


@dataclass
class DataFolder:
    """A directory with one ``<name>.parquet`` per table, accessed as ``data["name"]``."""

    spark: SparkSession
    path: str
    _preparing: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    @property
    def lookups(self) -> LookupTables:
        """The lookup tables, built only once even under concurrent access."""
        with self._preparing:
            return self._lookups

    @cached_property
    def _lookups(self) -> LookupTables:
        return LookupTables.from_raw(self["packaging"], self["ingredients"])

    @cached_property
    def training(self) -> DataFrame:
        return training_rows(repartition_small_scan(self["drugs_train"]), self.lookups)

    @cached_property
    def training_slices(self) -> list[DataFrame]:
        return training_slices(
            repartition_small_scan(self["drugs_train"]), self.lookups
        )

    @cached_property
    def scoring(self) -> DataFrame:
        return scoring_rows(repartition_small_scan(self["drugs_test"]), self.lookups)

    @cached_property
    def training_texts(self) -> DataFrame:
        return self.stored_training(DRUG_SPEC.texts)

    def stored_training(self, columns: Sequence[str]) -> DataFrame:
        """Materialize the given training columns so that repeated reads do not rerun the joins."""
        slices = [slice_df.select(*columns) for slice_df in self.training_slices]
        return materialize_slices(slices, "training-rows")

    def stored_scoring(self, columns: Sequence[str]) -> DataFrame:
        slices = prepare_in_slices(
            scoring_rows, repartition_small_scan(self["drugs_test"]), self.lookups
        )
        return materialize_slices(
            [slice_df.select(*columns) for slice_df in slices], "scoring-rows"
        )

    def fit_dictionary(self) -> DataFrame:
        counts_df = materialize(
            category_counts(self.training, CATEGORICAL_FEATURES), "category-counts"
        )
        return build_category_dictionary(counts_df, CATEGORICAL_FEATURES)

    def fit_vocabulary(
        self, columns: Sequence[str] = DRUG_SPEC.texts, **pruning_options: int
    ) -> DataFrame:
        slices = self.training_slices
        training_df = slices[0] if len(slices) == 1 else self.stored_training(columns)
        corpus = build_corpus(training_df, columns).drop("text_value")
        corpus = materialize(corpus, "corpus", release_shuffles=True)
        return tfidf_fit(corpus, count_documents(corpus), **pruning_options)

    def fit_components(self) -> list[TextComponents]:
        fit_tasks = [
            partial(pca_fit, self.training_texts, column) for column in DRUG_SPEC.texts
        ]
        return run_together(self.spark, fit_tasks)

    def export_csv(self, name: str) -> str:
        """Export a table as CSV files with headers and return their directory."""
        path = f"{create_scratch_dir(self.spark, 'export')}/{name}.csv"
        is_large = estimate_size_bytes(self[name]) > MAX_PLAIN_EXPORT_BYTES
        write_csv(
            repartition_small_scan(self[name]), path, "gzip" if is_large else None
        )
        return path

    def csv_inputs(self, drugs_table: str) -> CsvInputs:
        """Export a drug table and both lookup tables as CSV inputs for a job."""
        export_tasks = [
            partial(self.export_csv, name)
            for name in (drugs_table, "packaging", "ingredients")
        ]
        return CsvInputs(*run_together(self.spark, export_tasks))
