"""Streaming aggregations for feature state and weekly counts of missing or unseen categories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.drugs import CATEGORICAL_FEATURES, DRUG_SPEC, UNLABELED_DRUG_COLUMNS
from pricewright.features.reports import build_state_report
from pricewright.features.tfidf import build_corpus, idf, compute_term_frequencies
from pricewright.functions import DateOptions
from pricewright.operators.categories import (
    CATEGORY_KEY,
    category_counts,
    build_category_dictionary,
    compute_column_modes,
    stack_categories,
)
from pricewright.operators.statistics import describe_columns
from pricewright.plans.prepare import LookupTables, training_rows
from pricewright.session import limit_codegen_method_size
from pricewright.sources.deliveries import SENT_AT, scan_deliveries
from pricewright.sources.stored_table import StoredTable
from pricewright.sources.tables import union_all
from pricewright.workspace import ScratchSpace


@dataclass(frozen=True)
class IncrementalFeatureState:
    """Incrementally updates imputation values, category codes and IDF weights from labeled drugs.

    ``totals`` stores counts and sums, which are additive across batches, so earlier records are
    never reprocessed. Means, modes, codes and IDF values are derived from these aggregates alone.
    """

    lookups: LookupTables
    totals: StoredTable
    dates: DateOptions = DateOptions()

    def __call__(self, drugs: DataFrame, batch_id: int) -> None:
        if self.totals.has_batch(batch_id):
            return
        with (
            limit_codegen_method_size(drugs.sparkSession),
            self.lookups.for_batch(drugs) as lookups,
            ScratchSpace(drugs.sparkSession, "rows", release_shuffles=True) as scratch,
        ):
            training_df = training_rows(drugs, lookups, self.dates).select(
                *DRUG_SPEC.inputs
            )
            self._add(scratch.table(training_df), batch_id)

    def _add(self, df: DataFrame, batch_id: int) -> None:
        numeric_stats = describe_columns(
            df, DRUG_SPEC.numeric, n="count({0})", total="sum({0})"
        )
        terms = compute_term_frequencies(build_corpus(df, DRUG_SPEC.texts))
        blank, zero = F.lit(""), F.lit(0.0)
        aggregates = [
            df.select(F.lit("rows"), blank, blank, F.count("*"), zero),
            numeric_stats.select(F.lit("number"), "feature_name", blank, "n", "total"),
            category_counts(df, CATEGORICAL_FEATURES).select(
                F.lit("category"), *CATEGORY_KEY, "n_rows", zero
            ),
            terms.select(F.lit("term"), "text_column", "term", "doc_freq", zero),
        ]
        batch_totals = union_all(
            agg_df.toDF("kind", "column_name", "entry", "n", "total")
            for agg_df in aggregates
        )
        _accumulate_totals(
            self.totals, batch_totals, ["kind", "column_name", "entry"], batch_id
        )

    def read(self) -> DataFrame:
        """Return the feature state, equivalent to a batch fit on all drugs processed so far."""
        totals = self.totals.read()

        def select_kind(kind: str, *columns: str) -> DataFrame:
            return (
                totals.filter(F.col("kind") == kind)
                .drop("kind")
                .toDF(*columns, "total")
            )

        n_documents = select_kind("rows", "column_name", "entry", "n").first().n
        mean = F.coalesce(F.try_divide("total", "n"), F.lit(0.0))
        counts = select_kind("category", *CATEGORY_KEY, "n_rows").drop("total")
        terms = select_kind("term", "text_column", "term", "doc_freq")
        return build_state_report(
            select_kind("number", "feature_name", "entry", "n").withColumn(
                "mean_value", mean
            ),
            compute_column_modes(counts, CATEGORICAL_FEATURES),
            build_category_dictionary(counts, CATEGORICAL_FEATURES),
            [terms.withColumn("idf", idf(n_documents))],
        )


@dataclass(frozen=True)
class CategoryMonitor:
    """Counts records with missing or unseen categories, grouped by the week the file was sent."""

    dictionary: DataFrame
    weekly: StoredTable

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        if self.weekly.has_batch(batch_id):
            return
        sent_date = F.col(SENT_AT).cast("date")
        records = scan_deliveries(deliveries, UNLABELED_DRUG_COLUMNS).rows
        with_week = records.withColumn(
            "week_start", F.date_sub(sent_date, F.weekday(sent_date))
        )
        n_records = F.col("count")
        is_missing = F.isnull("category")
        # Pre-aggregate so the join sees one row per week and value, even for skewed categories.
        batch_totals = (
            stack_categories(with_week, CATEGORICAL_FEATURES, keep=["week_start"])
            .groupBy("week_start", *CATEGORY_KEY)
            .count()
            .join(self.dictionary, list(CATEGORY_KEY), "left")
            .select(
                "week_start",
                "column_name",
                n_records.alias("n_records"),
                F.when(is_missing, n_records).otherwise(0).alias("n_missing"),
                F.when(~is_missing & F.isnull("code"), n_records)
                .otherwise(0)
                .alias("n_unseen"),
            )
        )
        _accumulate_totals(
            self.weekly, batch_totals, ["week_start", "column_name"], batch_id
        )


def _accumulate_totals(
    table: StoredTable, batch_totals: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Merge ``batch_totals`` into the stored totals, summing each non-key column by ``keys``."""
    combined = (
        batch_totals.unionByName(table.read()) if table.exists() else batch_totals
    )
    sums = [
        F.sum(name).alias(name) for name in batch_totals.columns if name not in keys
    ]
    table.replace(combined.groupBy(*keys).agg(*sums), batch_id)
