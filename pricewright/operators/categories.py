"""Value counts, modes and dictionary encoding for categorical columns.

Values are compared exactly and sorted by code point. Everything derives from ``category_counts``,
whose output can be summed across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.ranking import add_group_row_numbers
from pricewright.operators.statistics import cast_columns
from pricewright.sources.tables import create_small_table

# Placeholder for any value not seen during training.
UNKNOWN = "<unknown>"
CATEGORY_KEY = ("column_name", "category")


def stack_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``category``, retaining the ``keep`` columns."""
    if not columns:
        null_cols = (F.lit(None).cast("string").alias(name) for name in CATEGORY_KEY)
        return df.select(*keep, *null_cols).filter(F.lit(False))
    return cast_columns(df, columns, "string").unpivot(
        list(keep), list(columns), *CATEGORY_KEY
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and ``category``, including the null category."""
    return (
        stack_categories(df, columns)
        .groupBy(*CATEGORY_KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def compute_column_modes(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null mode, or ``UNKNOWN`` if none. Ties go to the smallest value."""
    is_not_null = F.isnotnull("category")
    sort_key = F.when(
        is_not_null, F.struct((-F.col("n_rows")).alias("rarity"), "category", "n_rows")
    )
    return (
        _add_unknown_category(counts, columns)
        .groupBy("column_name")
        .agg(
            F.min(sort_key).alias("mode"),
            F.sum(F.when(is_not_null, 0).otherwise(F.col("n_rows"))).alias("n_missing"),
        )
        .select(
            "column_name",
            F.col("mode.category").alias("mode_value"),
            F.col("mode.n_rows").alias("n_mode"),
            "n_missing",
        )
    )


def build_category_dictionary(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each column's non-null values and ``UNKNOWN`` a 0-based ``code`` in sorted order."""
    entries = (
        _add_unknown_category(counts.filter(F.isnotnull("category")), columns)
        .groupBy(*CATEGORY_KEY)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    indexed_df = add_group_row_numbers(entries, "column_name", "category", "code")
    return indexed_df.select(*CATEGORY_KEY, F.col("code").cast("int"), "n_rows")


def _add_unknown_category(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    unknown_rows = [(name, UNKNOWN, 0) for name in columns]
    schema = "column_name string, category string, n_rows bigint"
    return counts.unionByName(
        create_small_table(counts.sparkSession, unknown_rows, schema)
    )
