"""Missing-value imputation and label encoding."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import typed_literal
from pricewright.operators.categories import (
    UNKNOWN,
    category_counts,
    build_category_dictionary,
    compute_column_modes,
)
from pricewright.operators.joins import skew_aware_join
from pricewright.operators.statistics import (
    cast_to_doubles,
    cast_columns,
    compute_column_means,
)
from pricewright.session import run_together
from pricewright.sources.folders import Folder
from pricewright.workspace import materialize

# A column's dictionary up to this size is inlined as a map literal to avoid a join.
MAX_INLINE_BYTES = 2**16
_BYTES_PER_ENTRY = 64
_DICTIONARY_SCHEMA = "column_name string, category string, code int, n_rows bigint"


@dataclass(frozen=True)
class TabularState:
    """Fitted imputation values and label encodings for the numeric and categorical columns.

    ``dictionary`` has a row per value of each categorical column, so it stays a DataFrame and is
    joined. Columns with a small enough dictionary also have their entries in ``inline_codes``.
    """

    means: dict[str, float]
    modes: dict[str, str]
    unknown_codes: dict[str, int]
    inline_codes: dict[str, dict[str, int]]
    dictionary: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, numeric: Sequence[str], categories: Sequence[str]
    ) -> TabularState:
        counts_df = materialize(category_counts(rows, categories), "category-counts")

        def fit_means() -> dict[str, float]:
            if not numeric:
                return {}
            return dict(
                compute_column_means(rows, numeric)
                .select("feature_name", "mean_value")
                .collect()
            )

        def fit_modes() -> dict[str, str]:
            modes_df = compute_column_modes(counts_df, categories).select(
                "column_name", "mode_value"
            )
            return dict(sorted(modes_df.collect()))

        means, modes, codes = run_together(
            rows.sparkSession,
            [fit_means, fit_modes, lambda: _fit_category_codes(counts_df, categories)],
        )
        return cls(means, modes, *codes)

    def impute(self, rows: DataFrame, only: Collection[str] | None = None) -> DataFrame:
        """Impute numeric columns with their training mean and categorical ones with their mode."""
        for dtype, statistics in (("double", self.means), ("string", self.modes)):
            fill_values = {
                name: value
                for name, value in statistics.items()
                if only is None or name in only
            }
            if fill_values:
                rows = cast_columns(rows, list(fill_values), dtype).fillna(fill_values)
        return rows

    def mask_unseen(self, imputed_df: DataFrame) -> DataFrame:
        """Replace categories not seen during training with ``UNKNOWN``."""
        df, codes = self._look_up(imputed_df)
        masked_columns = {
            name: F.when(code.isNull(), UNKNOWN).otherwise(F.col(name))
            for name, code in codes.items()
        }
        return df.withColumns(masked_columns).select(imputed_df.columns)

    def label_encode(self, imputed_df: DataFrame) -> DataFrame:
        """Replace each category with its code, using the ``UNKNOWN`` code for unseen values."""
        df, codes = self._look_up(imputed_df)
        encoded_columns = {
            name: F.coalesce(code, F.lit(self.unknown_codes[name]))
            for name, code in codes.items()
        }
        return df.withColumns(encoded_columns).select(imputed_df.columns)

    def fill_and_count(self, rows: DataFrame) -> DataFrame:
        """Impute, then mask unseen categories, adding per-row ``n_filled`` and ``n_masked``."""
        null_flags = [F.isnull(name) for name in (*self.means, *self.modes)]
        counted_df = cast_to_doubles(rows, list(self.means)).withColumn(
            "n_filled", _count_true(null_flags)
        )
        masked_df = self.mask_unseen(
            self.impute(counted_df).withColumn("_filled", F.struct(*self.modes))
        )
        masked_flags = [F.col(name) != F.col("_filled")[name] for name in self.modes]
        return masked_df.withColumn("n_masked", _count_true(masked_flags)).drop(
            "_filled"
        )

    def _look_up(self, imputed_df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return a DataFrame and, over it, each category's code expression (null if unseen)."""
        df, codes = imputed_df, {}
        for i, name in enumerate(self.modes):
            if name in self.inline_codes:
                lookup = typed_literal(self.inline_codes[name], "map<string,int>")
                codes[name] = F.try_element_at(lookup, F.col(name))
            else:
                lookup = self.dictionary.filter(F.col("column_name") == name)
                lookup = lookup.select("category", "code").toDF(name, f"_code_{i}")
                df = skew_aware_join(df, lookup, [name], "left", left_like=imputed_df)
                codes[name] = F.col(f"_code_{i}")
        return df, codes

    def save(self, path: str) -> None:
        self.dictionary.write.parquet(f"{path}/dictionary")
        metadata = {
            name: value for name, value in vars(self).items() if name != "dictionary"
        }
        Folder(self.dictionary.sparkSession, path).write_json("tabular.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TabularState:
        dictionary = spark.read.schema(_DICTIONARY_SCHEMA).parquet(f"{path}/dictionary")
        return cls(
            **Folder(spark, path).read_json("tabular.json"), dictionary=dictionary
        )


def _fit_category_codes(
    counts_df: DataFrame, categories: Sequence[str]
) -> tuple[dict[str, int], dict[str, dict[str, int]], DataFrame]:
    dictionary = build_category_dictionary(counts_df, categories)
    unknown_code = F.max(F.when(F.col("category") == UNKNOWN, F.col("code")))
    estimated_bytes = F.sum(F.octet_length("category") + _BYTES_PER_ENTRY)
    column_stats = (
        dictionary.groupBy("column_name").agg(unknown_code, estimated_bytes).collect()
    )
    inline_codes = {
        name: {} for name, _, n_bytes in column_stats if n_bytes <= MAX_INLINE_BYTES
    }
    entries = dictionary.filter(F.col("column_name").isin(list(inline_codes))).collect()
    # Spark map lookups are linear scans, so put the most frequent values first.
    for entry in sorted(entries, key=lambda entry: (-entry.n_rows, entry.code)):
        inline_codes[entry.column_name][entry.category] = entry.code
    return {name: code for name, code, _ in column_stats}, inline_codes, dictionary


def _count_true(conditions: Sequence[Column]) -> Column:
    return F.size(F.array_remove(F.array(F.lit(False), *conditions), False))
