"""Multi-column statistics, each computed in a single pass over the table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pricewright.functions.columns import quoted
from pricewright.sources.tables import create_small_table

# A KLL sketch of this size has a rank error below 0.04%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14
# Per-partition sketches are merged in two stages: first into this many groups, then into one.
_MERGE_GROUPS = 256


def describe_columns(
    df: DataFrame,
    columns: Sequence[str],
    label: str = "feature_name",
    **aggregates: str,
) -> DataFrame:
    """Return one row per column, with its name under ``label`` and the named ``aggregates``.

    Each aggregate is a SQL expression template in which ``{0}`` is the column placeholder.
    """

    def build_struct_sql(column: str) -> str:
        fields = (
            f"{sql.format(quoted(column))} AS {name}"
            for name, sql in aggregates.items()
        )
        return f"struct({', '.join(fields)})"

    stats = F.expr(f"array({', '.join(map(build_struct_sql, columns))})")
    stats_df = df.agg(F.map_from_arrays(F.lit(list(columns)), stats).alias("figures"))
    return stats_df.select(F.explode_outer("figures").alias(label, "of")).select(
        label, "of.*"
    )


def cast_columns(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Cast ``columns`` to the SQL type ``data_type``."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.col(name).cast(data_type)
            for name in columns
            if dtypes[name] != data_type
        }
    )


def cast_to_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and replace NaN with null."""
    return cast_columns(df, columns, "double").replace(math.nan, None, list(columns))


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mean of each column's non-missing values, or 0 if it has none."""
    return describe_columns(
        cast_to_doubles(df, columns),
        columns,
        n_present="count({0})",
        n_missing="count(*) - count({0})",
        mean_value="coalesce(avg({0}), 0)",
    )


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``mean``, population ``stddev`` and ``missing_share`` per column, or null if undefined."""
    return describe_columns(
        cast_to_doubles(df, columns),
        columns,
        mean="avg({0})",
        stddev="stddev_pop({0})",
        missing_share="try_divide(count(*) - count({0}), count(*))",
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per column and ``pct``, with an observed value near that percentile."""
    unpivoted_df = cast_to_doubles(df, columns).unpivot(
        [], list(columns), "feature_name", "value"
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double("sketch", probabilities)
    return (
        _group_for_sketching(unpivoted_df, "feature_name", columns)
        .agg(
            F.count("value").alias("n_present"),
            F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("feature_name")
        .agg(
            F.sum("n_present").alias("n_present"),
            F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("values", F.when(F.col("n_present") > 0, quantiles))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct"))
        .select(
            "feature_name",
            "pct",
            "n_present",
            F.get("values", "at").alias("approx_value"),
        )
    )


def approx_distinct(df: DataFrame, array_exprs: Mapping[str, Column]) -> DataFrame:
    """Compute the exact ``n_values`` and an approximate distinct count per ``column_name``.

    ``array_exprs`` maps each name to the array of strings to count per row. Nulls are ignored.
    """
    # Without the cast, `unpivot` would infer element nullability from the first array alone.
    unpivoted_df = (
        df.select(
            *(
                array.cast("array<string>").alias(name)
                for name, array in array_exprs.items()
            )
        )
        .unpivot([], list(array_exprs), "column_name", "values")
        .select("column_name", F.explode_outer("values").alias("value"))
    )
    # The HLL sketch ignores empty strings, which count as values here, so hash the values first.
    value_hash = F.when(F.isnotnull("value"), F.xxhash64("value"))
    sketches = _group_for_sketching(unpivoted_df, "column_name", list(array_exprs)).agg(
        F.count("value").alias("n_values"),
        F.hll_sketch_agg(value_hash, _SKETCH_BITS).alias("sketch"),
    )
    return sketches.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
    )


def _group_for_sketching(
    unpivoted_df: DataFrame, label: str, names: Sequence[str]
) -> GroupedData:
    """Group for first-stage aggregation, with at least one group per name even on empty input."""
    placeholder_df = create_small_table(
        unpivoted_df.sparkSession, ((name,) for name in names), f"{label} string"
    )
    padded_df = unpivoted_df.unionByName(placeholder_df, allowMissingColumns=True)
    salted_df = padded_df.withColumn(
        "merge_group", F.spark_partition_id() % _MERGE_GROUPS
    )
    return salted_df.groupBy(label, "merge_group")
