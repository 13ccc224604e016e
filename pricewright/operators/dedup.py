"""Row deduplication. All comparisons are null-safe: nulls are treated as equal."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.skew import compute_salt_factor, get_shuffle_partitions

# Approximate maximum rows per task, since a task holds all of its distinct rows in memory.
_TASK_ROWS = 2**17


def dedup_subset(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``keys``, adding the number of input rows per key as ``n_copies``.

    Non-key columns come from the first row by ``order_by``, with ties broken by their own values,
    so the result does not depend on row order. Duplicates are combined map-side before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    n_copies = F.count("*").alias("n_copies")
    if not value_cols:
        return rows.groupBy(*keys).agg(n_copies)
    first_row = F.min(F.struct(*dict.fromkeys([*order_by, *value_cols]))).alias(
        "_first"
    )
    first_values = (F.col("_first")[name].alias(name) for name in value_cols)
    return (
        rows.groupBy(*keys)
        .agg(first_row, n_copies)
        .select(*keys, *first_values, "n_copies")
    )


def dedup_large(rows: DataFrame, partition_col: str) -> DataFrame:
    """Apply ``dedup_subset`` on all columns, keeping task size bounded as the table grows.

    Map-side aggregation would hold all distinct rows of a scan task in memory. Rows are therefore
    first repartitioned by the string column ``partition_col``, except for those with hot keys.
    """
    num_partitions = max(
        get_shuffle_partitions(rows), math.ceil(rows.count() / _TASK_ROWS)
    )
    salt_factor = compute_salt_factor(rows, [partition_col], num_partitions)
    if salt_factor is None:
        return dedup_subset(
            rows.repartition(num_partitions, partition_col), rows.columns
        )
    regular_df = rows.filter(salt_factor == 1).repartition(
        num_partitions, partition_col
    )
    hot_df = rows.filter(salt_factor > 1)
    return dedup_subset(regular_df, rows.columns).union(
        dedup_subset(hot_df, rows.columns)
    )


def find_new_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` that are not in the much larger table ``existing_df``.

    ``existing_df`` is prefiltered by row hash, so it is scanned but not shuffled as long as Spark
    can broadcast eight bytes per input row. A full-row comparison then rules out hash collisions.
    """
    row_hash = F.xxhash64(*rows.columns).alias("_fingerprint")
    incoming_hashes = rows.select(row_hash).distinct()
    candidates = existing_df.select("*", row_hash).join(
        incoming_hashes, "_fingerprint", "left_semi"
    )
    return (
        rows.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*rows.columns)
        .agg(F.count("_fingerprint").alias("_n_stored"))
        .filter(F.col("_n_stored") == 0)
        .drop("_n_stored")
    )
