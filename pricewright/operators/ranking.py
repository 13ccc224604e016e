"""Distributed row numbering for large tables, and best-fold selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import typed_literal
from pricewright.workspace import materialize


def add_group_row_numbers(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group, ordered by its unique ``order_col`` values.

    ``group_col`` must be a low-cardinality string column. A window would sort a whole group in one
    task; range partitioning sorts in parallel, and only per-partition row counts are collected.
    """
    sorted_df = materialize(
        df.repartitionByRange(group_col, order_col)
        .sortWithinPartitions(group_col, order_col)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_place": _row_index_in_partition()}
        ),
        "sorted",
    )
    partition_counts = sorted_df.groupBy("_slice", group_col).count().collect()
    offset = 0
    partition_offsets = []
    group_offsets = {}
    for partition_id, group_name, n_rows in sorted(partition_counts):
        partition_offsets += [offset] * (partition_id + 1 - len(partition_offsets))
        group_offsets.setdefault(group_name, offset)
        offset += n_rows
    global_index = typed_literal(partition_offsets, "array<bigint>")[
        F.col("_slice")
    ] + F.col("_place")
    row_number = (
        global_index
        - typed_literal(group_offsets, "map<string,bigint>")[F.col(group_col)]
    )
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def _row_index_in_partition() -> Column:
    """Extract the per-partition row index: the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def flag_best_fold(fold_scores: DataFrame) -> DataFrame:
    """Add ``is_best``, marking the lowest non-null ``mape``. Ties go to the earliest fold."""
    scores = materialize(fold_scores, "fold-scores")
    best = (
        scores.filter(F.isnotnull("mape")).orderBy("mape", "repeat_no", "fold").first()
    )
    if best is None:
        return scores.withColumn("is_best", F.lit(False))
    is_best = (F.col("repeat_no") == best.repeat_no) & (F.col("fold") == best.fold)
    return scores.withColumn("is_best", is_best)
