"""Skew-aware equi-joins that stay balanced when one key accounts for a large share of the rows.

In the ``join_text_*`` functions and ``inner_join_on_key``, either side may have duplicate or hot
keys. Non-key columns present on both sides are suffixed with ``_x`` (left) and ``_y`` (right).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions import normalize_text
from pricewright.operators.skew import (
    compute_salt_factor,
    estimate_size_bytes,
    compute_salt,
    get_shuffle_partitions,
)
from pricewright.session import limit_codegen_method_size
from pricewright.workspace import create_scratch_dir, eager_shuffle_cleanup

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_PARTITIONED_TABLE_PREFIX = "partitions_table"
_PARTITION_BYTES = 2**23
# Approximate maximum rows per task, since a task sorts its partition of both sides in memory.
_TASK_ROWS = 2**19


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def write_bucketed_table(rows: DataFrame, key: str) -> DataFrame:
    """Write ``rows`` bucketed by ``key``, so that joins on that key shuffle only the other side."""
    spark = rows.sparkSession
    table_name = f"pricewright_{uuid.uuid4().hex}"
    num_buckets = max(
        get_shuffle_partitions(rows),
        math.ceil(estimate_size_bytes(rows) / _PARTITION_BYTES),
    )
    writer = rows.hint("rebalance", num_buckets, key).write.bucketBy(num_buckets, key)
    with limit_codegen_method_size(spark), eager_shuffle_cleanup(spark):
        writer.saveAsTable(
            table_name, "parquet", path=f"{create_scratch_dir(spark, 'lookup')}/table"
        )
    bucketed_df = spark.table(table_name).withMetadata(
        key, {_PARTITIONED_TABLE_PREFIX: True}
    )
    # Bucketing requires a catalog table. The files and the DataFrame stay valid after the drop.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_like: DataFrame | None = None,
    many_partners: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` without sending a hot key to a single task.

    A small enough right side is broadcast, which makes skew irrelevant. Otherwise hot keys on the
    left are salted, and the matching right rows are replicated for every salt value.
    With ``many_partners``, an inner or left join also salts keys that are hot on the right, and
    uses more than the session's shuffle partitions when the row count requires it.
    If ``left`` is expensive to recompute, pass a cheaper table with similar keys as ``left_like``.
    If the right side comes from ``write_bucketed_table``, only its hot-key rows are shuffled.
    """
    if how not in _JOIN_TYPES or (many_partners and how not in ("inner", "left")):
        raise ValueError(f"a {how} join cannot be balanced in this way")
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)

    num_partitions = get_shuffle_partitions(left)
    left_stats_source = left if left_like is None else left_like
    is_bucketed = all(
        _PARTITIONED_TABLE_PREFIX in field.metadata
        for field in right.select(*keys).schema
    )
    if many_partners:
        right = right.filter(reduce(and_, map(F.isnotnull, keys)))
        if not is_bucketed:
            num_partitions = max(
                num_partitions,
                math.ceil((left_stats_source.count() + right.count()) / _TASK_ROWS),
            )
    left_salt_factor = compute_salt_factor(left_stats_source, keys, num_partitions)
    right_salt_factor = (
        compute_salt_factor(right, keys, num_partitions) if many_partners else None
    )
    if many_partners:
        # The planner estimates every string at 20 bytes. After pruning a wide table to a long
        # string key, it would size millions of keys at a few MB and collect them to the driver.
        right = right.hint("merge")
    salt_factors = left_salt_factor, right_salt_factor
    hot_key_conditions = [factor > 1 for factor in salt_factors if factor is not None]
    if hot_key_conditions and is_bucketed:
        is_hot = reduce(or_, hot_key_conditions)
        hot_joined_df = _salted_join(
            left.filter(is_hot),
            right.filter(is_hot),
            keys,
            how,
            num_partitions,
            *salt_factors,
        )
        return left.filter(~is_hot).join(right, list(keys), how).union(hot_joined_df)
    return _salted_join(left, right, keys, how, num_partitions, *salt_factors)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int,
    left_salt_factor: Column | None,
    right_salt_factor: Column | None,
) -> DataFrame:
    salt_cols = []
    if left_salt_factor is not None:
        salt_cols.append("_left_piece")
        left, right = _add_salt_columns(left, right, left_salt_factor, salt_cols[-1])
    if right_salt_factor is not None:
        salt_cols.append("_right_piece")
        right, left = _add_salt_columns(right, left, right_salt_factor, salt_cols[-1])
    if num_partitions > get_shuffle_partitions(left):
        left, right = (
            side.repartition(num_partitions, *keys, *salt_cols)
            for side in (left, right)
        )
    if right_salt_factor is None:
        return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)
    joined_df = left.join(
        right.withColumn("_matched", F.lit(True)), [*keys, *salt_cols], how
    )
    # A key that is hot on the right always has matches, so drop the unmatched rows that an empty
    # salt bucket produces.
    return joined_df.filter(F.col("_matched") | (right_salt_factor == 1)).drop(
        "_matched", *salt_cols
    )


def _add_salt_columns(
    skewed_df: DataFrame, other_df: DataFrame, salt_factor: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    all_salts = F.explode(F.sequence(F.lit(0), salt_factor - 1))
    return skewed_df.withColumn(
        name, compute_salt(skewed_df, salt_factor)
    ), other_df.withColumn(name, all_salts)


def with_text_key(rows: DataFrame, text_column: str, key: str) -> DataFrame:
    """Drop rows with a null ``text_column`` and add its normalised form as the join key ``key``."""
    # With a nullable key, Spark would add a null check before the join and normalise twice.
    normalized = F.coalesce(normalize_text(text_column), F.lit(""))
    return rows.filter(F.isnotnull(text_column)).withColumn(key, normalized)


def join_text_inner(
    left: DataFrame, right: DataFrame, text_column: str, key: str
) -> DataFrame:
    """Inner join ``text_column`` to the normalised ``right[key]``, ignoring case and spacing."""
    return _join_on_key(with_text_key(left, text_column, key), right, key, "inner")


def join_text_left(
    left: DataFrame, right: DataFrame, text_column: str, key: str
) -> DataFrame:
    """Join like ``join_text_inner``, but keep left rows whose text is null or unmatched."""
    return _join_on_key(
        left.withColumn(key, normalize_text(text_column)), right, key, "left"
    )


def inner_join_on_key(
    left: DataFrame, right: DataFrame, key: str, left_like: DataFrame | None = None
) -> DataFrame:
    """Inner join on an exact match of ``key``."""
    return _join_on_key(left, right, key, "inner", left_like)


def _join_on_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_like: DataFrame | None = None,
) -> DataFrame:
    left_cols, right_cols = (
        {name.lower() for name in side.columns} for side in (left, right)
    )
    overlapping_cols = left_cols & right_cols - {key.lower()}

    def add_suffix(side: DataFrame, suffix: str) -> DataFrame:
        return side.withColumnsRenamed(
            {
                name: name + suffix
                for name in side.columns
                if name.lower() in overlapping_cols
            }
        )

    left, right = add_suffix(left, "_x"), add_suffix(right, "_y")
    return skew_aware_join(left, right, [key], how, left_like, many_partners=True)
