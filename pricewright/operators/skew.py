"""Hot key detection, salting and repartitioning to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import typed_literal

# Maximum size of a hot key's salt bucket, as a fraction of an average partition.
_SALT_BUCKET_SHARE = 0.25
# Keys are counted in chunks of _RUN_ROWS rows. Each chunk emits only its most frequent keys:
# _KEYS_PER_PIECE per salt bucket, with a minimum of _LEAST_RUN_KEYS.
_RUN_ROWS = 2**21
_KEYS_PER_PIECE = 8
_LEAST_RUN_KEYS = 2**15
# Minimum compressed input size that justifies the overhead of a task.
_MIN_TASK_BYTES = 2**19
# Larger Parquet input has several row groups, which Spark already reads in parallel.
_MAX_REPARTITION_BYTES = 2**28


def compute_salt_factor(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> Column | None:
    """Return the number of salt buckets for each row's key, or ``None`` if no key is hot.

    All keys are counted in one pass that reads only the key columns. Rare keys are not shuffled,
    so a count can be low by up to an eighth of a bucket. Every key whose count exceeds the bucket
    size is salted; there cannot be more such keys than buckets in the whole table.
    """
    key_hash = F.xxhash64(*keys)
    num_buckets = math.ceil(num_partitions / _SALT_BUCKET_SHARE)
    counts = _count_frequent_hashes(
        rows.select(key_hash), max(_LEAST_RUN_KEYS, _KEYS_PER_PIECE * num_buckets)
    )
    top_counts = dict(counts.orderBy(F.desc("count"), "hash").take(num_buckets + 1))
    bucket_size = max(1.0, top_counts.pop(None, 0) / num_buckets)
    salt_factors = {
        hash_value: math.ceil(n / bucket_size)
        for hash_value, n in top_counts.items()
        if n > bucket_size
    }
    if not salt_factors:
        return None
    hot_hashes = typed_literal(list(salt_factors), "array<bigint>")
    lookup = F.map_from_arrays(
        hot_hashes, typed_literal(list(salt_factors.values()), "array<int>")
    )
    # Map lookup is a linear scan, so rule out non-hot keys with a hash set check first.
    return F.when(key_hash.isin(list(salt_factors)), lookup[key_hash]).otherwise(1)


def _count_frequent_hashes(hashes_df: DataFrame, top_k: int) -> DataFrame:
    """Sum the counts of each chunk's ``top_k`` hashes. The null hash holds the total row count."""

    def count_chunk(chunk: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        unique_hashes, counts = np.unique(np.concatenate(chunk), return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[:top_k]
        yield pa.record_batch(
            {"hash": unique_hashes[top_indices], "count": counts[top_indices]}
        )
        yield pa.record_batch(
            {"hash": pa.nulls(1, pa.int64()), "count": [counts.sum()]}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, n_rows = [], 0
        for batch in batches:
            chunk.append(batch[0].to_numpy())
            n_rows += len(batch)
            if n_rows >= _RUN_ROWS:
                yield from count_chunk(chunk)
                chunk, n_rows = [], 0
        if n_rows:
            yield from count_chunk(chunk)

    partial_counts = hashes_df.toDF("hash").mapInArrow(
        count_partition, "hash bigint, count bigint"
    )
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


def compute_salt(rows: DataFrame, salt_factor: Column) -> Column:
    """Return the salt value for each row.

    The salt depends on row position rather than content, so it spreads identical rows. It must
    also be deterministic across task retries. A file scan has a stable row order, so its rows are
    salted round-robin; after a shuffle only the partition ID is deterministic.
    """
    position = (
        F.monotonically_increasing_id()
        if is_file_scan(rows)
        else F.spark_partition_id()
    )
    return F.pmod(position, salt_factor).cast("int")


def is_file_scan(rows: DataFrame) -> bool:
    node = _get_optimized_plan(rows)
    while node.nodeName() in ("Project", "Filter", "Generate"):
        node = node.child()
    return node.nodeName() == "LogicalRelation" and bool(rows.inputFiles())


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for ``rows``. For a scan, it is based on file size."""
    return int(str(_get_optimized_plan(rows).stats().sizeInBytes()))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave cores idle, ahead of expensive per-row work.

    Only a scan of a few small files is shuffled; a large table is returned unchanged.
    """
    n_bytes = estimate_size_bytes(scan_df)
    if n_bytes > _MAX_REPARTITION_BYTES:
        return scan_df
    num_partitions = min(
        scan_df.sparkSession.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES
    )
    return (
        scan_df.repartition(num_partitions)
        if num_partitions > max(1, len(scan_df.inputFiles()))
        else scan_df
    )
