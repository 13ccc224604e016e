"""A large static table, hash-partitioned for efficient lookups of small key sets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.operators.skew import estimate_size_bytes
from pricewright.workspace import create_scratch_dir, eager_shuffle_cleanup

BUCKET_BYTES = 2**26
MAX_BROADCAST_KEY_BYTES = 2**26
# Per-key overhead in a broadcast hash table, excluding the key string itself.
_BYTES_PER_KEY = 48
_BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by the hash bucket of a string ``key``."""

    scan: DataFrame
    key: str
    n_buckets: int

    @classmethod
    def of(cls, scan_df: DataFrame, key: str) -> KeyedTable:
        """Create a table from a file scan, deriving the bucket count from its estimated size."""
        return cls(
            scan_df, key, max(1, math.ceil(estimate_size_bytes(scan_df) / BUCKET_BYTES))
        )

    @cached_property
    def bucketed(self) -> DataFrame:
        """The rows partitioned by bucket, written on first access unless there is only one bucket."""
        spark = self.scan.sparkSession
        df = self.scan.withColumn(_BUCKET_COLUMN, _bucket_id(self.key, self.n_buckets))
        if self.n_buckets == 1:
            return df
        path = f"{create_scratch_dir(spark, 'lookup')}/table"
        with eager_shuffle_cleanup(spark):
            df.hint("rebalance", _BUCKET_COLUMN).write.partitionBy(
                _BUCKET_COLUMN
            ).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def narrowed_to(self, keys_df: DataFrame) -> DataFrame | None:
        """Return the rows whose key appears in ``keys_df``.

        Uses partition pruning and a broadcast semi join to avoid a shuffle. Returns ``None`` if
        the keys are too large to broadcast, in which case the caller should join the full table.
        """
        distinct_keys_df = keys_df.select(self.key).distinct()
        broadcast_size = F.sum(F.octet_length(self.key) + _BYTES_PER_KEY)
        n_bytes, bucket_ids = distinct_keys_df.agg(
            broadcast_size, F.collect_set(_bucket_id(self.key, self.n_buckets))
        ).first()
        if (n_bytes or 0) > MAX_BROADCAST_KEY_BYTES:
            return None
        pruned_df = self.bucketed.filter(F.col(_BUCKET_COLUMN).isin(bucket_ids)).drop(
            _BUCKET_COLUMN
        )
        return pruned_df.withMetadata(self.key, {}).join(
            F.broadcast(distinct_keys_df), self.key, "left_semi"
        )


def can_broadcast_keys(keys_df: DataFrame) -> bool:
    """Check whether ``keys_df`` may be small enough to broadcast, assuming one key per row."""
    return keys_df.count() * _BYTES_PER_KEY <= MAX_BROADCAST_KEY_BYTES


def _bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(n_buckets))
