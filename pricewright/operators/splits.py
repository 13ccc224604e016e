"""Deterministic, exact-size splits that keep all rows with the same key together.

Keys are ordered pseudo-randomly by the MD5 digest of ``<seed>:<key>``, and splits are ranges in
that order. Finding the boundaries takes two or three counting passes over the key column. After
that a row's split depends only on its key, so only keys are ever shuffled, never full rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 120
# Cross-validation repeat r uses this seed plus r, independently of the holdout seed.
FIRST_FOLD_SEED = 42

SPLIT_COLUMN = "split_name"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

_DIGITS_PER_PASS = 3
_BUCKETS_PER_PASS = 16**_DIGITS_PER_PASS


def holdout_split(
    rows: DataFrame, key: str, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Assign a ``test_size`` fraction of keys, rounded up, to ``test``; the rest to ``train``."""
    shuffled_keys = _ShuffledKeys(rows, key, seed)
    return shuffled_keys.parts(
        [TEST, TRAIN], [_fraction_to_count(shuffled_keys.n_keys, test_size)]
    )


def validation_split(
    rows: DataFrame, key: str, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Split like ``holdout_split``, then move the same fraction of train keys to ``validation``."""
    shuffled_keys = _ShuffledKeys(rows, key, seed)
    n_test = _fraction_to_count(shuffled_keys.n_keys, test_size)
    return shuffled_keys.parts(
        [TEST, VALIDATION, TRAIN],
        [n_test, _fraction_to_count(shuffled_keys.n_keys - n_test, test_size)],
    )


def compute_fold_number(
    rows: DataFrame, key: str, folds: int = 5, repeat_no: int = 0
) -> Column:
    """Return each row's validation fold. If keys divide unevenly, the first folds get one extra."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")
    shuffled_keys = _ShuffledKeys(rows, key, FIRST_FOLD_SEED + repeat_no)
    fold_size, remainder = divmod(shuffled_keys.n_keys, folds)
    return shuffled_keys.parts(
        range(folds), [fold_size + (fold < remainder) for fold in range(folds - 1)]
    )


def kfold_assign(
    rows: DataFrame, key: str, folds: int = 5, repeats: int = 1
) -> DataFrame:
    """Return each row once per ``repeat_no``, with its validation ``fold``."""
    fold_numbers = F.array(
        *(
            compute_fold_number(rows, key, folds, repeat_no)
            for repeat_no in range(repeats)
        )
    )
    return rows.select("*", F.posexplode(fold_numbers).alias("repeat_no", "fold"))


def _fraction_to_count(n_keys: int, fraction: float) -> int:
    if not 0 < fraction < 1:
        raise ValueError(
            f"the share to hold out must lie between 0 and 1, not {fraction}"
        )
    # In floating point, 0.07 * 100 is just above 7 and would round up to 8.
    return math.ceil(n_keys * Fraction(str(fraction)))


class _ShuffledKeys:
    """The distinct keys of a table in a seeded pseudo-random order."""

    def __init__(self, rows: DataFrame, key: str, seed: int) -> None:
        seeded_key = F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"))
        self._place = F.concat(F.md5(seeded_key), seeded_key)
        self._places = rows.select(key).distinct().select(self._place.alias("place"))
        self._buckets = self._count_by(
            self._places, F.substring("place", 1, _DIGITS_PER_PASS)
        )
        self.n_keys = sum(size for _, size in self._buckets)

    def parts(self, labels: Sequence[str | int], sizes: Sequence[int]) -> Column:
        """Label consecutive ranges of ``sizes`` keys; the remaining keys get the last label."""
        ends = list(accumulate(sizes))
        boundaries = self._places_at({end - 1 for end in ends if end > 0})
        # Unlike branches of a CASE, the terms of a sum share one computation of the digest.
        split_index = sum(
            (self._place > boundaries.get(end - 1, "")).cast("int") for end in ends
        )
        return F.lit(list(labels))[split_index]

    def _places_at(self, ranks: set[int]) -> dict[int, str]:
        """Find each rank's sort key by radix selection, refining only buckets that hold a rank."""
        rank_buckets = {
            rank: _find_bucket_for_rank(self._buckets, "", rank) for rank in ranks
        }
        prefix_length = _DIGITS_PER_PASS
        while rank_buckets:
            prefixes = [prefix for prefix, _, _ in rank_buckets.values()]
            candidates = self._places.filter(
                F.substring("place", 1, prefix_length).isin(prefixes)
            )
            prefix_length += _DIGITS_PER_PASS
            is_last_pass = all(
                size <= _BUCKETS_PER_PASS for _, _, size in rank_buckets.values()
            )
            bucket_expr = (
                F.col("place")
                if is_last_pass
                else F.substring("place", 1, prefix_length)
            )
            buckets = self._count_by(candidates, bucket_expr)
            rank_buckets = {
                rank: _find_bucket_for_rank(buckets, prefix, offset)
                for rank, (prefix, offset, _) in rank_buckets.items()
            }
            if is_last_pass:
                break
        return {rank: sort_key for rank, (sort_key, _, _) in rank_buckets.items()}

    @staticmethod
    def _count_by(df: DataFrame, bucket_expr: Column) -> list[tuple[str, int]]:
        return sorted(df.groupBy(bucket_expr).count().collect())


def _find_bucket_for_rank(
    buckets: Sequence[tuple[str, int]], prefix: str, rank: int
) -> tuple[str, int, int]:
    """Return ``(bucket, rank within bucket, size)`` for the ``rank``-th key under ``prefix``."""
    for bucket, size in buckets:
        if bucket.startswith(prefix):
            if rank < size:
                return bucket, rank, size
            rank -= size
    raise RuntimeError("the table's keys changed while it was being split")
