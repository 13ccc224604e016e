"""Feature vectors, partitioned and cached for the repeated passes of tree training."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.features.featurizer import Featurizer
from pricewright.models.packing import pack_features
from pricewright.operators.skew import compute_salt_factor, compute_salt
from pricewright.session import limit_codegen_method_size
from pricewright.spec import FEATURES, LABEL
from pricewright.workspace import ScratchSpace, eager_shuffle_cleanup

# Training sets with more feature values than this (1 GB as vectors) are packed.
MAX_VECTOR_CELLS = 2**27
# Every partition shuffles its own split statistics for each tree node, so partitions should be few
# and large. These bounds apply to the number of feature values per partition.
_MIN_PARTITION_CELLS = 2**20
_MAX_PARTITION_CELLS = 2**26
# Partition count within those bounds. It is independent of the core count because seeded sampling
# depends on partitioning, and a seed must produce the same model on every cluster.
_DEFAULT_PARTITIONS = 8
# Shuffling and merging one histogram bin costs about as much as aggregating this many values.
_VALUES_PER_BIN = 8
# MLlib requires finite features. Trees only compare values, so +/-1e300 behave like infinities.
_NON_FINITE_REPLACEMENTS = {math.inf: 1e300, -math.inf: -1e300, math.nan: 0.0}


@contextmanager
def training_set(
    rows: DataFrame,
    featurizer: Featurizer,
    keep: Sequence[str] = (),
    hidden: Column | None = None,
) -> Iterator[DataFrame]:
    """Yield the id, label, ``keep`` columns and features of ``rows``, cached within the context.

    Rows are partitioned and sorted by content before vectorization, so seeded sampling selects the
    same rows regardless of the input file layout. Partitions lost to executor failure are
    recomputed from ``rows``. Missing values are imputed in feature columns listed in ``keep``.

    Vectors take kilobytes per row, and MLlib copies them for every fit. Large training sets are
    therefore stored with packed features, which both training and prediction also support.
    Rows matching ``hidden`` are excluded when computing the bin edges.
    """
    spec = featurizer.spec
    n_cells = rows.count() * len(featurizer.layout)
    passthrough_cols = [spec.id_column, LABEL, *keep]
    if n_cells > MAX_VECTOR_CELLS:
        with limit_codegen_method_size(rows.sparkSession), eager_shuffle_cleanup(
            rows.sparkSession
        ):
            packed_df = pack_features(
                _replace_non_finite(rows, featurizer, keep),
                featurizer,
                passthrough_cols,
                hidden,
            )
        with ScratchSpace(rows.sparkSession, "packed-rows") as scratch:
            yield scratch.compact_table(packed_df)
        return
    n_partitions = max(
        2,
        min(_DEFAULT_PARTITIONS, math.ceil(n_cells / _MIN_PARTITION_CELLS)),
        math.ceil(n_cells / _MAX_PARTITION_CELLS),
    )
    salt_factor = compute_salt_factor(rows, [spec.id_column], n_partitions)
    partitioned_df = (
        rows.withColumn(
            "_piece",
            F.lit(0) if salt_factor is None else compute_salt(rows, salt_factor),
        )
        .repartition(n_partitions, spec.id_column, "_piece")
        .sortWithinPartitions(F.xxhash64(spec.id_column, *spec.inputs, LABEL))
    )
    vectors_df = featurizer.transform(
        _replace_non_finite(partitioned_df, featurizer, keep), passthrough_cols
    )
    vectors_df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        vectors_df.count()
        yield vectors_df
    finally:
        vectors_df.unpersist()


def _replace_non_finite(
    rows: DataFrame, featurizer: Featurizer, keep: Sequence[str]
) -> DataFrame:
    non_finite_cols = [
        name
        for name, mean in featurizer.tabular.means.items()
        if not math.isfinite(mean)
    ]
    imputed_df = featurizer.tabular.impute(rows, only=[*keep, *non_finite_cols])
    return imputed_df.replace(_NON_FINITE_REPLACEMENTS, subset=non_finite_cols)


def coalesce_for_tree_training(
    vectors_df: DataFrame, max_depth: int, max_bins: int
) -> DataFrame:
    """Coalesce partitions whose histogram overhead would exceed the cost of processing their rows.

    Each partition emits a histogram per feature and node, so deep trees train faster on fewer
    partitions, subject to the partition size limit. This does not trigger a shuffle.
    """
    n_rows = vectors_df.count()
    n_features = len(vectors_df.select(FEATURES).first()[0])
    n_bins = min(2**max_depth, n_rows) * max_bins
    target_partitions = n_rows * max_depth // (n_bins * _VALUES_PER_BIN)
    return vectors_df.coalesce(
        max(2, target_partitions, math.ceil(n_rows * n_features / _MAX_PARTITION_CELLS))
    )
