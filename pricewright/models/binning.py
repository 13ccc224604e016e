"""Quantile binning of features, done once per fit and shared by all trees.

MLlib recomputes split candidates for every tree by sorting the distinct values of a sample. This
takes longer than growing a shallow tree unless every feature has low cardinality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.features.kernels import matrix_to_list_array, list_array_to_matrix
from pricewright.spec import FEATURES

# Approximate number of rows sampled to compute bin edges, as in MLlib.
_SAMPLE_ROWS = 10_000


def bin_features(df: DataFrame, max_bins: int, seed: int) -> DataFrame:
    """Round each feature value to the nearest of at most ``max_bins`` quantiles of that feature.

    Trees split at the midpoint between two levels, which is also the rounding boundary. Trees
    fitted on the binned features can therefore be applied directly to the original vectors.
    """
    feature_array = vector_to_array(F.col(FEATURES))
    fraction = min(1.0, _SAMPLE_ROWS / df.count())
    (sample,) = (
        df.sample(fraction=fraction, seed=seed).select(feature_array).toArrow().columns
    )
    feature_levels = [
        _compute_quantile_levels(values, max_bins)
        for values in list_array_to_matrix(sample, len(sample[0])).T
    ]

    @F.arrow_udf("array<double>")
    def quantize(batch: pa.Array) -> pa.Array:
        columns = zip(
            feature_levels, list_array_to_matrix(batch, len(feature_levels)).T
        )
        quantized = [
            levels[np.searchsorted((levels[:-1] + levels[1:]) / 2, values)]
            for levels, values in columns
        ]
        return matrix_to_list_array(np.column_stack(quantized))

    return df.withColumn(FEATURES, array_to_vector(quantize(feature_array)))


def _compute_quantile_levels(values: np.ndarray, max_bins: int) -> np.ndarray:
    distinct_values = np.unique(values)
    if len(distinct_values) <= max_bins:
        return distinct_values
    return np.unique(
        np.quantile(values, (np.arange(max_bins) + 0.5) / max_bins, method="nearest")
    )
