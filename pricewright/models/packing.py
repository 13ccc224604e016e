"""Feature binning for training sets that are too large to store as vectors.

Trees only compare a feature with its bin edges, so a one-byte bin index is sufficient. A *packed*
``features`` column is a struct of binary fields: one for the numeric and categorical features,
and one per text column. The column metadata points to the folder that stores the bin edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.features.components import TextComponents
from pricewright.features.featurizer import Featurizer
from pricewright.features.kernels import list_array_to_matrix
from pricewright.features.tfidf import count_distinct_texts, text_value
from pricewright.models.tree_kernels import N_BINS, to_bytes
from pricewright.operators.joins import skew_aware_join
from pricewright.session import run_together
from pricewright.sources.folders import Folder
from pricewright.spec import FEATURES
from pricewright.workspace import materialize, create_scratch_dir

# Bin edges are computed from a sample of this many rows, as in MLlib.
_SAMPLE_ROWS = 10_000
# Round components to this many decimals so that floating-point noise does not create bin edges.
_COMPONENT_DECIMALS = 9
# Maximum number of packed rows cached across all concurrent fits.
_MAX_CACHED_ROWS = 20_000_000
_BINS_FILE = "bins.json"
_FOLDER = "bins_folder"
_SHOWN = "shown_positions"


@dataclass(frozen=True)
class Bins:
    """Per-feature bin ``edges``, the fraction of rows ``below`` each, and the selected features."""

    edges: list[np.ndarray]
    below: list[np.ndarray]
    shown: list[int]

    @classmethod
    def of(cls, packed_df: DataFrame) -> Bins:
        metadata = packed_df.schema[FEATURES].metadata
        saved = Folder(packed_df.sparkSession, metadata[_FOLDER]).read_json(_BINS_FILE)
        edges, cdfs = (
            [np.array(values) for values in saved[name]] for name in ("edges", "below")
        )
        return cls(edges, cdfs, metadata[_SHOWN])

    def thinned(self, max_bins: int) -> list[np.ndarray]:
        """Return the edge indices that split each feature into up to ``max_bins`` quantile bins."""
        if not 2 <= max_bins <= N_BINS:
            raise ValueError(
                f"packed features allow 2 to {N_BINS} bins, not {max_bins}"
            )
        return [_select_quantile_cuts(cdf, max_bins) for cdf in self.below]


def is_packed(df: DataFrame) -> bool:
    return _FOLDER in df.schema[FEATURES].metadata


def get_fit_parallelism(df: DataFrame, max_parallelism: int = 4) -> int:
    """Return how many fits to run concurrently. Each caches its own copies of packed rows."""
    if not is_packed(df):
        return max_parallelism
    return max(1, min(max_parallelism, _MAX_CACHED_ROWS // max(1, df.count())))


def select_features(df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Select the given indices from the ``features`` column, whether packed or a vector."""
    if is_packed(df):
        metadata = df.schema[FEATURES].metadata
        selected = [metadata[_SHOWN][idx] for idx in indices]
        return df.withMetadata(FEATURES, metadata | {_SHOWN: selected})
    slicer = VectorSlicer(inputCol="_whole", outputCol=FEATURES, indices=list(indices))
    return slicer.transform(df.withColumnRenamed(FEATURES, "_whole")).drop("_whole")


def pack_features(
    df: DataFrame,
    featurizer: Featurizer,
    keep: Sequence[str],
    hidden: Column | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and packed ``features`` of every labelled row.

    Components are computed and binned once per distinct text, so rows are never expanded to full
    vectors. Rows matching ``hidden`` are excluded when computing the bin edges.
    """
    spark = df.sparkSession
    spec = featurizer.spec
    layout = featurizer.layout
    fit_df = df if hidden is None else df.filter(~hidden)
    edges, cdfs = zip(
        *map(_compute_bin_edges, _sample_feature_vectors(fit_df, featurizer).T)
    )
    folder = Folder(spark, create_scratch_dir(spark, "bins"))
    folder.write_json(_BINS_FILE, {"edges": edges, "below": cdfs})

    def bin_values(values: Column, sources: Sequence[str]) -> Column:
        return _bin_features(
            values,
            [
                bin_edges
                for bin_edges, slot in zip(edges, layout)
                if slot.source in sources
            ],
        )

    def build_text_lookup(text: TextComponents) -> DataFrame:
        scored_df = text.whiten(
            count_distinct_texts(df, [text.column]), "scores", source="text_value"
        )
        bins_col = bin_values(F.col("scores"), [text.column]).alias("_bins")
        return materialize(
            scored_df.select(F.col("text_value").alias(text.column), bins_col), "bins"
        )

    # Sort by the text with the most components first and join it last to keep duplicates adjacent.
    texts = sorted(
        (t for t in featurizer.texts if t.n_components), key=lambda t: t.n_components
    )
    tabular_cols = [*spec.numeric, *spec.categories]
    part_cols = ["_tabular"] if tabular_cols else []
    encoded_df = featurizer.tabular.label_encode(
        featurizer.tabular.impute(
            df.select(F.struct(*keep).alias("_kept"), *spec.inputs)
        )
    )
    join_keys = [text_value(text.column).alias(text.column) for text in texts]
    tabular_values = F.array(*tabular_cols).cast("array<double>")
    packed_df = encoded_df.select(
        "_kept",
        *join_keys,
        *(bin_values(tabular_values, tabular_cols).alias(n) for n in part_cols),
    )
    if texts:
        packed_df = packed_df.sortWithinPartitions(
            *(text.column for text in reversed(texts))
        )
    for text, lookup_df in zip(
        texts, run_together(spark, [partial(build_text_lookup, t) for t in texts])
    ):
        joined_df = skew_aware_join(
            packed_df, lookup_df, [text.column], left_like=df.select(join_keys)
        )
        packed_df = joined_df.withColumn(text.column, F.col("_bins")).drop("_bins")
    part_cols += [text.column for text in featurizer.texts if text.n_components]
    features = F.struct(
        *(F.col(name).alias(f"part_{idx}") for idx, name in enumerate(part_cols))
    )
    metadata = {_FOLDER: folder.path, _SHOWN: list(range(len(layout)))}
    return packed_df.select("_kept.*", features.alias(FEATURES, metadata=metadata))


def _sample_feature_vectors(df: DataFrame, featurizer: Featurizer) -> np.ndarray:
    """Featurize the distinct rows with the lowest hashes, a sample independent of partitioning."""
    spec = featurizer.spec
    hashed_df = df.select(
        *spec.inputs, F.xxhash64(spec.id_column, *spec.inputs).alias("_at")
    )
    lowest_hashes_df = (
        hashed_df.select("_at").distinct().orderBy("_at").limit(_SAMPLE_ROWS)
    )
    sample_df = hashed_df.filter(
        F.col("_at") <= lowest_hashes_df.agg(F.max("_at")).first()[0]
    ).distinct()
    vectors_df = featurizer.transform(sample_df, ["_at"]).select(
        vector_to_array(F.col(FEATURES))
    )
    sample = list_array_to_matrix(
        vectors_df.toArrow().column(0), len(featurizer.layout)
    )
    tabular, components = np.hsplit(sample, [len(spec.numeric) + len(spec.categories)])
    return np.hstack([tabular, components.round(_COMPONENT_DECIMALS)])


def _compute_bin_edges(values: np.ndarray) -> tuple[list[float], list[float]]:
    distinct, counts = np.unique(values, return_counts=True)
    cdf = np.cumsum(counts[:-1]) / len(values)
    cuts = _select_quantile_cuts(cdf, N_BINS)
    return (distinct[cuts] / 2 + distinct[cuts + 1] / 2).tolist(), cdf[cuts].tolist()


def _select_quantile_cuts(cdf: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the cut indices nearest to evenly spaced quantiles.

    Cuts that would coincide at a frequent value are shifted to adjacent positions.
    """
    if len(cdf) < n_bins:
        return np.arange(len(cdf))
    ranks = np.arange(n_bins - 1)
    nearest = np.searchsorted((cdf[:-1] + cdf[1:]) / 2, (ranks + 1) / n_bins)
    return (
        np.minimum(np.maximum.accumulate(nearest - ranks), len(cdf) - len(ranks))
        + ranks
    )


def _bin_features(values: Column, edges: Sequence[Sequence[float]]) -> Column:
    edges = [np.array(bin_edges) for bin_edges in edges]

    @F.arrow_udf("binary")
    def to_bin_indices(batch: pa.Array) -> pa.Array:
        bins = np.empty((len(edges), len(batch)), np.uint8)
        for idx, column in enumerate(list_array_to_matrix(batch, len(edges)).T):
            bins[idx] = np.searchsorted(edges[idx], column)
        return to_bytes(bins.T).cast(pa.binary())

    return to_bin_indices(values)
