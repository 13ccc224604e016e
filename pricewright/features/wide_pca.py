"""Truncated PCA for a vocabulary that is too large for a covariance matrix.

Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011) with dynamic shifts (Feng et
al., 2024). A short random *probe* vector per text is multiplied by the Gram matrix (the transposed
term matrix, then the term matrix) to give its *image*. Repeating this makes the probes converge
to the leading components. Text and term vectors stay distributed; only square matrices on the
order of the sketch width are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.features.kernels import matrix_to_list_array, list_array_to_matrix
from pricewright.features.term_matrix import TermMatrix, sum_vectors
from pricewright.workspace import RollingCheckpoint, materialize

# Term vectors have unit length, so a variance below this is floating-point noise.
ZERO_VARIANCE_THRESHOLD = 1e-12
_VARIANCE_TOLERANCE = 0.01
_MAX_PASSES = 200
# Shifts, as fractions of the smallest variance found. They are the roots of a Chebyshev polynomial,
# so successive iterations damp all unwanted variances far more than one repeated shift would.
_CHEBYSHEV_SHIFTS = (1 + np.cos(np.pi * np.array([4, 6, 2, 7, 3, 5, 1]) / 8)) / 2
_MIN_OVERSAMPLES = 20


def get_sketch_width(n_components: int) -> int:
    """Return the probe count, oversampled so the last components converge almost as fast as the first."""
    return n_components + max(_MIN_OVERSAMPLES, n_components // 4)


@dataclass(frozen=True)
class PrincipalComponents:
    """Orthonormal directions in term space, and the exact ``variances`` of the texts along them.

    ``state`` holds each text's centred probe concatenated with its image. ``rotation`` combines
    the probes into the directions, and ``image_mean`` centres the images.
    """

    variances: np.ndarray
    rotation: np.ndarray
    image_mean: np.ndarray
    state: DataFrame

    def first(self, count: int) -> PrincipalComponents:
        return PrincipalComponents(
            self.variances[:count],
            self.rotation[:, :count],
            self.image_mean,
            self.state,
        )

    @property
    def centre(self) -> np.ndarray:
        """The mean term vector, projected onto each component."""
        return self.image_mean @ self.rotation

    def whitened_scores(self) -> DataFrame:
        """Return each text's ``vector`` of centred projections, scaled to unit variance."""
        return self.combine(
            np.zeros_like(self.rotation), self.rotation / np.sqrt(self.variances)
        )

    def loadings(self, matrix: TermMatrix) -> DataFrame:
        """Return each ``term``'s ``vector`` of component loadings."""
        probes = self.combine(self.rotation, np.zeros_like(self.rotation))
        return matrix.transposed_times(probes, len(self.variances))

    def largest_residual(self, matrix: TermMatrix, n_documents: int) -> float:
        """Return the largest norm of ``covariance @ v / variance - v``; 0 for eigenvectors ``v``."""
        text_residuals = self.combine(
            -self.rotation, self.rotation / self.variances / (n_documents - 1)
        )
        term_residuals = matrix.transposed_times(text_residuals, len(self.variances))
        squares = term_residuals.select(
            F.transform("vector", lambda x: x * x).alias("vector")
        )
        return (
            max(squares.agg(sum_vectors("vector", len(self.variances))).first()[0])
            ** 0.5
        )

    def combine(
        self, probe_weights: np.ndarray, image_weights: np.ndarray
    ) -> DataFrame:
        """Compute ``probe @ probe_weights + centred image @ image_weights`` for each text."""
        return _apply_affine_transform(
            self.state,
            np.vstack([probe_weights, image_weights]),
            -self.image_mean @ image_weights,
        )


def fit_principal_components(
    matrix: TermMatrix,
    n_documents: int,
    n_components: int,
    should_stop: Callable[[PrincipalComponents], bool] = lambda _: True,
) -> PrincipalComponents:
    """Fit ``n_components`` components to two or more documents, or fewer if the rank is lower.

    Iterates until the variances change by less than 1% and ``should_stop`` returns true.
    """
    width = get_sketch_width(n_components)
    probes = _generate_random_probes(matrix, width, n_documents)
    previous_variances = np.empty(0)
    checkpoint = RollingCheckpoint("probes", release_shuffles=True)
    for shift_fraction in islice(cycle(_CHEBYSHEV_SHIFTS), _MAX_PASSES):
        state = checkpoint.cut(_apply_gram_matrix(matrix, probes, width))
        components = _rayleigh_ritz(state, width, n_documents)
        top_components = components.first(n_components)
        # Rank-deficient probes already span all of the variance.
        if len(components.variances) < width:
            return top_components
        if _has_converged(previous_variances, top_components.variances) and should_stop(
            top_components
        ):
            return top_components
        shift = shift_fraction * components.variances[-1]
        previous_variances = top_components.variances
        scaled_rotation = components.rotation / (components.variances - shift)
        probes = components.combine(
            -shift * scaled_rotation, scaled_rotation / (n_documents - 1)
        )
    raise ArithmeticError(
        f"the text components did not converge in {_MAX_PASSES} passes"
    )


def total_variance(term_moments: DataFrame, n_documents: int) -> float:
    """Return the exact sum of all terms' sample variances."""
    squared_deviations = (
        F.col("total_square") - F.col("total") * F.col("total") / n_documents
    )
    return (term_moments.agg(F.sum(squared_deviations)).first()[0] or 0.0) / (
        n_documents - 1
    )


def _has_converged(previous: np.ndarray, current: np.ndarray) -> bool:
    return len(previous) == len(current) and np.allclose(
        previous, current, _VARIANCE_TOLERANCE, 0
    )


def _generate_random_probes(
    matrix: TermMatrix, width: int, n_documents: int
) -> DataFrame:
    """Generate centred random vectors by hashing the text ids, so task retries are deterministic."""
    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(width)), lambda i: F.xxhash64("text_id", i) / 2.0**63
    )
    probes = materialize(
        matrix.texts.select(
            "block", "text_id", "n_rows", random_vector.alias("vector")
        ),
        "probes",
    )
    total, _ = _compute_moments(probes, width)
    return _apply_affine_transform(probes, np.eye(width), -total / n_documents)


def _apply_gram_matrix(matrix: TermMatrix, probes: DataFrame, width: int) -> DataFrame:
    """Multiply the probes by the Gram matrix and concatenate each text's probe with its image."""
    images = matrix.times(matrix.transposed_times(probes, width), width)
    input_probes = probes.select("text_id", F.col("vector").alias("probe"))
    # Force a sort-merge join: the planner sizes an array as one element and might broadcast far
    # too many probes.
    joined = images.join(input_probes.hint("merge"), "text_id")
    return joined.select(
        "block", "text_id", "n_rows", F.concat("probe", "vector").alias("vector")
    )


def _rayleigh_ritz(
    state: DataFrame, width: int, n_documents: int
) -> PrincipalComponents:
    """Compute the principal components in the span of the probes' term vectors (Rayleigh-Ritz)."""
    total, products = _compute_moments(state, 2 * width)
    image_mean = total[width:] / n_documents
    scatter = products[width:, width:] - np.outer(total[width:], image_mean)

    # The products of probes with images are the inner products of the probes' term vectors.
    eigenvalues, eigenvectors = np.linalg.eigh(products[:width, width:])
    is_nonzero = (
        eigenvalues
        > ZERO_VARIANCE_THRESHOLD
        * n_documents
        * products[:width, :width].diagonal().mean()
    )
    basis = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    variances, directions = np.linalg.eigh(
        basis.T @ scatter @ basis / (n_documents - 1)
    )
    order = np.flatnonzero(variances > ZERO_VARIANCE_THRESHOLD)[::-1]
    return PrincipalComponents(
        variances[order], basis @ directions[:, order], image_mean, state
    )


def _compute_moments(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sums of the text vectors and of their outer products, weighted by ``n_rows``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width))
        for batch in batches:
            vectors = list_array_to_matrix(batch["vector"], width)
            weighted = vectors * batch["n_rows"].to_numpy()[:, None]
            sums += np.vstack([weighted.sum(axis=0), weighted.T @ vectors])
        yield pa.record_batch(
            {"line": np.arange(width + 1), "vector": matrix_to_list_array(sums)}
        )

    partial_sums = texts.select("n_rows", "vector").mapInArrow(
        sum_partition, "line bigint, vector array<double>"
    )
    matrix_rows = (
        partial_sums.groupBy("line")
        .agg(sum_vectors("vector", width).alias("vector"))
        .toArrow()
    )
    sums = list_array_to_matrix(matrix_rows.sort_by("line")["vector"], width)
    return sums[0], sums[1:]


def _apply_affine_transform(
    texts: DataFrame, weights: np.ndarray, offset: np.ndarray
) -> DataFrame:
    """Replace each ``vector`` with ``vector @ weights + offset``."""

    @F.arrow_udf("array<double>")
    def transform_vectors(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            list_array_to_matrix(vectors, len(weights)) @ weights + offset
        )

    return texts.withColumn("vector", transform_vectors("vector"))
