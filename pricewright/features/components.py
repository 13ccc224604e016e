"""Fit, apply and persist the whitened principal components of a text column."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.features.exact_pca import MAX_EXACT_TERMS, compute_term_covariance
from pricewright.features.kernels import (
    build_tfidf_rows,
    matrix_to_list_array,
    list_array_to_matrix,
)
from pricewright.features.term_matrix import TermMatrix
from pricewright.features.tfidf import (
    build_corpus,
    count_documents,
    text_id,
    text_value,
    tfidf_fit,
)
from pricewright.features.wide_pca import (
    ZERO_VARIANCE_THRESHOLD,
    PrincipalComponents,
    fit_principal_components,
    get_sketch_width,
    total_variance,
)
from pricewright.functions import words
from pricewright.functions.columns import typed_literal
from pricewright.operators.joins import skew_aware_join
from pricewright.sources.folders import Folder
from pricewright.sources.tables import create_small_table
from pricewright.spec import component_prefix
from pricewright.workspace import materialize

# Terms and loadings up to this size are broadcast; larger ones are joined.
MAX_BROADCAST_BYTES = 160 * 2**20
_MAX_EXACT_TERM_BYTES = 16 * 2**20
# Initial component count for randomized PCA; increased if it explains too little variance.
_FIRST_WIDE_COMPONENTS = 128
# Convergence tolerance: the maximum relative eigenvector residual of any retained component.
_MAX_RESIDUAL = 1e-6
_TERMS_SCHEMA = "term string, idf double, term_mean double, loadings array<double>"


@dataclass(frozen=True)
class TextOptions:
    """TF-IDF and PCA settings for a text column.

    Retains the fewest components whose cumulative explained variance ratio exceeds ``variance``,
    capped at ``max_components``. ``min_df`` and ``max_features`` prune the vocabulary first. Up to
    ``max_exact_terms`` terms use exact PCA. Larger vocabularies use randomized PCA, which iterates
    until it matches the exact components to about six digits and fails if it does not converge.
    """

    variance: float = 0.9
    min_df: int = 1
    max_features: int | None = None
    max_components: int | None = None
    max_exact_terms: int = MAX_EXACT_TERMS

    def __post_init__(self) -> None:
        if not 0 < self.variance < 1:
            raise ValueError(
                f"the variance to keep must lie between 0 and 1, not {self.variance}"
            )

    def components_needed(self, eigenvalues: np.ndarray, total: float) -> int:
        """Return how many components to retain, given ``eigenvalues`` in descending order.

        The result can exceed ``len(eigenvalues)`` if they explain too little variance.
        """
        n_below_target = np.count_nonzero(
            np.cumsum(eigenvalues) <= self.variance * total
        )
        n_needed = int(n_below_target) + 1
        return (
            n_needed
            if self.max_components is None
            else min(n_needed, self.max_components)
        )


@dataclass(frozen=True)
class TextComponents:
    """The fitted TF-IDF weighting and principal components of one text column.

    ``terms`` has each term's ``idf``, ``term_mean`` and ``loadings``. It is an in-memory Arrow
    table if it is small enough to broadcast, and a DataFrame otherwise. ``centre`` is the mean
    term vector projected onto each component.
    """

    column: str
    n_terms: int
    total_variance: float
    eigenvalues: np.ndarray
    centre: np.ndarray
    terms: pa.Table | DataFrame

    @property
    def n_components(self) -> int:
        return len(self.eigenvalues)

    @property
    def names(self) -> list[str]:
        return [f"{component_prefix(self.column)}{i}" for i in range(self.n_components)]

    def whiten(
        self, rows: DataFrame, output: str, source: str | None = None
    ) -> DataFrame:
        """Add an ``output`` array column of centred, unit-variance component scores.

        Text is read from ``source``, which defaults to the fitted column. Out-of-vocabulary terms
        are ignored.
        """
        joined_df, scores = self.scores_over(rows, source or self.column)
        return joined_df.select(*rows.columns, scores.alias(output))

    def scores_over(self, rows: DataFrame, source: str) -> tuple[DataFrame, Column]:
        """Return ``rows`` with any helper columns, and the score expression for ``source``."""
        if not self.n_components:
            return rows, F.array().cast("array<double>")
        if isinstance(self.terms, pa.Table):
            return rows, self._project(words(text_value(source)))
        keyed_df = rows.withColumn("_text_id", text_id(text_value(source)))
        scores_df = self._project_by_join(rows, source).toDF(
            "_text_id", f"_scores_of_{source}"
        )
        return skew_aware_join(keyed_df, scores_df, ["_text_id"], "left"), F.col(
            scores_df.columns[1]
        )

    @cached_property
    def _project(self) -> Callable[[Column], Column]:
        """UDF from tokens to component scores. Cached so the loadings are broadcast only once."""
        stddevs = np.sqrt(self.eigenvalues)
        broadcast_state = SparkSession.active().sparkContext.broadcast(
            (
                self.terms["term"].combine_chunks(),
                self.terms["idf"].to_numpy(),
                list_array_to_matrix(self.terms["loadings"], self.n_components)
                / stddevs,
                self.centre / stddevs,
            )
        )

        @F.arrow_udf("array<double>")
        def text_components(batch: pa.Array) -> pa.Array:
            terms, idf, projection, centre = broadcast_state.value
            scores = build_tfidf_rows(batch, terms, idf).times(projection)
            scores -= centre
            return matrix_to_list_array(scores)

        return text_components

    def _project_by_join(self, rows: DataFrame, source: str) -> DataFrame:
        corpus = materialize(build_corpus(rows, [source]), "corpus")
        matrix = TermMatrix.of(corpus, self.terms, self.n_components)
        loadings_df = self.terms.withColumnRenamed("loadings", "vector")
        projected_df = matrix.times(loadings_df, self.n_components)
        centre = typed_literal(self.centre.tolist(), "array<double>")
        stddevs = typed_literal(np.sqrt(self.eigenvalues).tolist(), "array<double>")
        scores = F.transform("vector", lambda x, i: (x - centre[i]) / stddevs[i])
        return materialize(
            projected_df.select("text_id", scores.alias("scores")), "text-scores"
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return each component's eigenvalue, explained variance ratio and cumulative ratio."""
        variance_ratios = self.eigenvalues / self.total_variance
        stats = zip(
            self.eigenvalues, variance_ratios, np.cumsum(variance_ratios), strict=True
        )
        return create_small_table(
            spark,
            ((self.column, i, *row) for i, row in enumerate(stats)),
            "text_column string, component int, eigenvalue double, variance_share double, "
            "cumulative_share double",
        )

    def loadings_table(self, spark: SparkSession) -> DataFrame:
        """Return the loadings, with one row per term and component."""
        exploded_df = self.terms_table(spark).select(
            "*", F.posexplode("loadings").alias("component", "loading")
        )
        return exploded_df.select(
            F.lit(self.column).alias("text_column"),
            "component",
            "term",
            "term_mean",
            "loading",
        )

    def terms_table(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.terms, pa.Table):
            return spark.createDataFrame(self.terms, _TERMS_SCHEMA)
        return self.terms

    def save(self, spark: SparkSession, path: str) -> None:
        self.terms_table(spark).write.parquet(f"{path}/terms")
        metadata = {
            "column": self.column,
            "n_terms": self.n_terms,
            "total_variance": self.total_variance,
            "eigenvalues": self.eigenvalues.tolist(),
            "centre": self.centre.tolist(),
        }
        Folder(spark, path).write_json("components.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextComponents:
        metadata = Folder(spark, path).read_json("components.json")
        arrays = {name: np.array(metadata[name]) for name in ("eigenvalues", "centre")}
        terms = spark.read.schema(_TERMS_SCHEMA).parquet(f"{path}/terms")
        return cls(**(metadata | arrays), terms=_collect_if_small(terms))


def pca_fit(
    rows: DataFrame, column: str, options: TextOptions = TextOptions()
) -> TextComponents:
    """Fit TF-IDF and PCA on a text column, treating each row as a document."""
    corpus = materialize(build_corpus(rows, [column]), "corpus")
    n_documents = count_documents(corpus)
    vocabulary = tfidf_fit(corpus, n_documents, options.min_df, options.max_features)
    n_terms, term_bytes = vocabulary.agg(
        F.count("*"), F.sum(F.octet_length("term"))
    ).first()
    if n_documents < 2 or n_terms == 0:
        return _empty_components(column, vocabulary, n_terms)
    use_exact_pca = (
        n_terms <= options.max_exact_terms and term_bytes <= _MAX_EXACT_TERM_BYTES
    )
    fit = _fit_exact_pca if use_exact_pca else _fit_randomized_pca
    return TextComponents(
        column, n_terms, *fit(corpus, vocabulary, n_documents, options)
    )


def _fit_exact_pca(
    corpus: DataFrame, vocabulary: DataFrame, n_documents: int, options: TextOptions
) -> tuple[float, np.ndarray, np.ndarray, pa.Table]:
    terms = vocabulary.select("term", "idf").toArrow().sort_by("term")
    mean, covariance = compute_term_covariance(
        corpus, terms["term"].combine_chunks(), terms["idf"].to_numpy(), n_documents
    )
    total = float(np.trace(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
    descending_indices = np.flatnonzero(eigenvalues > ZERO_VARIANCE_THRESHOLD)[::-1]
    top_indices = descending_indices[
        : options.components_needed(eigenvalues[descending_indices], total)
    ]
    loadings = eigenvectors[:, top_indices]
    # Eigenvector signs are arbitrary; make the largest loading positive so refits are comparable.
    loadings *= np.sign(
        loadings[np.abs(loadings).argmax(axis=0), np.arange(len(top_indices))]
    )
    terms = terms.append_column("term_mean", pa.array(mean))
    terms = terms.append_column("loadings", matrix_to_list_array(loadings))
    return total, eigenvalues[top_indices], mean @ loadings, terms


def _fit_randomized_pca(
    corpus: DataFrame, vocabulary: DataFrame, n_documents: int, options: TextOptions
) -> tuple[float, np.ndarray, np.ndarray, pa.Table | DataFrame]:
    def should_stop(components: PrincipalComponents) -> bool:
        """Stop early if more components are needed, or once the retained ones have converged."""
        n_needed = options.components_needed(components.variances, total)
        if n_needed > n_requested:
            return True
        return (
            components.first(n_needed).largest_residual(matrix, n_documents)
            <= _MAX_RESIDUAL
        )

    n_requested = min(
        _FIRST_WIDE_COMPONENTS, options.max_components or _FIRST_WIDE_COMPONENTS
    )
    while True:
        matrix = TermMatrix.of(corpus, vocabulary, get_sketch_width(n_requested))
        moments_df = materialize(matrix.term_moments(), "term-moments")
        total = total_variance(moments_df, n_documents)
        components = fit_principal_components(
            matrix, n_documents, n_requested, should_stop
        )
        n_needed = options.components_needed(components.variances, total)
        if n_needed <= n_requested:
            break
        n_requested = _estimate_n_components(components.variances, total, options)
    components = components.first(n_needed)
    joined_df = vocabulary.join(moments_df, "term").join(
        components.loadings(matrix), "term"
    )
    terms = joined_df.select(
        "term",
        "idf",
        (F.col("total") / n_documents).alias("term_mean"),
        F.col("vector").cast("array<double>").alias("loadings"),
    )
    return (
        total,
        components.variances,
        components.centre,
        _collect_if_small(materialize(terms, "loadings")),
    )


def _estimate_n_components(
    eigenvalues: np.ndarray, total: float, options: TextOptions
) -> int:
    """Estimate how many components to request on the next attempt.

    No remaining eigenvalue exceeds the last one found, which gives a lower bound on the count.
    """
    missing_variance = options.variance * total - eigenvalues.sum()
    lower_bound = len(eigenvalues) + 1 + int(missing_variance / eigenvalues[-1])
    return min(2 * lower_bound, options.max_components or math.inf)


def _empty_components(
    column: str, vocabulary: DataFrame, n_terms: int
) -> TextComponents:
    terms = vocabulary.select(
        "term",
        "idf",
        F.lit(None).cast("double").alias("term_mean"),
        F.array().cast("array<double>").alias("loadings"),
    )
    return TextComponents(column, n_terms, 0.0, np.empty(0), np.empty(0), terms)


def _collect_if_small(terms: DataFrame) -> pa.Table | DataFrame:
    n_bytes = terms.agg(
        F.sum(F.octet_length("term") + 8 * (2 + F.size("loadings")))
    ).first()[0]
    return terms.toArrow() if (n_bytes or 0) <= MAX_BROADCAST_BYTES else terms
