"""Compute the exact covariance of term vectors for a vocabulary of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.features.kernels import build_tfidf_rows
from pricewright.functions import words

# At this vocabulary size, the covariance matrix takes 128 MB and decomposes in seconds.
MAX_EXACT_TERMS = 4096
# Each task shuffles its own partial matrix, so smaller partitions are not worth the overhead.
_MIN_TEXTS_PER_TASK = 10_000
_MAX_TEXTS_PER_TASK = 1_000_000
_DEFAULT_N_TASKS = 8


def compute_term_covariance(
    corpus: DataFrame, terms: pa.Array, idf: np.ndarray, n_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean term vector and the covariance matrix (only its lower triangle is valid).

    Requires at least two documents. Makes one pass over the distinct texts: each partition
    accumulates partial moments, and Spark sums their non-zero entries. The amount of data
    collected to the driver depends on the vocabulary size, not on the row count.
    """
    n_terms = len(terms)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last row holds the per-term weight sums; the other rows hold the Gram matrix.
        sums = np.zeros((n_terms + 1, n_terms))
        for batch in batches:
            vectors = build_tfidf_rows(batch["tokens"], terms, idf)
            n_rows = batch["n_rows"].to_numpy()
            vectors.add_gram(sums, n_rows)
            sums[-1] += np.bincount(
                vectors.columns, vectors.values * n_rows[vectors.rows], n_terms
            )
        rows, columns = np.nonzero(np.tril(sums != 0))
        yield pa.record_batch(
            {"cell": rows * n_terms + columns, "total": sums[rows, columns]}
        )

    # Deterministic partitioning and sorting fix the summation order, making reruns reproducible.
    n_texts = corpus.count()
    n_partitions = max(
        2,
        min(_DEFAULT_N_TASKS, n_texts // _MIN_TEXTS_PER_TASK),
        -(-n_texts // _MAX_TEXTS_PER_TASK),
    )
    cell_totals = (
        corpus.repartition(n_partitions, "text_id")
        .sortWithinPartitions("text_id")
        .select(words("text_value").alias("tokens"), "n_rows")
        .mapInArrow(compute_partial_moments, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    sums = np.zeros((n_terms + 1, n_terms))
    sums.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    mean = sums[-1] / n_documents
    covariance = sums[:-1]
    covariance -= np.outer(sums[-1], mean)
    covariance /= n_documents - 1
    return mean, covariance
