"""NumPy kernels that run on executors, one batch of term vectors at a time."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GRAM_CHUNK_ROWS = 128
_PRODUCT_CHUNK_CELLS = 2**19
_NON_WORD_TO_SPACE = bytes(
    b if chr(b).isalnum() or chr(b) == "_" else 32 for b in range(256)
)


class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
    ):
        self.rows = rows
        self.columns = columns
        self.values = values
        self.n_rows = n_rows
        self._starts = np.searchsorted(rows, np.arange(n_rows + 1))

    def transposed(self, n_columns: int) -> "SparseRows":
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(
            self.columns[order], self.rows[order], self.values[order], n_columns
        )

    def weighted_by(self, idf: np.ndarray) -> "SparseRows":
        """Convert term counts to TF-IDF weights and L2-normalize each row."""
        weights = self.values * idf[self.columns]
        norms = np.sqrt(np.bincount(self.rows, weights * weights))
        return SparseRows(
            self.rows, self.columns, weights / norms[self.rows], self.n_rows
        )

    def by_row(self, entries: pa.Array | np.ndarray) -> pa.ListArray:
        """Group a flat array with one value per stored entry into one list per row."""
        return pa.ListArray.from_arrays(self._starts, entries)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Each row's result is independent of the rest of the batch."""
        product = np.zeros((self.n_rows, dense.shape[1]))
        row_nnz = np.diff(self._starts)
        rows_by_nnz = np.argsort(row_nnz)
        # Rows with the same number of non-zeros form a 2D array that NumPy can reduce in one call.
        for nnz, start, count in zip(
            *np.unique(row_nnz[rows_by_nnz], return_index=True, return_counts=True)
        ):
            n_chunks = 1 + count * nnz * dense.shape[1] // _PRODUCT_CHUNK_CELLS
            for rows in np.array_split(
                rows_by_nnz[start : start + count], min(n_chunks, count)
            ):
                entry_indices = self._starts[rows, None] + np.arange(nnz)
                product[rows] = np.einsum(
                    "re,rew->rw",
                    self.values[entry_indices],
                    dense[self.columns[entry_indices]],
                )
        return product

    def add_gram(self, gram: np.ndarray, row_weights: np.ndarray) -> None:
        """Add the weighted Gram matrix to ``gram``, in row chunks over their non-zero columns."""
        for start in range(0, self.n_rows, _GRAM_CHUNK_ROWS):
            end = min(start + _GRAM_CHUNK_ROWS, self.n_rows)
            entry_slice = slice(self._starts[start], self._starts[end])
            active_columns, block_columns = np.unique(
                self.columns[entry_slice], return_inverse=True
            )
            block = np.zeros((end - start, active_columns.size))
            block[self.rows[entry_slice] - start, block_columns] = self.values[
                entry_slice
            ]
            gram[np.ix_(active_columns, active_columns)] += block.T @ (
                block * row_weights[start:end, None]
            )


def counted_terms(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text like ``words`` and return its sorted ``(term, term_count)`` structs."""
    normalized_texts = (
        unicodedata.normalize("NFKD", text.lower()) for text in texts.to_pylist()
    )
    ascii_texts = (text.encode("ascii", "ignore") for text in normalized_texts)
    cleaned_texts = pa.array(
        [text.translate(_NON_WORD_TO_SPACE) for text in ascii_texts], pa.string()
    )
    tokens = pc.ascii_split_whitespace(cleaned_texts)
    encoded = pc.list_flatten(tokens).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    terms = encoded.dictionary.take(order)
    columns = np.argsort(order)[encoded.indices.to_numpy()]
    is_term = (pc.binary_length(terms).to_numpy() > 1)[columns]
    flat_indices = (list_parent_indices(tokens) * len(terms) + columns)[is_term]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, len(terms))
    entries = pa.StructArray.from_arrays(
        [terms.take(columns), counts], ["term", "term_count"]
    )
    return SparseRows(rows, columns, counts, len(texts)).by_row(entries)


def build_tfidf_rows(tokens: pa.Array, terms: pa.Array, idf: np.ndarray) -> SparseRows:
    """Convert token lists to L2-normalized TF-IDF rows, ignoring tokens not in ``terms``."""
    columns = pc.index_in(pc.list_flatten(tokens), terms).fill_null(-1).to_numpy()
    flat_indices = (list_parent_indices(tokens) * len(terms) + columns)[columns >= 0]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, len(terms))
    return SparseRows(rows, columns, counts, len(tokens)).weighted_by(idf)


def build_sparse_rows(texts: pa.Table, terms: pa.Array) -> SparseRows:
    """Build sparse rows from the ``terms`` and ``weights`` columns, ignoring unknown terms."""
    columns = (
        pc.index_in(pc.list_flatten(texts["terms"]), terms).fill_null(-1).to_numpy()
    )
    weights = pc.list_flatten(texts["weights"]).to_numpy()
    in_vocabulary = columns >= 0
    return SparseRows(
        list_parent_indices(texts["terms"])[in_vocabulary],
        columns[in_vocabulary],
        weights[in_vocabulary],
        len(texts),
    )


def compute_tfidf_norms(
    columns: pa.Array, term_counts: pa.ListArray, vocabulary: pa.Table
) -> pa.Array:
    """Return the L2 norm of each text's raw TF-IDF vector over its column's vocabulary."""
    rows = list_parent_indices(term_counts)
    entries = pc.list_flatten(term_counts)
    # Terms never contain spaces, so this composite key is unique per column and term.
    keys = pc.binary_join_element_wise(columns.take(rows), entries.field("term"), " ")
    vocabulary_keys = pc.binary_join_element_wise(
        vocabulary["text_column"], vocabulary["term"], " "
    )
    idf = (
        vocabulary["idf"]
        .combine_chunks()
        .take(pc.index_in(keys, vocabulary_keys.combine_chunks()))
    )
    weights = entries.field("term_count").to_numpy() * idf.fill_null(0).to_numpy()
    return pa.array(
        np.sqrt(np.bincount(rows, weights * weights, minlength=len(term_counts)))
    )


def list_parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of every element of a list column."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
