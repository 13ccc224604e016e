"""Distributed matrix products for a TF-IDF matrix whose rows and columns exceed one machine.

Texts are hash-partitioned into blocks of bounded size. A term's vector is shuffled once to or from
each block that uses the term, so a term found in every text costs one shuffle record per block
rather than one per text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.features.kernels import (
    build_sparse_rows,
    matrix_to_list_array,
    list_array_to_matrix,
)
from pricewright.workspace import materialize

# Approximate limit on the number of values in a block's term vectors (256 MB).
_BLOCK_CELLS = 2**25
# Limit on nonzero entries per block, which applies when texts share most of their terms.
_BLOCK_ENTRIES = 2**21
# Above this width, one sum per element no longer fits whole-stage code generation.
_MAX_CODEGEN_SUMS = 64
_TEXT_COLUMNS = ["block", "text_id", "n_rows"]


def sum_vectors(column: str, width: int) -> Column:
    """Return the element-wise sum of an array column, using map-side partial aggregation."""
    if width <= _MAX_CODEGEN_SUMS:
        return F.expr(
            f"array({', '.join(f'sum({column}[{i}])' for i in range(width))})"
        )
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


@dataclass(frozen=True)
class TermMatrix:
    """Block-partitioned sparse TF-IDF matrix for one text column.

    ``texts`` has one row per text: ``block``, ``text_id``, ``n_rows``, ``terms``, ``weights``.
    ``routes`` is the routing table that lists the terms used by each block.
    """

    texts: DataFrame
    routes: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, corpus: DataFrame, vocabulary: DataFrame, width: int) -> TermMatrix:
        """Build the TF-IDF matrix, sizing blocks for products with vectors of up to ``width``."""

        def apply_tfidf_weights(
            texts: pa.Table, block_vocabulary: pa.Table
        ) -> pa.Table:
            terms = block_vocabulary["term"].combine_chunks()
            rows = build_sparse_rows(texts, terms).weighted_by(
                block_vocabulary["idf"].to_numpy()
            )
            with_terms = texts.select(_TEXT_COLUMNS).append_column(
                "terms", rows.by_row(terms.take(rows.columns))
            )
            return with_terms.append_column("weights", rows.by_row(rows.values))

        n_blocks = _estimate_n_blocks(corpus, width)
        counts = corpus.select(
            _block_id_column(n_blocks),
            "text_id",
            "n_rows",
            F.col("terms.term").cast("array<string>").alias("terms"),
            F.col("terms.term_count").cast("array<double>").alias("weights"),
        )
        block_terms = counts.select(
            "block", F.explode("terms").alias("term")
        ).distinct()
        routes = materialize(
            block_terms.join(vocabulary.select("term", "idf"), "term"), "term-routes"
        )
        texts = cls(counts, routes, n_blocks)._per_block(
            routes, apply_tfidf_weights, counts.schema
        )
        return cls(materialize(texts, "term-matrix"), routes.drop("idf"), n_blocks)

    def term_moments(self) -> DataFrame:
        """Return the ``total`` and ``total_square`` of each ``term``'s weights over all rows."""
        entries = self.texts.select(
            "n_rows", F.inline(F.arrays_zip("terms", "weights"))
        )
        weighted = F.col("n_rows") * F.col("weights")
        return entries.groupBy(F.col("terms").alias("term")).agg(
            F.sum(weighted).alias("total"),
            F.sum(weighted * F.col("weights")).alias("total_square"),
        )

    def times(self, term_vectors: DataFrame, width: int) -> DataFrame:
        """Multiply the matrix by one ``vector`` per ``term``, returning a weighted sum per text."""

        def multiply(texts: pa.Table, block_vectors: pa.Table) -> pa.Table:
            rows = build_sparse_rows(texts, block_vectors["term"].combine_chunks())
            product = rows.times(list_array_to_matrix(block_vectors["vector"], width))
            return texts.select(_TEXT_COLUMNS).append_column(
                "vector", matrix_to_list_array(product)
            )

        # Force a sort-merge join: both sides are unbounded, so neither is safe to broadcast.
        routed_vectors = self.routes.join(
            term_vectors.select("term", "vector").hint("merge"), "term"
        )
        schema = self.texts.select(
            *_TEXT_COLUMNS, F.col("weights").alias("vector")
        ).schema
        return self._per_block(routed_vectors, multiply, schema)

    def transposed_times(self, text_vectors: DataFrame, width: int) -> DataFrame:
        """Multiply the transpose by one ``vector`` per text, returning a weighted sum per ``term``.

        Each text is counted ``n_rows`` times.
        """

        def multiply(texts: pa.Table, block_vectors: pa.Table) -> pa.Table:
            order = pc.index_in(
                texts["text_id"], block_vectors["text_id"].combine_chunks()
            ).to_numpy()
            vectors = (
                list_array_to_matrix(block_vectors["vector"], width)[order]
                * texts["n_rows"].to_numpy()[:, None]
            )
            terms = pc.unique(pc.list_flatten(texts["terms"]))
            product = (
                build_sparse_rows(texts, terms).transposed(len(terms)).times(vectors)
            )
            return pa.table({"term": terms, "vector": matrix_to_list_array(product)})

        input_vectors = text_vectors.select("block", "text_id", "vector")
        partial_sums = self._per_block(
            input_vectors, multiply, "term string, vector array<double>"
        )
        return partial_sums.groupBy("term").agg(
            sum_vectors("vector", width).alias("vector")
        )

    def _per_block(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the texts with ``other`` by block and apply ``func``, one task per block."""
        left, right = (
            df.repartitionById(self.n_blocks, "block").groupBy("block")
            for df in (self.texts, other)
        )
        return left.cogroup(right).applyInArrow(func, schema)


def _block_id_column(n_blocks: int) -> Column:
    return F.pmod(F.hash("text_id"), F.lit(n_blocks)).alias("block")


def _estimate_n_blocks(corpus: DataFrame, width: int) -> int:
    """Estimate the block count from distinct terms per block, since fewer blocks shuffle less."""
    n_texts, n_entries = corpus.agg(
        F.count("*"), F.sum(F.size("terms.term_count") + 1)
    ).first()
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_entries = n_entries or 0
    max_blocks = max(parallelism, math.ceil(n_entries * width / _BLOCK_CELLS))
    n_blocks = max(parallelism, math.ceil(n_entries / _BLOCK_ENTRIES))
    while n_blocks < max_blocks:
        block_terms = corpus.select(
            _block_id_column(n_blocks), F.explode("terms.term").alias("term")
        )
        block_sizes = block_terms.groupBy("block").agg(
            F.approx_count_distinct("term").alias("n_terms")
        )
        n_vectors = (
            block_sizes.agg(F.max("n_terms")).first()[0] or 0
        ) + n_texts / n_blocks
        if n_vectors * width <= _BLOCK_CELLS:
            return n_blocks
        n_blocks *= math.ceil(n_vectors * width / _BLOCK_CELLS)
    return max_blocks
