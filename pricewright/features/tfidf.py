"""TF-IDF built from joins and aggregations, so texts and vocabulary can exceed one machine.

Every row is one document. Product texts repeat heavily, so they are first deduplicated into a
*corpus*: one row per distinct text, with its term counts and the number of source rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.features.kernels import counted_terms, compute_tfidf_norms
from pricewright.functions import words
from pricewright.operators.joins import skew_aware_join, fits_broadcast
from pricewright.operators.ranking import add_group_row_numbers
from pricewright.sources.tables import union_all
from pricewright.workspace import materialize

TERM_KEY = ("text_column", "term")
TEXT_KEY = ("text_column", "text_id")
_COUNT_STEP_TEXTS = 500


def text_value(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_id(value: Column | str) -> Column:
    """Return the SHA-256 hash of a text as a fixed-size binary key."""
    return F.unhex(F.sha2(value, 256))


def unpivot_texts(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``text_column`` and ``text_value``, retaining ``keep``."""
    texts = rows.select(*keep, *(text_value(name).alias(name) for name in columns))
    return texts.unpivot(list(keep), list(columns), "text_column", "text_value")


def count_distinct_texts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows (``n_rows``) for each distinct ``text_column`` and ``text_value``."""
    unpivoted = unpivot_texts(rows, columns)
    return unpivoted.groupBy("text_column", "text_value").agg(
        F.count("*").alias("n_rows")
    )


def build_corpus(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct texts in ``columns`` with ``text_id``, ``n_rows`` and ``terms``."""
    return _add_term_counts(
        count_distinct_texts(rows, columns).withColumn("text_id", text_id("text_value"))
    )


def build_document_corpus(
    documents: DataFrame, id_column: str, column: str
) -> DataFrame:
    """Build a corpus from long texts with unique ids, where deduplication isn't worth a shuffle."""

    @F.arrow_udf("array<struct<term string, term_count bigint>>")
    def count_terms(texts: pa.Array) -> pa.Array:
        # Spark's higher-order functions would take several interpreted steps per word.
        offsets = range(0, len(texts), _COUNT_STEP_TEXTS)
        return pa.concat_arrays(
            [
                counted_terms(texts.slice(offset, _COUNT_STEP_TEXTS))
                for offset in offsets
            ]
        )

    return documents.select(
        F.lit(column).alias("text_column"),
        F.lit(1).cast("bigint").alias("n_rows"),
        F.col(id_column).alias("text_id"),
        count_terms(F.make_valid_utf8(text_value(column))).alias("terms"),
    )


def _add_term_counts(texts: DataFrame) -> DataFrame:
    """Add ``terms``, an array of (term, term_count), by run-length encoding the sorted tokens."""
    tokens, ends = F.col("_tokens"), F.col("_ends")
    run_ends = F.transform(
        tokens, lambda token, i: F.when(~token.eqNullSafe(F.get(tokens, i + 1)), i)
    )
    terms = F.transform(
        ends,
        lambda end, i: F.struct(
            F.get(tokens, end).alias("term"),
            (end - F.coalesce(F.get(ends, i - 1), F.lit(-1)))
            .cast("bigint")
            .alias("term_count"),
        ),
    )
    return (
        texts.withColumn("_tokens", F.sort_array(words("text_value")))
        .withColumn("_ends", F.array_compact(run_ends))
        .select(*texts.columns, terms.alias("terms"))
    )


def explode_terms(corpus: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per text and distinct ``term``, with its ``term_count``."""
    # A plain `inline` would make Spark compute the array a second time, to filter out empty ones.
    entries = corpus.select(*TEXT_KEY, "n_rows", *keep, F.inline_outer("terms"))
    return entries.filter(F.isnotnull("term"))


def compute_term_frequencies(corpus: DataFrame) -> DataFrame:
    """Compute each term's ``doc_freq`` and ``n_occurrences``. Both are additive across batches."""
    return (
        explode_terms(corpus)
        .groupBy(*TERM_KEY)
        .agg(
            F.sum("n_rows").alias("doc_freq"),
            F.sum(F.col("n_rows") * F.col("term_count")).alias("n_occurrences"),
        )
    )


def count_documents(corpus: DataFrame) -> int:
    """Count the source rows of a corpus, including those with no terms."""
    row_counts = corpus.groupBy("text_column").agg(F.sum("n_rows")).collect()
    return max((n_rows for _, n_rows in row_counts), default=0)


def idf(n_documents: int) -> Column:
    """Return the smoothed inverse document frequency, which is 1 for a term in every document."""
    return F.log((1 + n_documents) / (1 + F.col("doc_freq"))) + 1


def tfidf_fit(
    corpus: DataFrame,
    n_documents: int,
    min_df: int = 1,
    max_features: int | None = None,
) -> DataFrame:
    """Build the vocabulary of each text column, with each term's frequencies and ``idf``.

    By default nothing is pruned. Terms in fewer than ``min_df`` documents are dropped, then the
    ``max_features`` most frequent are kept, with ties broken by ascending term.
    """
    terms = compute_term_frequencies(corpus).filter(F.col("doc_freq") >= min_df)
    vocabulary = materialize(terms.withColumn("idf", idf(n_documents)), "vocabulary")
    if max_features is None:
        return vocabulary
    top_terms = [
        vocabulary.filter(F.col("text_column") == name)
        .orderBy(F.desc("n_occurrences"), "term")
        .limit(max_features)
        for (name,) in vocabulary.select("text_column").distinct().collect()
    ]
    return union_all(top_terms or [vocabulary])


def index_terms(vocabulary: DataFrame) -> DataFrame:
    """Add ``term_index``, which numbers each column's terms from 0 in code point order."""
    return add_group_row_numbers(vocabulary, "text_column", "term", "term_index")


def tfidf_transform(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each text's in-vocabulary terms with their L2-normalised TF-IDF ``weight``.

    If the vocabulary is small enough to broadcast, the norm is computed before the terms are
    exploded, which avoids a shuffle. Otherwise it is computed after the join, in a per-text window.
    """
    idf_lookup = vocabulary.drop("doc_freq", "n_occurrences")
    raw_weight = F.col("term_count") * F.col("idf")
    if fits_broadcast(idf_lookup):
        terms_with_norm = explode_terms(
            corpus.withColumn("length", _tfidf_norm_column(idf_lookup)), ["length"]
        )
        entries = terms_with_norm.join(F.broadcast(idf_lookup), list(TERM_KEY))
        return entries.withColumn("weight", raw_weight / F.col("length")).drop("length")
    # Reverse the keys: Spark sorts by a prefix of the first key, which is useless if all rows
    # share that key.
    entries = skew_aware_join(explode_terms(corpus), idf_lookup, TERM_KEY[::-1])
    norm = F.sqrt(
        F.sum(raw_weight * raw_weight).over(Window.partitionBy(*TEXT_KEY[::-1]))
    )
    return entries.select(
        *TERM_KEY, *entries.columns[2:], (raw_weight / norm).alias("weight")
    )


def _tfidf_norm_column(vocabulary: DataFrame) -> Column:
    sc = vocabulary.sparkSession.sparkContext
    idf_broadcast = sc.broadcast(vocabulary.select(*TERM_KEY, "idf").toArrow())

    @F.arrow_udf("double")
    def compute_norms(columns: pa.Array, terms: pa.Array) -> pa.Array:
        return compute_tfidf_norms(columns, terms, idf_broadcast.value)

    return compute_norms("text_column", "terms")


def find_unknown_terms(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each text's out-of-vocabulary terms. ``is_blind`` flags texts with no known term."""
    idf_lookup = vocabulary.select(*TERM_KEY, "idf")
    return (
        skew_aware_join(explode_terms(corpus), idf_lookup, TERM_KEY, "left")
        .withColumn("is_blind", F.count("idf").over(Window.partitionBy(*TEXT_KEY)) == 0)
        .filter(F.isnull("idf"))
    )


def join_to_source_rows(
    text_results: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Join the results for each distinct text back to every source row containing that text."""
    unpivoted = unpivot_texts(rows, columns, keep)
    keyed_rows = unpivoted.select(
        *keep, "text_column", text_id("text_value").alias("text_id")
    )
    return skew_aware_join(
        keyed_rows, materialize(text_results, "text-terms"), TEXT_KEY
    )
