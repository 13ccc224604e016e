"""Report tables for inspecting fitted feature state and featurized data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.features.components import TextComponents
from pricewright.features.featurizer import Featurizer
from pricewright.features.tfidf import count_distinct_texts
from pricewright.functions.columns import quoted
from pricewright.operators.categories import compute_column_modes
from pricewright.sources.tables import create_small_table, union_all
from pricewright.spec import FEATURES, short_name


def build_state_report(
    means: DataFrame,
    modes: DataFrame,
    dictionary: DataFrame,
    vocabularies: Sequence[DataFrame],
) -> DataFrame:
    """Union means, modes, codes and IDF weights as (kind, column_name, entry, amount) rows."""

    def to_report_schema(
        df: DataFrame, kind: str, name_column: str, entry: Column, amount_column: str
    ) -> DataFrame:
        selected_df = df.select(
            F.lit(kind), name_column, entry, F.col(amount_column).cast("double")
        )
        return selected_df.toDF("kind", "column_name", "entry", "amount")

    return union_all(
        [
            to_report_schema(means, "mean", "feature_name", F.lit(""), "mean_value"),
            to_report_schema(
                modes, "mode", "column_name", F.col("mode_value"), "n_mode"
            ),
            to_report_schema(
                dictionary, "code", "column_name", F.col("category"), "code"
            ),
            *(
                to_report_schema(terms, "idf", "text_column", F.col("term"), "idf")
                for terms in vocabularies
            ),
        ]
    )


def describe_state(featurizer: Featurizer) -> DataFrame:
    """Return a featurizer's fitted state in the schema of ``build_state_report``."""
    dictionary = featurizer.tabular.dictionary
    spark = dictionary.sparkSession
    return build_state_report(
        create_small_table(
            spark,
            featurizer.tabular.means.items(),
            "feature_name string, mean_value double",
        ),
        compute_column_modes(dictionary.drop("code"), featurizer.spec.categories),
        dictionary,
        [
            text.terms_table(spark).withColumn("text_column", F.lit(text.column))
            for text in featurizer.texts
        ],
    )


def describe_feature_positions(
    featurized_df: DataFrame, featurizer: Featurizer
) -> DataFrame:
    """Return each feature's index, name, role and ``mean_square`` over all rows."""
    layout = featurizer.layout
    mean_squares = [None] * len(layout)
    if not featurized_df.isEmpty():
        summary = Summarizer.metrics("normL2", "count").summary(F.col(FEATURES))
        norms, n_rows = featurized_df.agg(summary).first()[0]
        mean_squares = norms.toArray() ** 2 / n_rows
    return create_small_table(
        featurized_df.sparkSession,
        (
            (i, feature.name, feature.role, mean_squares[i])
            for i, feature in enumerate(layout)
        ),
        "feature_index int, feature_name string, feature_role string, mean_square double",
    )


def describe_vectors(featurized_df: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Unpack feature vectors into readable columns, with a schema independent of the data.

    Numeric and categorical features become named columns. ``n_features`` is the vector size, and
    each text column's components are reduced to their squared L2 norm, e.g. ``activ_norm2``.
    """
    spec = featurizer.spec
    column_types = dict.fromkeys(spec.numeric, "DOUBLE") | dict.fromkeys(
        spec.categories, "INT"
    )
    exprs = [
        f"CAST({FEATURES}[{i}] AS {dtype}) AS {quoted(name)}"
        for i, (name, dtype) in enumerate(column_types.items())
    ]
    exprs.append(f"size({FEATURES}) AS n_features")
    start = len(column_types) + 1
    for text in featurizer.texts:
        block = f"slice({FEATURES}, {start}, {text.n_components})"
        name = quoted(f"{short_name(text.column)}_norm2")
        exprs.append(
            f"aggregate({block}, 0D, (total, value) -> total + value * value) AS {name}"
        )
        start += text.n_components
    array_df = featurized_df.withColumn(FEATURES, vector_to_array(F.col(FEATURES)))
    return array_df.selectExpr("*", *exprs).drop(FEATURES)


def text_scores(df: DataFrame, text: TextComponents) -> DataFrame:
    """Return the ``score`` of each distinct text on each ``component``, with its ``n_rows``."""
    scored_df = text.whiten(
        count_distinct_texts(df, [text.column]), "scores", source="text_value"
    )
    exploded_df = scored_df.select(
        "*", F.posexplode_outer("scores").alias("component", "score")
    )
    return exploded_df.filter(F.isnotnull("component")).drop("scores")


def describe_feature_shapes(
    spark: SparkSession,
    texts: Sequence[TextComponents],
    rows_by_stage: Mapping[str, int],
) -> DataFrame:
    """Return row, term and component counts per stage for each text block and their ``total``."""
    blocks = [(text.column, text.n_terms, text.n_components) for text in texts]
    blocks.append(
        (
            "total",
            sum(text.n_terms for text in texts),
            sum(text.n_components for text in texts),
        )
    )
    return create_small_table(
        spark,
        (
            (stage, name, n_rows, *dimensions)
            for stage, n_rows in rows_by_stage.items()
            for name, *dimensions in blocks
        ),
        "stage string, block_name string, n_rows bigint, n_terms bigint, n_components int",
    )
