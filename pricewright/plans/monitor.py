"""Data drift monitoring between the training data and the scoring data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.features.tfidf import (
    TERM_KEY,
    build_corpus,
    join_to_source_rows,
    find_unknown_terms,
)
from pricewright.operators.categories import CATEGORY_KEY, stack_categories
from pricewright.operators.joins import skew_aware_join
from pricewright.operators.statistics import compute_column_stats
from pricewright.spec import FeatureSpec


def build_drift_report(
    train_df: DataFrame, scoring_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compare each numeric feature's mean and missing rate in both datasets, before imputation."""
    train_stats = compute_column_stats(train_df, spec.numeric)
    scoring_stats = compute_column_stats(scoring_df, spec.numeric)
    return train_stats.join(scoring_stats, "feature_name").select(
        "feature_name",
        train_stats["mean"].alias("train_mean"),
        scoring_stats["mean"].alias("scoring_mean"),
        train_stats["stddev"].alias("train_stddev"),
        train_stats["missing_share"].alias("train_missing_share"),
        scoring_stats["missing_share"].alias("scoring_missing_share"),
    )


def find_unseen_categories(
    scoring_df: DataFrame, dictionary: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return the categories that scoring encodes as unknown, with affected row and drug counts."""
    unpivoted_df = stack_categories(scoring_df, spec.categories, keep=[spec.id_column])
    return (
        skew_aware_join(
            unpivoted_df.filter(F.isnotnull("category")),
            dictionary,
            CATEGORY_KEY,
            "left_anti",
        )
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(spec.id_column).alias("n_drugs"),
        )
        .withColumn("row_share", F.try_divide("n_rows", F.lit(scoring_df.count())))
    )


def unseen_terms(
    scoring_df: DataFrame, vocabulary: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return out-of-vocabulary terms. ``n_blind_rows`` counts rows that have no known term."""
    unknown_terms = find_unknown_terms(build_corpus(scoring_df, spec.texts), vocabulary)
    return (
        join_to_source_rows(
            unknown_terms, scoring_df, spec.texts, keep=[spec.id_column]
        )
        .groupBy(*TERM_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(spec.id_column).alias("n_drugs"),
            F.count_if("is_blind").alias("n_blind_rows"),
        )
    )
