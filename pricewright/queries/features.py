"""Queries for imputation values, category encodings and assembled feature vectors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.drugs import CATEGORICAL_FEATURES, DRUG_ID, DRUG_SPEC
from pricewright.features.featurizer import Featurizer
from pricewright.features.reports import (
    describe_feature_positions,
    describe_state,
    describe_vectors,
)
from pricewright.features.tabular import TabularState
from pricewright.functions import DateOptions
from pricewright.models.price_model import features_load, features_save
from pricewright.operators import categories, statistics
from pricewright.operators.skew import repartition_small_scan
from pricewright.operators.splits import TRAIN, holdout_split
from pricewright.plans.feature_tables import (
    write_scoring_features,
    write_training_features,
)
from pricewright.queries.inputs import DataFolder
from pricewright.session import run_together
from pricewright.sources.tables import union_all
from pricewright.workspace import create_scratch_dir


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mean of each numeric feature, used to impute missing values."""
    return statistics.compute_column_means(
        DataFolder(spark, data_dir).training, DRUG_SPEC.numeric
    )


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mode of each categorical feature, used to impute missing values."""
    counts_df = categories.category_counts(
        DataFolder(spark, data_dir).training, CATEGORICAL_FEATURES
    )
    return categories.compute_column_modes(counts_df, CATEGORICAL_FEATURES)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code for each categorical value seen in training, and for ``<unknown>``."""
    return DataFolder(spark, data_dir).fit_dictionary()


def impute_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values and mask unseen categories in the scoring rows, with counts of each."""
    data = DataFolder(spark, data_dir)
    columns = [*DRUG_SPEC.numeric, *CATEGORICAL_FEATURES]
    state = TabularState.fit(
        data.stored_training(columns), DRUG_SPEC.numeric, CATEGORICAL_FEATURES
    )
    return state.fill_and_count(data.scoring.select(DRUG_ID, *columns))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, role and typical magnitude of each position in the feature vector."""
    training_df = DataFolder(spark, data_dir).stored_training(
        [DRUG_ID, *DRUG_SPEC.inputs]
    )
    featurizer = Featurizer.fit(training_df, DRUG_SPEC)
    return describe_feature_positions(
        featurizer.transform(training_df, [DRUG_ID]), featurizer
    )


def training_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the featurizer, write the labeled vectors, and return them as named columns."""
    data = DataFolder(spark, data_dir)
    output_root = output_dir or create_scratch_dir(spark, "features")
    return describe_vectors(
        *write_training_features(
            repartition_small_scan(data["drugs_train"]), data.lookups, output_root
        )
    )


def scoring_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scoring vectors using a saved featurizer and return them as named columns."""
    data = DataFolder(spark, data_dir)
    output_root = output_dir or create_scratch_dir(spark, "features")
    featurizer = Featurizer.fit(data.stored_training(DRUG_SPEC.inputs), DRUG_SPEC)
    features_save(spark, featurizer, DateOptions(), output_root)
    return describe_vectors(
        *write_scoring_features(
            repartition_small_scan(data["drugs_test"]), data.lookups, output_root
        )
    )


def expand_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the scoring vectors into scalar columns, for tools without vector support."""
    data = DataFolder(spark, data_dir)
    featurizer = Featurizer.fit(data.stored_training(DRUG_SPEC.inputs), DRUG_SPEC)
    return featurizer.expand(featurizer.transform(data.scoring, [DRUG_ID]))


def fitted_state_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload two featurizers: ``latest`` fitted without the holdout, and ``v2`` with it."""
    output_root = create_scratch_dir(spark, "features")
    training_df = DataFolder(spark, data_dir).stored_training(
        [DRUG_ID, *DRUG_SPEC.inputs]
    )
    dfs_by_version = {
        "latest": training_df.filter(holdout_split(training_df, DRUG_ID) == TRAIN),
        "v2": training_df,
    }
    featurizers = run_together(
        spark,
        [partial(Featurizer.fit, df, DRUG_SPEC) for df in dfs_by_version.values()],
    )
    for version, featurizer in zip(dfs_by_version, featurizers, strict=True):
        features_save(spark, featurizer, DateOptions(), output_root, version)

    def describe_saved_state(version: str) -> DataFrame:
        featurizer, _ = features_load(spark, output_root, version)
        return describe_state(featurizer).select(
            F.lit(version).alias("model_version"), "*"
        )

    return union_all(map(describe_saved_state, dfs_by_version))
