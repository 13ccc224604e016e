"""Export of feature vectors as tables, for models that are trained or served elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.drugs import DRUG_ID, DRUG_SPEC
from pricewright.features.components import TextOptions
from pricewright.features.featurizer import Featurizer
from pricewright.functions import DateOptions
from pricewright.models.price_model import DEFAULT_VERSION, features_load, features_save
from pricewright.plans.prepare import LookupTables, scoring_rows, training_rows
from pricewright.sources.folders import version_path
from pricewright.sources.stored_table import StoredTable
from pricewright.spec import LABEL
from pricewright.workspace import materialize

# Rows with the same text share hundreds of feature values. Once sorting makes those rows
# adjacent, this codec compresses each repetition to a few bytes.
_VECTOR_CODEC = "zstd"


def write_training_features(
    labeled_df: DataFrame,
    lookups: LookupTables,
    root: str,
    version: str = DEFAULT_VERSION,
    dates: DateOptions = DateOptions(),
    text_options: TextOptions = TextOptions(),
) -> tuple[DataFrame, Featurizer]:
    """Fit and save the featurizer, and write the labelled ``training_vectors_<version>`` table."""
    spark = labeled_df.sparkSession
    train_df = training_rows(labeled_df, lookups, dates).select(
        DRUG_ID, *DRUG_SPEC.inputs, LABEL
    )
    train_df = materialize(
        train_df.sortWithinPartitions(*DRUG_SPEC.texts), "training-rows"
    )
    featurizer = Featurizer.fit(train_df, DRUG_SPEC, text_options)
    features_save(spark, featurizer, dates, root, version)
    path = version_path(root, "training_vectors", version)
    table = StoredTable(spark, path, compression=_VECTOR_CODEC)
    table.replace(featurizer.transform(train_df, [DRUG_ID, LABEL]))
    return table.read(), featurizer


def write_scoring_features(
    unlabeled_df: DataFrame,
    lookups: LookupTables,
    root: str,
    version: str = DEFAULT_VERSION,
) -> tuple[DataFrame, Featurizer]:
    """Write ``scoring_vectors_<version>``, using only the feature state saved under ``root``."""
    spark = unlabeled_df.sparkSession
    featurizer, dates = features_load(spark, root, version)
    scoring_df = scoring_rows(unlabeled_df, lookups, dates).sortWithinPartitions(
        *DRUG_SPEC.texts
    )
    path = version_path(root, "scoring_vectors", version)
    table = StoredTable(spark, path, compression=_VECTOR_CODEC)
    table.replace(featurizer.transform(scoring_df, [DRUG_ID]))
    return table.read(), featurizer
