"""Queries for input data quality and for drift between training and scoring data."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.drugs import CATEGORICAL_FEATURES, DRUG_ID, DRUG_SPEC, PRICE
from pricewright.operators.statistics import approx_quantiles
from pricewright.plans import audit, monitor
from pricewright.plans.prepare import get_joinable_packs
from pricewright.queries.inputs import RAW_TABLES, DataFolder
from pricewright.session import run_together
from pricewright.spec import LABEL
from pricewright.workspace import create_scratch_dir, write_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every value that is invalid for training or scoring, and write the offending rows."""
    data = DataFolder(spark, data_dir)
    findings_df = audit.validate_inputs({name: data[name] for name in RAW_TABLES})
    return write_table(
        findings_df, f"{create_scratch_dir(spark, 'validation')}/findings"
    ).drop("row")


def join_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the joins drop or fan out each drug, and why."""
    data = DataFolder(spark, data_dir)
    return audit.join_row_audit(data["drugs_train"], data["drugs_test"], data.lookups)


def packaging_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions with conflicting packaging rows, which cause join fan-out."""
    data = DataFolder(spark, data_dir)
    packs = get_joinable_packs(data["packaging"])
    return audit.packaging_conflicts(data["drugs_train"], data["drugs_test"], packs)


def conflicting_drug_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training drugs that were corrected without removing the old row, and what changed."""
    return audit.conflicting_drug_rows(DataFolder(spark, data_dir)["drugs_train"])


def unmatched_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions with no packaging match, along with any near match.

    Training drops these drugs, while scoring imputes their packaging features.
    """
    data = DataFolder(spark, data_dir)
    return audit.unmatched_descriptions(
        data["drugs_train"], data["drugs_test"], data["packaging"]
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of drugs, packs, categories and terms, to size a training run."""
    data = DataFolder(spark, data_dir)
    return audit.distinct_profile(
        data["drugs_train"], data["packaging"], data["ingredients"]
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric feature and of the price, to detect outliers."""
    columns = [*DRUG_SPEC.numeric, PRICE, LABEL]
    return approx_quantiles(DataFolder(spark, data_dir).training, columns, PERCENTILES)


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric features in training and scoring, to show where mean imputation is poor."""
    data = DataFolder(spark, data_dir)
    return monitor.build_drift_report(data.training, data.scoring, DRUG_SPEC)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unseen category values, which scoring masks. A high count calls for retraining."""
    data = DataFolder(spark, data_dir)
    scoring_df, dictionary_df = run_together(
        spark,
        [
            lambda: data.stored_scoring([DRUG_ID, *CATEGORICAL_FEATURES]),
            data.fit_dictionary,
        ],
    )
    return monitor.find_unseen_categories(scoring_df, dictionary_df, DRUG_SPEC)


def unseen_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary ingredient and company terms, which scoring ignores."""
    data = DataFolder(spark, data_dir)
    scoring_df, vocabulary_df = run_together(
        spark,
        [lambda: data.stored_scoring([DRUG_ID, *DRUG_SPEC.texts]), data.fit_vocabulary],
    )
    return monitor.unseen_terms(scoring_df, vocabulary_df, DRUG_SPEC)
