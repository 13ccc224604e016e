"""Queries that read and write CSV and upsert delivered files into a stored table."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.drugs import DRUG_SPEC, UNLABELED_DRUG_COLUMNS
from pricewright.models.price_model import DEFAULT_VERSION
from pricewright.plans.upsert import DeliveredDrugs
from pricewright.queries.inputs import RAW_TABLES, DataFolder, get_output_table
from pricewright.session import run_together
from pricewright.sources import submissions
from pricewright.sources.csv_files import infer_types, scan_csv_as_strings
from pricewright.sources.deliveries import (
    DELIVERY_ID,
    SENT_AT,
    check_deliveries,
    scan_deliveries,
)
from pricewright.sources.tables import union_all
from pricewright.workspace import create_scratch_dir

MERGE_BATCHES = 3


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the records of all delivered files, writing rejects to ``rejected_records``."""
    scan = scan_deliveries(
        DataFolder(spark, data_dir)["drug_deliveries"], UNLABELED_DRUG_COLUMNS
    )
    get_output_table(spark, output_dir, "rejected_records").replace(scan.rejected)
    return scan.rows.drop(SENT_AT)


def delivery_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against the expected schema before scoring."""
    return check_deliveries(
        DataFolder(spark, data_dir)["drug_deliveries"], UNLABELED_DRUG_COLUMNS
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each raw table column after a CSV round trip."""
    data = DataFolder(spark, data_dir)

    def infer_table_types(table_name: str) -> DataFrame:
        raw_df = scan_csv_as_strings(spark, data.export_csv(table_name)).rows
        return infer_types(raw_df).select(F.lit(table_name).alias("table_name"), "*")

    return union_all(
        run_together(spark, [partial(infer_table_types, name) for name in RAW_TABLES])
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training prices as a submission twice, to simulate a rerun, and read it back."""
    labeled_df = DataFolder(spark, data_dir)["drugs_train"]
    output_root = output_dir or create_scratch_dir(spark, "submissions")
    for _ in range(2):
        submissions.csv_sink(labeled_df, DRUG_SPEC, output_root, DEFAULT_VERSION)
    return submissions.read_submission(spark, DRUG_SPEC, output_root, DEFAULT_VERSION)


def upsert_delivered_drugs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all files in batches by delivery ID and return each drug's latest records.

    Records are written to ``delivered_drugs`` and rejects to ``rejected_records``.
    """
    deliveries = DataFolder(spark, data_dir)["drug_deliveries"]
    output_root = output_dir or create_scratch_dir(spark, "deliveries")
    target_table = DeliveredDrugs(spark, f"{output_root}/delivered_drugs")
    quantiles = [i / MERGE_BATCHES for i in range(1, MERGE_BATCHES)]
    upper_bounds = (
        deliveries.agg(F.percentile_approx(DELIVERY_ID, quantiles)).first()[0] or []
    )
    cumulative_filters = [
        F.lit(False),
        *(F.col(DELIVERY_ID) <= bound for bound in upper_bounds),
        F.lit(True),
    ]
    rejected_dfs = [
        target_table.merge(deliveries.filter(current & ~previous))
        for previous, current in pairwise(cumulative_filters)
    ]
    get_output_table(spark, output_root, "rejected_records").replace(
        union_all(rejected_dfs)
    )
    return target_table.read()
