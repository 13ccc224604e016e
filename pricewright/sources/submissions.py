"""Read and write submissions: CSV files of one model version's predicted prices."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.functions import nan_to_null
from pricewright.sources.csv_files import DIALECT, write_csv
from pricewright.sources.folders import Folder, version_path
from pricewright.spec import FeatureSpec


def project_predictions(predictions_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select the ID and price of every row, keeping duplicates."""
    return predictions_df.select(
        spec.id_column, nan_to_null(spec.target).alias(spec.target)
    )


def csv_sink(
    predictions_df: DataFrame, spec: FeatureSpec, root: str, version: str
) -> str:
    """Write the folder ``submission_<version>`` and return its path.

    Files are written to a staging folder first, so a failed write leaves any existing submission
    intact. On success, the existing submission is archived in ``<root>/_replaced`` and replaced.
    """
    spark = predictions_df.sparkSession
    target = Folder(spark, version_path(root, "submission", version))
    unique_name = f"submission_{version}-{uuid.uuid4().hex[:8]}"
    staging = Folder(spark, root) / f"_{unique_name}"
    archive = Folder(spark, root) / "_replaced"
    write_csv(project_predictions(predictions_df, spec), staging.path)
    if target.exists():
        archive.create()
        target.move_to(archive / unique_name)
    staging.move_to(target)
    return target.path


def read_submission(
    spark: SparkSession, spec: FeatureSpec, root: str, version: str
) -> DataFrame:
    """Read a submission. IDs such as ``NA`` are never treated as missing values."""
    return spark.read.options(**DIALECT).csv(
        version_path(root, "submission", version),
        schema=StructType().add(spec.id_column, "string").add(spec.target, "double"),
        multiLine=True,
        # With the default nullValue, a quoted empty ID would also be read as null.
        nullValue="\0",
    )
