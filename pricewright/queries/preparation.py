"""Queries that clean and join the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import functions
from pricewright.drugs import (
    COMPANY,
    CYCLE_FEATURES,
    DESCRIPTION,
    DRUG_ID,
    REIMBURSEMENT_RATE,
)
from pricewright.functions import CycleMode, DateOptions
from pricewright.plans import prepare
from pricewright.queries.inputs import DataFolder, get_output_table
from pricewright.sources.tables import union_all


def prepare_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the training rows, writing drugs with an invalid price to ``unusable_prices``."""
    data = DataFolder(spark, data_dir)
    invalid_df = prepare.unusable_prices(data["drugs_train"])
    get_output_table(spark, output_dir, "unusable_prices").replace(invalid_df)
    return data.training


def prepare_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring rows before imputation, including drugs with no matching packaging."""
    return DataFolder(spark, data_dir).scoring


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw description and company name to its normalized form, to show which ones merge."""
    data = DataFolder(spark, data_dir)
    drugs = data["drugs_train"]
    sources = [
        drugs.select(F.lit("drug_description"), DESCRIPTION),
        drugs.select(F.lit("company"), COMPANY),
        data["packaging"].select(F.lit("pack_description"), DESCRIPTION),
    ]
    return (
        union_all(source.toDF("source_name", "raw_text") for source in sources)
        .filter(F.isnotnull("raw_text"))
        .groupBy("source_name", "raw_text")
        .agg(
            functions.normalize_text("raw_text").alias("normalized"),
            F.count("*").alias("n_rows"),
        )
    )


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each drug's reimbursement rate as a fraction, flagging missing or unparsable values."""
    status = (
        F.when(F.isnull("raw_rate"), "missing")
        .when(F.isnull("rate"), "unparsable")
        .otherwise("ok")
    )
    drugs = DataFolder(spark, data_dir)["drugs_train"]
    rates_df = drugs.select(
        DRUG_ID,
        F.col(REIMBURSEMENT_RATE).alias("raw_rate"),
        functions.parse_percent(REIMBURSEMENT_RATE).alias("rate"),
    )
    return rates_df.withColumn("status", status)


def marketing_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's two parsed dates, their ages in weeks and both marketing cycle variants."""
    cycles_df = prepare.add_cycle_columns(
        DataFolder(spark, data_dir)["drugs_train"], DateOptions()
    )
    elapsed_cycle = functions.marketing_cycle(
        "declared_on", "authorized_on", CycleMode.ELAPSED
    )
    return cycles_df.select(
        DRUG_ID,
        "declared_on",
        "authorized_on",
        *CYCLE_FEATURES,
        elapsed_cycle.alias("elapsed_cycle")
    )


def dedup_packaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct packaging rows with the number of occurrences of each."""
    return prepare.dedup_packaging(DataFolder(spark, data_dir)["packaging"])
