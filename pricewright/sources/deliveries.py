"""Parse delivered CSV files, stored one per row in a table's ``csv_text`` column.

Each file has its own header, so there is no common schema and Spark's CSV reader cannot be used.
SQL expressions split the files into records and the records into fields instead.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import typed_literal, quoted
from pricewright.sources.csv_files import CsvScanResult
from pricewright.sources.csv_syntax import (
    null_if_missing,
    split_fields,
    split_records,
    unquote,
)

DELIVERY_ID = "delivery_id"
SENT_AT = "sent_at"
CSV_TEXT = "csv_text"


def scan_deliveries(
    deliveries_df: DataFrame, columns: Collection[str]
) -> CsvScanResult:
    """Parse each file's records into string ``columns``, matched by header name.

    Rows include their file's ``delivery_id`` and ``sent_at``. Extra columns are ignored, and short
    records are padded with nulls. Empty files, files with missing columns and records with more
    fields than their header are rejected.
    """
    records_df = _read_records(_read_headers(deliveries_df, columns), columns)
    quoted_names = list(map(quoted, columns))
    valid_df = records_df.filter(F.isnull("reason")).selectExpr(
        DELIVERY_ID,
        SENT_AT,
        *(
            f"try_element_at(fields, positions[{index}]) AS {name}"
            for index, name in enumerate(quoted_names)
        ),
    )
    for transform in (unquote, null_if_missing):
        valid_df = valid_df.selectExpr(
            DELIVERY_ID,
            SENT_AT,
            *(f"{transform(name)} AS {name}" for name in quoted_names),
        )
    rejected_df = records_df.filter(F.isnotnull("reason")).select(
        DELIVERY_ID, "reason", "record"
    )
    return CsvScanResult(valid_df, rejected_df)


def check_deliveries(deliveries_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Report each file's missing and extra columns, and count records with too few or many fields."""
    files_df = _read_headers(deliveries_df, columns).withColumn(
        "widths", F.transform("records", lambda record: F.size(split_fields(record)))
    )

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    def count_records(widths: Column) -> Column:
        return F.size(widths).cast("bigint")

    return files_df.select(
        DELIVERY_ID,
        "status",
        format_names(F.array_except(_column_names_array(columns), "header")).alias(
            "missing_columns"
        ),
        format_names(F.array_except("header", _column_names_array(columns))).alias(
            "extra_columns"
        ),
        count_records(F.col("widths")).alias("n_records"),
        count_records(F.filter("widths", lambda width: width < F.size("header"))).alias(
            "n_short"
        ),
        count_records(F.filter("widths", lambda width: width > F.size("header"))).alias(
            "n_long"
        ),
    )


def _column_names_array(columns: Collection[str]) -> Column:
    return typed_literal(list(columns), "array<string>")


def _read_headers(deliveries_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add each file's parsed ``header``, raw ``records`` and validation ``status``."""
    header = F.expr(
        f"coalesce(transform(titles, title -> {unquote('title')}), array())"
    )
    status = (
        F.when(F.size("header") == 0, "empty")
        .when(
            F.size(F.array_except(_column_names_array(columns), "header")) > 0,
            "missing_columns",
        )
        .otherwise("ok")
    )
    return (
        deliveries_df.withColumn("lines", split_records(CSV_TEXT))
        .withColumn("titles", split_fields(F.get("lines", 0)))
        .withColumns(
            {"header": header, "records": F.slice("lines", 2, F.size("lines"))}
        )
        .withColumn("status", status)
    )


def _read_records(files_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Explode files into records with ``fields``, column ``positions`` and any rejection ``reason``.

    An invalid file is emitted whole as a single record, so that one scan finds all rejects.
    """
    is_valid_file = F.col("status") == "ok"
    positions = F.transform(
        _column_names_array(columns), lambda name: F.array_position("header", name)
    )
    has_extra_fields = F.size("fields") > F.col("width")
    return (
        files_df.withColumns(
            {"width": F.size("header"), "positions": positions.cast("array<int>")}
        )
        .withColumn(
            "record",
            F.explode(F.coalesce(F.when(~is_valid_file, F.array(CSV_TEXT)), "records")),
        )
        # The explode blocks predicate pushdown, so later filters reuse the fields instead of reparsing.
        .withColumn(
            "fields", F.explode(F.array(F.when(is_valid_file, split_fields("record"))))
        )
        .withColumn(
            "reason",
            F.when(~is_valid_file, F.col("status")).when(
                has_extra_fields, "too_many_fields"
            ),
        )
    )
