"""Read and write CSV files with headers, resolving columns by name and inferring types."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import quoted
from pricewright.operators.joins import skew_aware_join
from pricewright.operators.statistics import describe_columns
from pricewright.sources.csv_records import read_records
from pricewright.sources.csv_syntax import (
    is_number,
    null_if_missing,
    split_fields,
    unquote,
)
from pricewright.sources.tables import create_small_table
from pricewright.spec import require_column_names
from pricewright.workspace import ScratchSpace, materialize

# By default Spark escapes with backslashes, trims on write and matches columns across files by position.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
}


class CsvScanResult(NamedTuple):
    """The valid ``rows`` of a CSV input and its ``rejected`` records, each with a ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def csv_scan(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> CsvScanResult:
    """Read a CSV file with a header, or a folder of them. Large files are split across tasks.

    ``types`` selects columns by name, regardless of their position in each file. A missing column
    raises an error, and a value that cannot be cast becomes null. Without ``types``, the columns
    of all files are returned and fully numeric ones are cast to double. Missing-value markers
    become null. Records with too many fields are rejected; short records are padded with nulls.
    """
    raw_df, rejected_df = scan_csv_as_strings(spark, path, types)
    if types is None:
        types = {
            row.column_name: "double" if row.inferred_type == "number" else "string"
            for row in infer_types(raw_df).collect()
        }
    cast_exprs = (
        f"try_cast({quoted(name)} AS {data_type}) AS {quoted(name)}"
        for name, data_type in types.items()
    )
    return CsvScanResult(raw_df.selectExpr(*cast_exprs), rejected_df)


def scan_csv_as_strings(
    spark: SparkSession, path: str, columns: Collection[str] | None = None
) -> CsvScanResult:
    """Like ``csv_scan``, but keep all values as strings. Files are parsed once for both outputs."""
    with ScratchSpace(spark, "csv-records") as scratch:
        records_df = read_records(spark, path, scratch)
        column_names, layouts_df = _read_headers(records_df, columns, path)
        fields_df = (
            skew_aware_join(records_df, layouts_df, ["file"])
            .filter("position != header_position")
            .withColumn("fields", split_fields("record"))
        )
        cell_columns = [f"cell_{index}" for index in range(len(column_names))]
        parsed_df = fields_df.selectExpr(
            "if(size(fields) > width, record, NULL) AS misfit",
            *(
                f"get(fields, places[{index}]) AS {column}"
                for index, column in enumerate(cell_columns)
            ),
        )
        for transform in (unquote, null_if_missing):
            parsed_df = parsed_df.selectExpr(
                "misfit",
                *(f"{transform(column)} AS {column}" for column in cell_columns),
            )
        parsed_df = materialize(parsed_df, "csv")
    return CsvScanResult(
        parsed_df.filter(F.isnull("misfit")).select(cell_columns).toDF(*column_names),
        parsed_df.filter(F.isnotnull("misfit")).select(
            F.lit(path).alias("source"),
            F.lit("too_many_fields").alias("reason"),
            F.col("misfit").alias("record"),
        ),
    )


def _read_headers(
    records_df: DataFrame, columns: Collection[str] | None, path: str
) -> tuple[list[str], DataFrame]:
    """Return the output column names and each file's header layout.

    A layout holds the header's position, its field count (``width``) and the index of each output
    column in it (``places``).
    """
    first_records_df = records_df.groupBy("file").agg(
        F.min(F.struct("position", "record")).alias("first")
    )
    header_rows = (
        first_records_df.select(
            "file", "first.position", split_fields("first.record").alias("titles")
        )
        .withColumn("titles", F.expr(f"transform(titles, title -> {unquote('title')})"))
        .collect()
    )
    distinct_headers = sorted({tuple(header) for _, _, header in header_rows})
    for header in distinct_headers or [()]:
        require_column_names(header, columns or (), path)
    column_names = list(columns or dict.fromkeys(chain(*distinct_headers)))
    layouts = (
        (
            file_id,
            position,
            len(header),
            [header.index(name) if name in header else None for name in column_names],
        )
        for file_id, position, header in header_rows
    )
    position_type = records_df.schema["position"].dataType.simpleString()
    schema = (
        f"file bigint, header_position {position_type}, width int, places array<int>"
    )
    return column_names, create_small_table(records_df.sparkSession, layouts, schema)


def infer_types(df: DataFrame) -> DataFrame:
    """Classify each string column as ``empty``, ``number`` or ``text`` based on all its values."""
    return describe_columns(
        df,
        df.columns,
        label="column_name",
        inferred_type=f"CASE bool_and({is_number('{0}')}) "
        "WHEN true THEN 'number' WHEN false THEN 'text' ELSE 'empty' END",
        n_rows="count(*)",
        n_missing="count(*) - count({0})",
    )


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new folder of CSV files, each with a header. Nulls become empty fields."""
    df.write.options(**DIALECT).csv(path, compression=compression)
