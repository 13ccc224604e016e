"""Helpers for keying documents and joining results onto them, whatever their other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roughly 100 MB as a hash table.
MAX_BROADCAST_ITEMS = 1_000_000


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents even with duplicate or null ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(rows, "_record")
    with_struct = rows.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def broadcast_if_small(df: DataFrame, n_items: Column | int = 1) -> DataFrame:
    """Broadcast ``df`` if it is small, to avoid shuffling the texts on the other side of a join.

    ``n_items`` is the number of fixed-size items (keys or spans) in each row.
    """
    total_items = df.agg(F.sum(F.lit(n_items))).first()[0] or 0
    return F.broadcast(df) if total_items <= MAX_BROADCAST_ITEMS else df


def join_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Left join a table of unique document keys and arrays as column ``name``; null if unmatched."""
    key_col = unique_column_name(docs, "_key")
    keyed_docs = docs.withColumn(key_col, document_key())
    lookup = broadcast_if_small(findings.toDF(key_col, name), 1 + F.size(name))
    return keyed_docs.join(lookup, key_col, "left").drop(key_col)


def sample_labels(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for up to ``max_rows`` of ``docs``, sampled by id hash.

    Only values of 0 or 1 in ``column`` count as labels. Documents labelled as both are excluded.
    """
    valid_labels = labels.filter(F.col(column).isin(0, 1)).select(
        "doc_id", F.col(column).alias("label")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return sample.select("doc_id", F.col("label").cast("int"))
