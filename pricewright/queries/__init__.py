"""Predefined queries that apply the library to the drug tables.

Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame. Queries that
fit models also accept a training budget. Queries that write tables accept an ``output_dir``, which
defaults to a scratch directory on shared storage.
"""
