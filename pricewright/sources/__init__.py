"""Readers and writers for tables, CSV files and versioned folders."""
