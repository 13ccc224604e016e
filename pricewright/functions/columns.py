"""Helpers for referencing columns in the Python API and in SQL expressions.

Transformations applied to dozens of columns are written as SQL strings: every ``Column`` operation
is a call into the JVM, and for a wide table those calls take longer than a small job.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a list or dict of any size to a single literal of the SQL type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
