"""Independent DuckDB SQL implementations of the corpus queries, used as references in tests."""

from pathlib import Path


def get_query_sql(name: str) -> str:
    """Return the SQL for query ``name``. The SQL references its input tables by name."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
