"""Column roles and required-column validation for price models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

LABEL = "logprice"
FEATURES = "features"
PREDICTION = "prediction"


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnError``, naming the table and columns, if any ``columns`` are missing."""
    require_column_names(df.columns, columns, table_name)


def require_column_names(
    available_columns: Sequence[str], columns: Iterable[str], table_name: str
) -> None:
    """Like ``require_columns``, but validate a list of column names instead of a DataFrame."""
    missing_columns = [name for name in columns if name not in available_columns]
    if missing_columns:
        raise MissingColumnError(
            f"{table_name} lacks the column(s) {', '.join(missing_columns)}"
        )


def short_name(text_column: str) -> str:
    """Return the abbreviation of a text column used in derived feature names."""
    return text_column[:5]


def component_prefix(text_column: str) -> str:
    """Return the name prefix of a text column's components, as in ``feat_activ_0``."""
    return f"feat_{short_name(text_column)}_"


@dataclass(frozen=True)
class FeatureSpec:
    """The ID, target (price) and feature columns of a product table."""

    id_column: str
    target: str
    numeric: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for role in ("numeric", "categories", "texts"):
            object.__setattr__(self, role, tuple(getattr(self, role)))
        if not self.inputs:
            raise ValueError("a model needs at least one feature column")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"a column can play only one role: {self.columns}")
        if len({component_prefix(name) for name in self.texts}) < len(self.texts):
            raise ValueError(
                f"the text columns {self.texts} would give the same component names: "
                "their first five characters must differ"
            )

    @property
    def inputs(self) -> tuple[str, ...]:
        """The feature columns, in feature vector order."""
        return (*self.numeric, *self.categories, *self.texts)

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns required for training."""
        return (self.id_column, *self.inputs, self.target)
