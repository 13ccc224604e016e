"""Date parsing and date differences in weeks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName, as_column

_EPOCH = date(1970, 1, 1)
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(?:-[0-9]{2}-[0-9]{2}|[0-9]{4})\z"


class CycleMode(StrEnum):
    """Start date of the marketing cycle: 1970-01-01 or the authorization date."""

    EPOCH = "epoch"
    ELAPSED = "elapsed"


@dataclass(frozen=True)
class DateOptions:
    """Options for date features. Saved with the model so that scoring derives the same features.

    Ages are relative to ``as_of``, never the current date. ``pattern`` is a Spark datetime
    pattern for dates not formatted as ``YYYY-MM-DD`` or ``YYYYMMDD``.
    """

    as_of: date = date(2024, 1, 1)
    cycle: CycleMode = CycleMode.EPOCH
    pattern: str | None = None

    def to_json(self) -> dict:
        return {
            "as_of": self.as_of.isoformat(),
            "cycle": str(self.cycle),
            "pattern": self.pattern,
        }

    @classmethod
    def from_json(cls, data: dict) -> DateOptions:
        return cls(
            date.fromisoformat(data["as_of"]), CycleMode(data["cycle"]), data["pattern"]
        )


def parse_date(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a strict ``YYYY-MM-DD`` or ``YYYYMMDD`` date, returning null if it is invalid.

    Pass a Spark datetime ``pattern`` to parse another format instead.
    """
    text = as_column(text).cast("string")
    if pattern is not None:
        return F.try_to_date(text, pattern)
    dashed = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    iso = F.when(F.length(text) == 8, dashed).otherwise(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), iso.try_cast("date"))


def weeks_from(end: ColumnOrName, start: ColumnOrName | date) -> Column:
    """Return the fractional weeks from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, F.lit(start) if isinstance(start, date) else start) / 7


def marketing_cycle(
    declaration_date: ColumnOrName,
    authorization_date: ColumnOrName,
    mode: CycleMode = CycleMode.EPOCH,
) -> Column:
    """Return the weeks from the cycle start to the sale declaration; null if either date is null."""
    if CycleMode(mode) is CycleMode.ELAPSED:
        return weeks_from(declaration_date, authorization_date)
    return F.when(F.isnotnull(authorization_date), weeks_from(declaration_date, _EPOCH))
