"""Percentage parsing, NaN handling and the log transform used to model prices."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName, as_column

# At most 18 digits, so that the number always fits a 64-bit integer.
_INTEGER_PATTERN = r"\A\p{IsWhite_Space}*+([+-]?[0-9]{1,18})\p{IsWhite_Space}*+\z"


def parse_percent(text: ColumnOrName) -> Column:
    """Parse an integer percentage: ``65%`` gives 0.65. Other text, even ``6.5%``, gives null."""
    digits = F.regexp_extract(
        F.replace(text, F.lit("%"), F.lit("")), _INTEGER_PATTERN, 1
    )
    return digits.try_cast("bigint") / 100


def nan_to_null(column: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null."""
    return F.nanvl(as_column(column).cast("double"), F.lit(None))


def is_usable_price(price: ColumnOrName) -> Column:
    """Check that the price is finite and positive, and so has a finite log. Never returns null."""
    value = as_column(price)
    # Spark orders NaN above infinity, so the upper bound rules out both.
    return value.isNotNull() & (value > 0) & (value < math.inf)


def log_target(price: ColumnOrName) -> Column:
    """Return the natural log of a price. Invalid prices fail the job, so filter them out first."""
    price_str = F.coalesce(as_column(price).cast("string"), F.lit("null"))
    error = F.raise_error(
        F.concat(F.lit("a price must be finite and above 0, not "), price_str)
    )
    return F.when(is_usable_price(price), F.log(price)).otherwise(error)


def exp_prediction(log_price: ColumnOrName) -> Column:
    """Convert a predicted log price back to price units, with no bias correction."""
    return F.exp(log_price)
