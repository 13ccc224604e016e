"""Regression metrics as aggregate expressions, for ``agg`` with or without ``groupBy``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName, as_column
from pricewright.spec import LABEL, PREDICTION

_MAPE_EPSILON = 2.0**-52


def _residual(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    return as_column(actual) - as_column(predicted)


def mape_denominator(actual: ColumnOrName) -> Column:
    """Absolute actual value, clamped to at least epsilon so that relative errors stay finite."""
    return F.greatest(F.abs(actual), F.lit(_MAPE_EPSILON))


def mape(actual: ColumnOrName = LABEL, predicted: ColumnOrName = PREDICTION) -> Column:
    """Mean absolute percentage error, as a fraction."""
    return F.avg(F.abs(_residual(actual, predicted)) / mape_denominator(actual))


def mse(actual: ColumnOrName = LABEL, predicted: ColumnOrName = PREDICTION) -> Column:
    """Mean squared error."""
    error = _residual(actual, predicted)
    return F.avg(error * error)


def r2(actual: ColumnOrName = LABEL, predicted: ColumnOrName = PREDICTION) -> Column:
    """Coefficient of determination. For constant actuals, 1 if the fit is perfect, else 0."""
    mean_squared_error = mse(actual, predicted)
    has_variance = F.min(actual) < F.max(actual)
    score = 1 - F.try_divide(mean_squared_error, F.var_pop(actual))
    return F.when(has_variance, score).otherwise(
        (mean_squared_error == 0).cast("double")
    )


def mape_percent(
    actual: ColumnOrName = LABEL, predicted: ColumnOrName = PREDICTION
) -> Column:
    """MAPE in percent with no zero guard: an actual of 0 gives infinity, and 0/0 gives NaN."""
    value = as_column(actual)
    error = _residual(actual, predicted)
    relative_error = (
        F.when(value != 0, F.abs(error / value))
        .when(error == 0, math.nan)
        .when(error != 0, math.inf)
    )
    return 100 * F.avg(relative_error)


def error_metrics(
    actual: ColumnOrName = LABEL, predicted: ColumnOrName = PREDICTION
) -> list[Column]:
    """Return the ``mape``, ``mse`` and ``r2`` aggregates, aliased to those names."""
    return [
        metric(actual, predicted).alias(metric.__name__) for metric in (mape, mse, r2)
    ]
