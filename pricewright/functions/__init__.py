"""Column expressions. All of them run inside the JVM."""

from pricewright.functions.dates import (
    CycleMode,
    DateOptions,
    marketing_cycle,
    parse_date,
    weeks_from,
)
from pricewright.functions.metrics import error_metrics, mape, mape_percent, mse, r2
from pricewright.functions.numbers import (
    exp_prediction,
    is_usable_price,
    log_target,
    nan_to_null,
    parse_percent,
)
from pricewright.functions.text import fold_ascii, normalize_text, tokenize, words

__all__ = [
    "CycleMode",
    "DateOptions",
    "error_metrics",
    "exp_prediction",
    "fold_ascii",
    "is_usable_price",
    "log_target",
    "mape",
    "mape_percent",
    "marketing_cycle",
    "mse",
    "nan_to_null",
    "normalize_text",
    "parse_date",
    "parse_percent",
    "r2",
    "tokenize",
    "weeks_from",
    "words",
]
