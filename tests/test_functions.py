import math
import sys
import unicodedata
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from pricewright import functions
from pricewright.functions import CycleMode
from pricewright.sources.tables import create_small_table
from tests import brute_force


def apply_column_function(spark, function, values, data_type="string"):
    df = create_small_table(spark, ((value,) for value in values), f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


@pytest.fixture(scope="module")
def all_characters():
    assigned = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    return [
        "x".join(assigned[start : start + 500])
        for start in range(0, len(assigned), 500)
    ]


def test_normalize_text_preserves_accents_and_nulls(spark):
    cases = {
        "  Boîte\tDE\N{NO-BREAK SPACE} 30\x1f": "boîte de 30",
        " \r\n": "",
        None: None,
    }
    assert_function_outputs(spark, functions.normalize_text, cases)


def test_normalize_text_matches_python_for_all_characters(spark, all_characters):
    expected = [" ".join(text.lower().split()) for text in all_characters]
    assert (
        apply_column_function(spark, functions.normalize_text, all_characters)
        == expected
    )


def test_fold_ascii_drops_characters_without_ascii_decomposition(spark):
    cases = {
        "Éthinyl cœur µg ½ ﬁl": "ethinyl cur g 12 fil",
        "Łódź™": "odzTM",
        None: None,
    }
    assert_function_outputs(spark, functions.fold_ascii, cases)


def test_fold_ascii_matches_python_for_all_characters(spark, all_characters):
    expected = list(map(brute_force.fold, all_characters))
    assert (
        apply_column_function(spark, functions.fold_ascii, all_characters) == expected
    )


def test_words_extracts_tokens_of_two_or_more_characters(spark):
    cases = {
        "d'Éthinyl, b12 a 0,5 x_y b12": ["ethinyl", "b12", "x_y", "b12"],
        "-": [],
        None: [],
    }
    assert_function_outputs(spark, functions.words, cases)


def test_parse_percent_accepts_only_integers(spark):
    valid = dict.fromkeys(
        ["65%", "65\N{NO-BREAK SPACE}%", "065%", " 65", "6%5%", "+65%\n"], 0.65
    )
    invalid = dict.fromkeys(["6.5%", "65%;30%", "6 5", "N/A", "", "٦٥", "9" * 19, None])
    assert_function_outputs(
        spark, functions.parse_percent, valid | invalid | {"650%": 6.5, "-5%": -0.05}
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "19620101": date(1962, 1, 1),
        "0001-01-01": date.min,
    }
    out_of_range = ["2019-02-30", "20191301", "0000-01-01", "1500-02-29"]
    malformed = [
        "2019-2-3",
        " 2019-02-03",
        "2019-02-03\n",
        "2019-0203",
        "31/12/2011",
        "",
        None,
    ]
    assert_function_outputs(
        spark, functions.parse_date, valid | dict.fromkeys(out_of_range + malformed)
    )


def test_parse_date_supports_custom_format(spark):
    cases = {"31/12/2011": date(2011, 12, 31), "31/02/2011": None}
    assert_function_outputs(
        spark, lambda column: functions.parse_date(column, "dd/MM/yyyy"), cases
    )


def test_weeks_from_is_fractional_and_negative_for_past_dates(spark):
    cases = {date(2019, 12, 17): -15 / 7, date(2020, 1, 8): 1.0, None: None}
    assert_function_outputs(
        spark,
        lambda column: functions.weeks_from(column, date(2020, 1, 1)),
        cases,
        "date",
    )


def test_marketing_cycle_requires_both_dates_in_either_mode(spark):
    dates = [(date(2020, 1, 15), date(2020, 1, 1)), (date(2020, 1, 15), None)]
    df = create_small_table(spark, dates, "declared date, authorized date")
    cycles = df.select(
        *(functions.marketing_cycle(*df.columns, mode) for mode in CycleMode)
    )
    assert cycles.collect() == [(18276 / 7, 2.0), (None, None)]


def test_exp_prediction_inverts_log_target(spark):
    logs = apply_column_function(spark, functions.log_target, [1.0, 12.5], "double")
    assert logs == pytest.approx([0.0, math.log(12.5)])
    assert apply_column_function(
        spark, functions.exp_prediction, logs, "double"
    ) == pytest.approx([1.0, 12.5])


@pytest.mark.parametrize("price", [0.0, -1.0, math.nan, math.inf, None])
def test_log_target_raises_on_invalid_price(spark, price):
    assert apply_column_function(
        spark, functions.is_usable_price, [price], "double"
    ) == [False]
    with pytest.raises(SparkRuntimeException, match="finite and above 0"):
        apply_column_function(spark, functions.log_target, [price], "double")


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 1.5), (2.0, 2.0), (4.0, 3.0)], (0.25, 5 / 12, 41 / 56, 25.0)),
        ([(2.0, 2.0), (2.0, 2.0)], (0.0, 0.0, 1.0, 0.0)),
        ([(2.0, 3.0), (2.0, 2.0)], (0.25, 0.5, 0.0, 25.0)),
        ([(0.0, 1.0)], (2.0**52, 1.0, 0.0, math.inf)),
        ([(0.0, 0.0), (0.0, 1.0)], (2.0**51, 0.5, 0.0, math.nan)),
        ([(0.0, None)], (None, None, None, None)),
        ([], (None, None, None, None)),
    ],
)
def test_mape_mse_r2_and_unguarded_mape(spark, pairs, expected):
    df = create_small_table(spark, pairs, "logprice double, prediction double")
    actual = df.agg(*functions.error_metrics(), functions.mape_percent()).first()
    assert tuple(actual) == pytest.approx(expected, nan_ok=True)
