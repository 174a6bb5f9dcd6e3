"""Tests for column expressions on edge cases where Spark's default behaviour gives misleading results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from aislecast.functions.errors import mae, smape
from aislecast.functions.literals import nested_literal
from aislecast.functions.numbers import (
    finite_or_null,
    safe_divide,
    log_target,
    units_from_log,
)
from aislecast.functions.parsing import parse_export_text, parse_sheet_cell
from aislecast.functions.pricing import (
    any_promo,
    candidate_discount,
    discount_bucket,
    is_full_price,
    observed_discount,
)
from tests.generated import INF, NAN
from tests.support import table

A, B = "a", "b"


def evaluate_expression(spark, expression, data_type, cases):
    """Evaluate the expression for each case, given as a value for column a or a tuple for columns a and b."""
    rows = [
        dict(zip((A, B), case if isinstance(case, tuple) else (case,)))
        for case in cases
    ]
    return [
        row[0]
        for row in table(spark, rows, {A: data_type, B: data_type})
        .select(expression)
        .collect()
    ]


def assert_expression_results(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, data_type, expected)))
        == expected
    )


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    assert evaluate_expression(
        spark, finite_or_null(F.col(A)), "double", [NAN, INF, -INF, None, -1.5]
    ) == [None] * 4 + [-1.5]


def test_safe_divide_returns_zero_for_null_or_non_positive_divisor(spark):
    expected = {
        (6, 4): 1.5,
        (6, 0): 0.0,
        (6, -2): 0.0,
        (6, None): 0.0,
        (None, 2): None,
        (None, 0): 0.0,
    }
    assert_expression_results(
        spark, safe_divide(F.col(A), F.col(B)), "bigint", expected
    )


def test_observed_discount_is_clipped_and_preserves_null(spark):
    expected = {
        (2.0, 1.5): 0.25,
        (2.0, 5.0): -1.0,
        (2.0, -4.0): 1.0,
        (2.0, None): None,
        (None, 1.0): 0.0,
    }
    assert_expression_results(
        spark, observed_discount(F.col(A), F.col(B)), "double", expected
    )


def test_candidate_discount_is_not_clipped(spark):
    assert_expression_results(
        spark,
        candidate_discount(F.col(A), F.col(B)),
        "double",
        {(2.0, 5.0): -1.5, (0.0, 1.0): 0.0},
    )


def test_any_promo_requires_a_flag_equal_to_one(spark):
    assert_expression_results(
        spark,
        any_promo(A, B),
        "int",
        {(0, 1): 1, (None, 1): 1, (2, -1): 0, (None, 0): 0},
    )


def test_discount_bucket_rounds_scaled_value_half_to_even(spark):
    expected = {
        0.575: "0.57",
        0.125: "0.12",
        0.1: "0.1",
        0.15000000000000002: "0.15",
        -0.004: "0.0",
        -1.0: "-1.0",
    }
    assert_expression_results(spark, discount_bucket(F.col(A)), "double", expected)
    assert_expression_results(
        spark,
        is_full_price(F.col(A)),
        "double",
        {0.005: True, -0.005: True, 0.0051: False},
    )


def test_log_transform_round_trips_and_clips_units_at_zero(spark):
    round_trip = units_from_log(log_target(F.col(A)))
    assert evaluate_expression(spark, round_trip, "bigint", [0, 41, -1, None]) == [
        0.0,
        pytest.approx(41),
        None,
        None,
    ]
    assert_expression_results(spark, units_from_log(F.col(A)), "double", {-0.3: 0.0})


def test_mae_and_smape_are_computed_on_raw_units(spark):
    cases = [(0.0, 0.0), (10.0, 5.0), (20.0, 30.0)]
    assert evaluate_expression(spark, mae(F.col(A), F.col(B)), "double", cases) == [5.0]
    assert evaluate_expression(spark, smape(F.col(A), F.col(B)), "double", cases) == [
        pytest.approx(0.355555538, abs=1e-9)
    ]


def test_nested_literal_preserves_double_precision(spark):
    numbers = [0.1 + 0.2, -1e-300, 1e22, 0.95]
    assert evaluate_expression(
        spark, nested_literal([numbers, []], "array<array<double>>"), "int", [0]
    ) == [[numbers, []]]


# The malformed cell values below are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "date",
            dict.fromkeys(
                [
                    "2021-03-06",
                    " 2021-03-06 00:00:00",
                    "2021-03-06T23:59:59",
                    "3/6/2021",
                ],
                date(2021, 3, 6),
            ),
            [
                "2021-02-29",
                "2021-3-6",
                "13/6/2021",
                "3/6/21",
                "2021-03-06 noon",
                "0000-01-01",
                "44261",
                "",
            ],
        ),
        (
            "bigint",
            {
                " 007 ": 7,
                "12.00": 12,
                "-3": -3,
                "0" * 30 + "5": 5,
                "9223372036854775807": 2**63 - 1,
            },
            [
                "12.",
                "12.5",
                "+4",
                "4.1E+11",
                "9223372036854775808",
                "12\n",
                "١٢",
                "#N/A",
            ],
        ),
        ("int", {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            "double",
            {"1.99": 1.99, "-02": -2.0},
            ["$1.99", "1,99", ".5", "1e3", "NaN", "Infinity", "1d", "9" * 400],
        ),
    ],
)
def test_parse_export_text_enforces_strict_formats(spark, kind, readable, unreadable):
    assert_expression_results(
        spark,
        parse_export_text(F.col(A), kind),
        "string",
        readable | dict.fromkeys(unreadable),
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "date",
            dict.fromkeys(["44261", "44261.99", "2021-03-06"], date(2021, 3, 6)),
            ["1e99", "2021-02-30", "tbc"],
        ),
        (
            "bigint",
            {"4.1E+11": 410_000_000_000, "12.0": 12, "9007199254740993": 2**53 + 1},
            ["12.5", "1e19", "TRUE"],
        ),
        ("double", {"1.5E-2": 0.015, "3": 3.0}, ["1e999", "NaN", "inf", ""]),
        ("string", {" as is ": " as is ", "": ""}, []),
    ],
)
def test_parse_sheet_cell_accepts_scientific_notation_and_serial_dates(
    spark, kind, readable, unreadable
):
    assert_expression_results(
        spark,
        parse_sheet_cell(F.col(A), kind),
        "string",
        readable | dict.fromkeys(unreadable),
    )
