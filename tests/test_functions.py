import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, transform, unix_micros

from caretally.functions.dates import age_in_years, parse_date, as_utc_timestamp
from caretally.functions.npi import is_well_formed_npi, normalize_npi
from caretally.functions.numbers import (
    clamp_non_negative,
    exceeds_share,
    parse_currency,
    ratio,
)
from caretally.functions.text import split_fields, standardize_text, unquote_field
from tests.support import make_dataframe, collect_rows, settings


def assert_expression_results(spark, expression, cases, schema="x string"):
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = [
        value
        for (value,) in collect_rows(
            make_dataframe(spark, schema, inputs).select(expression)
        )
    ]
    assert dict(zip(cases, results)) == cases


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        (None, "ANA-lu  o'Été\t"),
        ("anything else", "ANA-lu  o'Été\t"),
        ("upper", "ANA-LU  O'ÉTÉ\t"),
        ("lower", "ana-lu  o'été\t"),
        ("title", "Ana-lu  O'été\t"),
    ],
)
def test_standardize_text_trims_only_spaces(spark, case, expected):
    cases = {"  ANA-lu  o'Été\t ": expected, "   ": "", "\xa0": "\xa0", None: None}
    assert_expression_results(spark, standardize_text("x", case), cases)


def test_case_conversion_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        for case, expected in {
            "upper": "IRIS É",
            "lower": "iris é",
            "title": "Iris É",
        }.items():
            assert_expression_results(
                spark, standardize_text("x", case), {"irIs é": expected}
            )
    finally:
        locale_class.setDefault(original_locale)


def test_parse_currency(spark):
    valid_cases = {
        "$212,500": 212_500,
        " $199,999.50 ": 200_000,
        "-$10.50": -11,
        "$-10.49": -10,
        "+.5": 1,
        "7.": 7,
        "0" * 50 + "1.4" + "9" * 50: 1,
        "999,999,999,999.49": 999_999_999_999,
    }
    invalid_inputs = [
        "999,999,999,999.5",
        "1e5",
        "$185K",
        "($5)",
        "5\t",
        "5\n",
        "1 2",
        "٥",
        ".",
        "",
        None,
    ]
    assert_expression_results(
        spark, parse_currency("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_normalize_npi(spark):
    valid_cases = {
        "1000000002": "1000000002",
        " 100 000.0002 ": "1000000002",
        "001000000002": "1000000002",
        "1000000002.0": "10000000020",
        "+5": "5",
        "-05": "-5",
        "-0": "0",
        "00" + "9" * 38: "9" * 38,
    }
    invalid_inputs = [
        "9" * 39,
        "10000-00002",
        "1000000002\n",
        "1e9",
        "n/a",
        " ",
        "",
        None,
    ]
    assert_expression_results(
        spark, normalize_npi("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_normalize_npi_optionally_strips_one_float_suffix(spark):
    cases = {
        "1000000002.0": "1000000002",
        "1000000002. 0 ": "1000000002",
        "12.0.0": "120",
    }
    assert_expression_results(spark, normalize_npi("x", strip_float_suffix=True), cases)


def test_well_formed_npi_is_exactly_ten_ascii_digits(spark):
    cases = {
        "0123456789": True,
        "0123456789\n": False,
        "123456789": False,
        "٠" * 10: False,
    }
    assert_expression_results(spark, is_well_formed_npi("x"), cases | {None: None})


def test_clamp_non_negative(spark):
    cases = {"1.25": Decimal("1.25"), "-0.01": 0, None: 0}
    assert_expression_results(spark, clamp_non_negative("x"), cases, "x decimal(12,2)")


@pytest.mark.parametrize("places", [0, 1, 2])
def test_ratio_rounds_once_and_half_away_from_zero(spark, places):
    rng, scale = random.Random(places), 10**places
    cases = {("1", "0"): None, (None, "1"): None, ("1", None): None}
    for _ in range(300):
        # Generate exact rounding ties, then shift the numerator by one cent in each direction.
        unit = rng.randrange(1, 10 ** rng.randrange(1, 16)) * rng.choice([1, -1])
        denominator = 2 * scale * unit
        for offset in (-1, 0, 1):
            numerator = (2 * rng.randrange(-9999, 9999) + 1) * unit + offset
            quotient = Fraction(numerator, denominator)
            magnitude = int(abs(quotient) * scale + Fraction(1, 2)) / scale
            operands = (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
            cases[operands] = magnitude if quotient >= 0 else -magnitude
    assert_expression_results(
        spark, ratio("n", "d", places), cases, "n decimal(26,2), d decimal(26,2)"
    )


def test_ratio_treats_rounded_doubles_as_exact_decimals(spark):
    assert_expression_results(
        spark, ratio("x", lit(2)), {2.01: 1.01, 1.15: 0.58, -4.35: -2.18}, "x double"
    )


def test_exceeds_share_is_strict_and_exact(spark):
    cases = {(57, 100): False, (58, 100): True, (0, 0): False}
    assert_expression_results(
        spark, exceeds_share(col("a"), col("b"), 0.57), cases, "a long, b long"
    )


def test_parse_date(spark):
    valid_inputs = ["2024-02-29", " 02/29/2024 ", "29-Feb-2024", "29-fEB-2024"]
    invalid_inputs = [
        "2023-02-29",
        "2024-2-29",
        "29/02/2024",
        "29-February-2024",
        "0000-01-01",
        "",
        None,
    ]
    cases = dict.fromkeys(valid_inputs, date(2024, 2, 29)) | dict.fromkeys(
        invalid_inputs
    )
    assert_expression_results(spark, parse_date("x"), cases)


def test_age_in_years_handles_leap_day_birthday(spark):
    cases = {
        ("2004-02-29", "2022-02-28"): 17,
        ("2004-02-29", "2022-03-01"): 18,
        ("2004-02-29", "2024-02-29"): 20,
        ("2004-02-29", "2004-02-28"): -1,
    }
    assert_expression_results(
        spark, age_in_years("born", "day"), cases, "born date, day date"
    )


def test_as_utc_timestamp_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    cases = {dst_gap_timestamp: 1_741_487_400_123_456}
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_expression_results(
            spark, unix_micros(as_utc_timestamp("x")), cases, "x timestamp_ntz"
        )


def test_split_fields_enforces_strict_quoting(spark):
    long_value = 'x",' * 20_000
    cases = {
        'a,"b,""c""", d ': ["a", 'b,"c"', " d "],
        ',"",""""': [None, None, '"'],
        'a,"{}",c'.format(long_value.replace('"', '""')): ["a", long_value, "c"],
    }
    malformed_lines = ["a,b", "a,b,c,", 'a,b"x,c', 'a,"b" ,c', 'a,"b,c', "", None]
    values = transform(split_fields("x", 3), unquote_field)
    assert_expression_results(spark, values, cases | dict.fromkeys(malformed_lines))
