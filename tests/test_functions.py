import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.samples import INVALID_NUMBERS
from tests.support import rows
from tillwise.functions import aggregates, dates, numbers, text
from tillwise.operators.columns import create_local_dataframe


def evaluate_expression(spark, expression, inputs, dtype="string"):
    """Evaluate an expression over column ``x`` and return a mapping from input to result."""
    df = create_local_dataframe(spark, [(value,) for value in inputs], f"x {dtype}")
    return dict(rows(df.select("x", expression)))


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {
        f"{text.WHITESPACE_CHARS}a \t b{text.WHITESPACE_CHARS}": "a \t b",
        "~a~": "~a~",
        "é\xa0": "é",
        "\u200bzero width\x1f": "\u200bzero width\x1f",
        " \n": "",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, text.strip("x"), cases) == cases


def test_whitespace_chars_match_whitespace_pattern(spark):
    candidates = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    matches = evaluate_expression(
        spark, F.col("x").rlike(text.WHITESPACE_PATTERN), candidates
    )
    assert "".join(filter(matches.get, candidates)) == text.WHITESPACE_CHARS


def test_is_email(spark):
    # All email addresses are synthetic.
    cases = dict.fromkeys(["a@b.co", "a.b+c@d.e.f", "é@..ü", "a@b.."], True)
    cases |= dict.fromkeys(
        ["a@b", "a b@c.de", "a@@b.co", "@b.co", "a@.co", "a@b.co\n", ""], False
    )
    cases["a@" + "." * 300_000 + " "] = False
    assert evaluate_expression(spark, text.is_email("x"), cases) == cases


def test_map_values_returns_null_for_unmapped_values(spark):
    mapped_col = text.map_values(F.col("x"), {"Yes": 1, "No": 0})
    cases = {"Yes": 1, "No": 0, "yes": None, None: None}
    assert evaluate_expression(spark, mapped_col, cases) == cases


def test_coerce_number_accepts_only_decimal_notation(spark):
    cases = {" 12\u3000": 12.0, "-.5": -0.5, "+2.": 2.0, "1.2E1": 12.0, "1e999": None}
    cases |= dict.fromkeys(INVALID_NUMBERS)
    assert evaluate_expression(spark, numbers.coerce_number("x"), cases) == cases


def test_format_number_omits_decimals_for_whole_numbers(spark):
    cases = {
        7.0: "7",
        -0.5: "-0.5",
        12345678901.0: "12345678901",
        1e30: "1.0E30",
        None: None,
    }
    assert (
        evaluate_expression(spark, numbers.format_number(F.col("x")), cases, "double")
        == cases
    )


def test_round_half_even_matches_numpy(spark):
    cases = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, -0.125: -0.12}
    assert (
        evaluate_expression(
            spark, numbers.round_half_even(F.col("x"), 2), cases, "double"
        )
        == cases
    )


def test_rounded_ratio_rounds_half_up(spark):
    cases = {57: Decimal("0.0713"), 800: Decimal("1"), 0: Decimal("0")}
    assert (
        evaluate_expression(
            spark, numbers.rounded_ratio("x", F.lit(800), 4), cases, "bigint"
        )
        == cases
    )


def test_coerce_timestamp_accepts_only_valid_timestamps_in_known_formats(spark):
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "\t3/10/2024 2:30\xa0": datetime(2024, 3, 10, 2, 30),
        "01/02/2024 03:04": datetime(2024, 1, 2, 3, 4),
    }
    out_of_range = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "1/1/2024 1:60",
    ]
    unsupported = [
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "1/1/24 1:00",
        "",
    ]
    cases |= dict.fromkeys([*out_of_range, *unsupported, None])
    assert evaluate_expression(spark, dates.coerce_timestamp("x"), cases) == cases


def test_coerce_timestamp_supports_custom_formats(spark):
    cases = {
        "01.02.2024": datetime(2024, 2, 1),
        "1/2/2024 1:00": None,
        "01x02x2024": None,
    }
    assert (
        evaluate_expression(spark, dates.coerce_timestamp("x", ["dd.MM.yyyy"]), cases)
        == cases
    )
    with pytest.raises(ValueError, match="dd.MM.yy"):
        dates.coerce_timestamp("x", ["dd.MM.yy"])


def test_coerce_timestamp_uses_first_format_that_parses(spark):
    formats = [*dates.DEFAULT_TIMESTAMP_FORMATS, "yyyy-MM-ddTHH:mm:ss", "d/M/yyyy H:mm"]
    cases = {
        "3/4/2024 9:05": datetime(2024, 3, 4, 9, 5),
        "31/12/2023 9:05": datetime(2023, 12, 31, 9, 5),
        " 2024-03-10T02:30:01": datetime(2024, 3, 10, 2, 30, 1),
    }
    assert (
        evaluate_expression(spark, dates.coerce_timestamp("x", formats), cases) == cases
    )


def test_month_diff_ignores_day_of_month(spark):
    cases = {date(2024, 1, 1): 1, date(2023, 12, 1): 0, date(2025, 2, 28): 14}
    assert (
        evaluate_expression(
            spark, dates.month_diff("x", F.lit(date(2023, 12, 31))), cases, "date"
        )
        == cases
    )


def test_first_non_null_skips_nulls_but_not_empty_strings(spark):
    df = create_local_dataframe(
        spark, [(3, "late"), (1, None), (2, "")], "position int, value string"
    )
    assert rows(df.agg(aggregates.first_non_null("value", "position"))) == [("",)]


def test_distinct_estimate_counts_empty_strings_but_not_nulls(spark):
    df = create_local_dataframe(spark, [("",), (None,), ("a",), ("a",)], "value string")
    assert rows(df.agg(aggregates.distinct_estimate("value"))) == [(2,)]


def test_checksum_ignores_row_order_but_not_null_position(spark):
    def compute_checksum(*records):
        df = create_local_dataframe(spark, records, "a string, b string")
        return rows(df.agg(aggregates.checksum(df.columns)))

    assert compute_checksum(("x", None), ("y", "z")) == compute_checksum(
        ("y", "z"), ("x", None)
    )
    assert compute_checksum(("x", None)) not in (
        compute_checksum((None, "x")),
        compute_checksum(("x", "")),
    )
