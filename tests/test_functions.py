"""Tests for parsing and normalization column expressions on edge-case input."""

import itertools
import math
import re
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from orderlake.functions import numbers, text, times
from tests.compare import make_dataframe, rows


def evaluate_expression(spark, values, expression, data_type="string"):
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return dict(rows(df.select("value", expression)))


def make_utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def generate_number_like_strings():
    """Return all strings up to length four over an alphabet for valid and malformed numbers."""
    return [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("01 \t+-.edx", repeat=n)
    ]


def test_parse_integer_accepts_only_digits_with_optional_sign_and_padding(spark):
    values = generate_number_like_strings()
    expected = {v: int(v) if re.fullmatch(r" *[+-]?\d+ *", v) else None for v in values}
    assert (
        evaluate_expression(spark, values, numbers.parse_integer("value", "int"))
        == expected
    )


def test_parse_integer_returns_null_on_overflow(spark):
    expected = {
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "-2147483648": -(2**31),
        "٣": None,
    }
    assert (
        evaluate_expression(spark, expected, numbers.parse_integer("value", "int"))
        == expected
    )


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    expected = {
        v: float(v) if decimal_pattern.fullmatch(v) else None
        for v in generate_number_like_strings()
    }
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "-inf", "1e999", "0x1p3", "9,50", "1\n", None]
    )
    expected["1.7976931348623157E308"] = math.nextafter(math.inf, 0)
    assert (
        evaluate_expression(spark, expected, numbers.parse_decimal("value")) == expected
    )


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    expected = {
        "2024-02-29T23:59:59Z": make_utc_datetime(2024, 2, 29, 23, 59, 59),
        # This wall-clock time falls in a DST gap in the session time zone.
        "2023-10-01T02:30:00Z": make_utc_datetime(2023, 10, 1, 2, 30),
        "1582-10-10T00:00:00Z": make_utc_datetime(1582, 10, 10),
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T24:00:00Z": None,
        "2024-01-01T23:59:60Z": None,
        "2024-1-1T00:00:00Z": None,
        "2024-01-01T00:00:00.0Z": None,
        "2024-01-01T00:00:00+00:00": None,
        "2024-01-01T00:00:00Z\n": None,
    }
    assert (
        evaluate_expression(spark, expected, times.parse_timestamp(F.col("value")))
        == expected
    )


def test_parse_timestamp_lenient_converts_offsets_and_keeps_fractional_seconds(spark):
    expected = {
        " 2024-03-01 ": make_utc_datetime(2024, 3, 1),
        "2024-03-01 10:00:00": make_utc_datetime(2024, 3, 1, 10),
        "2024-03-01T00:10:00.25+05:30": make_utc_datetime(
            2024, 2, 29, 18, 40, 0, 250_000
        ),
        "2024-03-01T10:00:00-18:00": make_utc_datetime(2024, 3, 2, 4),
        "2024-03-01T10:00:00+18:01": None,
        "2024-03-01T10:00:00.1234567": None,
        "2024-03-01t10:00:00z": None,
        "2024-03-01T10:00": None,
    }
    assert (
        evaluate_expression(
            spark, expected, times.parse_timestamp_lenient(F.col("value"))
        )
        == expected
    )


def test_parse_date_prefix_allows_trailing_but_not_leading_characters(spark):
    expected = {
        "2024-03-01T23:00:00-09:00": date(2024, 3, 1),
        "2024-03-019": date(2024, 3, 1),
        " 2024-03-01": None,
        "2024-02-30": None,
        "2024-3-1": None,
    }
    assert (
        evaluate_expression(spark, expected, times.parse_date_prefix(F.col("value")))
        == expected
    )


def test_utc_date_and_hour_round_down_before_epoch(spark):
    timestamp = make_utc_datetime(1969, 12, 31, 23, 59, 59, 500_000)
    value_col = F.col("value")
    assert evaluate_expression(
        spark, [timestamp], times.utc_date(value_col), "timestamp"
    ) == {timestamp: timestamp.date()}
    expected_hour = make_utc_datetime(1969, 12, 31, 23)
    assert evaluate_expression(
        spark, [timestamp], times.utc_hour(value_col), "timestamp"
    ) == {timestamp: expected_hour}


def test_only_valid_batch_names_round_trip(spark):
    valid_name = "orders_20240401_130002.json"
    expected = dict.fromkeys(
        [f"old_{valid_name}", f"{valid_name}.gz", "orders_20240431_130002.json"]
    )
    expected[valid_name] = valid_name
    round_trip = times.batch_name(times.landing_time(F.col("value")))
    assert evaluate_expression(spark, expected, round_trip) == expected


def test_normalizes_statuses_and_emails(spark):
    statuses = {" pending ": "PENDING", "  ": "UNKNOWN", None: "UNKNOWN"}
    assert (
        evaluate_expression(spark, statuses, text.normalize_status(F.col("value")))
        == statuses
    )
    emails = {
        " Al@Shop.Example ": "al@shop.example",
        "É@x.example": "É@x.example",
        "n/a": None,
    }
    assert (
        evaluate_expression(spark, emails, text.normalize_email(F.col("value")))
        == emails
    )
