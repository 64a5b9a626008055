"""Tests for row-level SQL expressions. The malformed values are synthetic."""

import sys
import unicodedata
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from caseload.functions import numbers, text, times
from caseload.operators.frames import create_local_df


def evaluate(spark, expression: str, values, value_type: str = "string") -> list:
    df = create_local_df(
        spark, [{"value": value} for value in values], f"value {value_type}"
    )
    return [row[0] for row in df.selectExpr(expression).collect()]


def assert_maps(
    spark, expression: str, expected: dict, value_type: str = "string"
) -> None:
    results = evaluate(spark, expression, expected, value_type)
    assert dict(zip(expected, results, strict=True)) == expected


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode + 1))
    assert set(text.SPACE_SEPARATORS) == {
        c for c in characters if unicodedata.category(c) == "Zs"
    }


def test_trim_removes_space_separators_and_keeps_tabs(spark):
    expected = {
        " a b ": "a b",
        "\u00a0 é\u3000": "é",
        "\ta\n": "\ta\n",
        "  ": "",
        None: None,
    }
    assert_maps(spark, text.trim_spaces("value"), expected)


def test_quoting_escapes_quotes_and_backslashes(spark):
    assert evaluate(spark, text.quoted("it's a \\n"), [None]) == ["it's a \\n"]


def test_zip_code_extracts_five_leading_ascii_digits(spark):
    expected = {
        "00123": "00123",
        " 00123-4567": "00123",
        "1234": None,
        "００１２３": None,
        "N/A": None,
    }
    assert_maps(spark, text.zip_code("value"), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_complete_valid_timestamps(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    invalid = (
        "2025",
        "2025-11",
        "2025-11-03T08",
        "2025-02-29",
        "2025-11-03T24:00",
        "epoch",
        "",
    )
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "\t2025-11-03 08:15\n": datetime(2025, 11, 3, 8, 15),
        "2025-11-03T08:15:01.123456": datetime(2025, 11, 3, 8, 15, 1, 123456),
        "2025-11-03T08:15:01.1234567": None,
        "2025-11-03T08:15:01Z": None,
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, times.readable_time("value"), expected)


def test_parses_only_decimal_numbers(spark):
    invalid = ("40.7d", "NaN", "Infinity", "0x1p3", "1_000", "4,7", ".", "1e", "")
    expected = {
        "40.7": 40.7,
        " -4.07e1\t": -40.7,
        "+.5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, numbers.readable_number("value"), expected)


def test_rounding_uses_binary_value_not_decimal_representation(spark):
    expected = {1.005: 1.0, 0.125: 0.13, -0.125: -0.13, None: None}
    assert_maps(spark, numbers.round_double("value", 2), expected, "double")


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "Australia/Lord_Howe"]
)
def test_every_quarter_hour_of_a_year_converts_to_utc(spark, setting, session_zone):
    setting("spark.sql.session.timeZone", session_zone)
    local_times = [
        datetime(2025, 1, 1, microsecond=7) + n * timedelta(minutes=15)
        for n in range(365 * 96)
    ]

    def to_expected_utc(local_time: datetime) -> datetime:
        candidates = (
            local_time.replace(tzinfo=ZoneInfo(times.CITY_TIMEZONE), fold=fold)
            for fold in (0, 1)
        )
        return max(candidate.astimezone(UTC) for candidate in candidates).replace(
            tzinfo=None
        )

    converted = evaluate(
        spark, times.local_to_utc("value"), local_times, "timestamp_ntz"
    )
    assert converted == [to_expected_utc(local_time) for local_time in local_times]


def test_epoch_seconds_floors_before_and_after_1970(spark):
    expected = {
        datetime(1970, 1, 1, 0, 0, 1, 900_000): 1,
        datetime(1969, 12, 31, 23, 59, 59, 900_000): -1,
    }
    assert_maps(spark, times.epoch_seconds("value"), expected, "timestamp_ntz")


def test_timestamps_predating_standard_time_use_local_mean_time(spark):
    expected = {datetime(1880, 1, 1, 12): datetime(1880, 1, 1, 16, 56, 2)}
    assert_maps(spark, times.local_to_utc("value"), expected, "timestamp_ntz")


def test_uppercase_uses_full_unicode_case_mapping(spark):
    assert_maps(spark, text.trim_upper("value"), {" straße": "STRASSE"})
