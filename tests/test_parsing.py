"""Tests for type parsing and wall-clock arithmetic on valid and malformed synthetic values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from tillwatch.functions import clock, parsing, rates


def apply_column_function(spark, column_fn, values, sql_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parse_store_number_pads_or_truncates_without_trimming(spark):
    expected = {
        "7": "007",
        "042": "042",
        "1234": "123",
        " 7": "0 7",
        "é🎉": "0é🎉",
        "": None,
    }
    assert (
        apply_column_function(spark, parsing.parse_store_number, expected) == expected
    )


def test_parse_date_accepts_only_valid_full_dates(spark, either_ansi_mode):
    invalid = [
        "2025-02-29",
        "2025-6-1",
        "2025-06",
        "2025/06/01",
        " 2025-06-01",
        "2025-06-01\n",
    ]
    invalid += ["2025-06-01T10:00", "0000-01-01", "２０２５-06-01", "", None]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(invalid),
    }
    assert apply_column_function(spark, parsing.parse_date, expected) == expected


def test_parse_time_adds_missing_seconds_and_rejects_invalid_times(spark):
    invalid = [
        "24:00",
        "9:30",
        "12:60",
        "12:00:60",
        "12:00:00.5",
        "12:00 ",
        "12:00\n",
        "",
        None,
    ]
    expected = {"00:00": "00:00:00", "23:59:59": "23:59:59", **dict.fromkeys(invalid)}
    assert apply_column_function(spark, parsing.parse_time, expected) == expected


def test_parse_flag_is_case_insensitive_and_rejects_whitespace(spark):
    expected = {
        **dict.fromkeys(["true", "T", "yEs", "Y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "No", "n", "0"], False),
        **dict.fromkeys([" true", "2", "NULL", "on", "", None]),
    }
    assert apply_column_function(spark, parsing.parse_flag, expected) == expected


def test_time_of_day_bands_include_last_hour(spark):
    expected = {
        "07:59": "Outside typical window",
        "08:00": "Morning (08-12)",
        "11:59": "Morning (08-12)",
        "12:00": "Afternoon (12-17)",
        "16:59": "Afternoon (12-17)",
        "17:00": "Early evening (17-20)",
        "19:59": "Early evening (17-20)",
        "20:00": "Late evening (20-22)",
        "22:59": "Late evening (20-22)",
        "23:00": "Outside typical window",
        None: "Outside typical window",
    }

    def get_band(time_col):
        return clock.time_of_day_band(
            parsing.parse_datetime(lit("2025-06-29"), time_col)
        )

    assert apply_column_function(spark, get_band, expected) == expected


def test_weeks_start_on_monday(spark):
    def get_weekday(date_col):
        return struct(clock.weekday_number(date_col), clock.weekday_name(date_col))

    expected = {date(2025, 6, 29): (7, "Sunday"), date(2025, 6, 30): (1, "Monday")}
    expected[None] = (None, None)
    assert apply_column_function(spark, get_weekday, expected, "date") == expected


def test_wall_clock_arithmetic_ignores_session_timezone_dst_gap(spark):
    start, end = (
        parsing.parse_datetime(lit("2025-03-30"), lit(t)) for t in ("01:30", "03:30")
    )
    df = spark.range(1).select(
        start, clock.truncate_to_hour(start), clock.seconds_between(start, end)
    )
    assert df.first() == (datetime(2025, 3, 30, 1, 30), datetime(2025, 3, 30, 1), 7200)


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    def seconds_since_noon(timestamp_col):
        noon = lit("2025-06-30 12:00:00").cast("timestamp_ntz")
        return clock.seconds_between(noon, timestamp_col.cast("timestamp_ntz"))

    expected = {
        "2025-06-30 12:00:01.9": 1,
        "2025-06-30 11:59:59.9": -1,
        "2025-06-30 11:59:58": -2,
    }
    assert apply_column_function(spark, seconds_since_noon, expected) == expected


def test_round_rate_rounds_binary_value_half_away_from_zero(spark):
    expected = {57 / 800: 0.0712, 1 / 32: 0.0313, -1 / 32: -0.0313, None: None}
    assert (
        apply_column_function(spark, rates.round_rate, expected, "double") == expected
    )
