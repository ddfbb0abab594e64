"""Tests for shared SQL expressions and reporting periods."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tallyhouse import functions as fn
from tallyhouse.config import AnalysisConfig, months_after
from tallyhouse.functions.text import WHITE_SPACE


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).selectExpr(*expressions).first())


def timestamp_literal(iso_timestamp):
    return fn.literal(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)
    )


def test_literals_round_trip(evaluate):
    values = [
        "it's",
        "back\\slash\\",
        "'); --",
        "línea\n",
        "",
        None,
        True,
        -7,
        date(2024, 2, 29),
    ]
    assert evaluate(*map(fn.literal, values)) == values


def test_utc_date_handles_timestamps_before_and_after_epoch(evaluate):
    timestamps = [
        "2026-09-17 23:59:59.999999",
        "1970-01-01 00:00:00",
        "1969-12-31 23:59:59.5",
    ]
    dates = evaluate(*(fn.utc_date(timestamp_literal(ts)) for ts in timestamps))
    assert dates == [date.fromisoformat(ts[:10]) for ts in timestamps]


def test_durations_are_truncated_toward_zero(evaluate):
    end_times = ["13:59:59", "12:30:00", "11:30:00", "10:30:00"]
    noon = timestamp_literal("2026-01-01 12:00:00")
    hours = (
        fn.whole_units_between(noon, timestamp_literal(f"2026-01-01 {end}"), "hours")
        for end in end_times
    )
    assert evaluate(*hours) == [1, 0, 0, -1]


def test_month_numbers_are_consecutive_across_years(evaluate):
    december = fn.month_number("DATE '2025-12-31'")
    months = evaluate(
        fn.month_from_number(december), fn.month_from_number(f"{december} + 1")
    )
    assert months == [date(2025, 12, 1), date(2026, 1, 1)]


@pytest.mark.parametrize(
    ("numerator", "denominator", "places", "expected"),
    [
        ("201", "200", 2, "1.01"),
        ("-201", "200", 2, "-1.01"),
        ("201", "-200", 2, "-1.01"),
        ("-201", "-200", 2, "1.01"),
        ("1004999999999", "1000000000000", 2, "1.00"),
        ("0.25", "0.10", 0, "3"),
        ("1", "0", 1, None),
    ],
)
def test_ratios_round_exactly(evaluate, numerator, denominator, places, expected):
    (result,) = evaluate(fn.rounded_ratio(numerator, denominator, places))
    assert result == (expected and Decimal(expected))


def test_magnitude_buckets_preserve_sort_order(evaluate):
    values = [
        "-1e15",
        "-100.01",
        "-100.00",
        "-0.01",
        "0",
        "0.01",
        "99.99",
        "100.00",
        "1e15",
    ]
    buckets = evaluate(*map(fn.magnitude, values))
    assert buckets == sorted(buckets)


def test_clean_label_trims_only_leading_and_trailing_whitespace(evaluate):
    labels = [
        f"{WHITE_SPACE}a  b{WHITE_SPACE}",
        WHITE_SPACE,
        "",
        "\N{ZERO WIDTH SPACE}a",
    ]
    cleaned = evaluate(*(fn.clean_label(fn.literal(label)) for label in labels))
    assert cleaned == ["a  b", "Unknown", "Unknown", "\N{ZERO WIDTH SPACE}a"]


def test_periods_exclude_incomplete_week_month_and_year():
    config = AnalysisConfig(date(2026, 9, 17))
    assert config.last_complete_week_end == date(2026, 9, 13)
    assert config.recent_weeks_start == date(2026, 6, 22)
    assert config.last_complete_month_end == date(2026, 8, 31)
    assert config.comparison_years == (2021, 2023, 2025)
    assert config.trailing_start(90) == date(2026, 6, 20)
    assert months_after(config.as_of, -9) == date(2025, 12, 1)


def test_period_is_complete_on_its_last_day():
    sunday = date(2023, 12, 31)
    config = AnalysisConfig(sunday)
    assert config.last_complete_week_end == config.last_complete_month_end == sunday
    assert config.last_complete_year == 2023


def test_rejects_analysis_date_before_calendar_start():
    with pytest.raises(ValueError, match="before calendar_start"):
        AnalysisConfig(date(2018, 1, 1))
