"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def week_start(date_expr: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({date_expr}, 'week')"


def month_start(date_expr: str) -> str:
    return f"trunc({date_expr}, 'month')"


def month_number(date_expr: str) -> str:
    """Convert a date to months since year 0. Integer month ranges are much cheaper to generate."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def month_from_number(number: str) -> str:
    """Convert a `month_number` value to the first day of that month."""
    return f"make_date(int(({number}) div 12), int(({number}) % 12) + 1, 1)"


def whole_units_between(start: str, end: str, unit: str) -> str:
    """Return the "seconds", "hours" or "days" between two timestamps, truncated toward zero."""
    micros_per_unit = timedelta(**{unit: 1}) // timedelta(microseconds=1)
    return f"((unix_micros({end}) - unix_micros({start})) div {micros_per_unit})"
