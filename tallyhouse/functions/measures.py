"""Arithmetic expressions shared by all reports.

Monetary amounts never use floating point, so totals do not depend on how rows are partitioned.
Ratios are computed from exact totals, are not rounded, and are null when the denominator is zero.
"""

from dataclasses import dataclass
from decimal import Decimal

MAGNITUDE_STEPS = 128


def money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(18, 2))"


def total(amount: str, where: str | None = None) -> str:
    """Sum a monetary amount, optionally filtered by `where`. Empty or all-null input gives 0.

    Amounts are summed as integer cents, so any DECIMAL(18, 2) total fits in 64 bits. Spark's
    decimal sum would widen to arbitrary-precision arithmetic and take over twice as long.
    """
    cents = f"bigint(({amount}) * 100)"
    filtered_cents = cents if where is None else f"if({where}, {cents}, NULL)"
    return money(f"coalesce(sum({filtered_cents}), 0) * 0.01")


def ratio(numerator: str, denominator: str) -> str:
    return f"try_divide(double({numerator}), double({denominator}))"


def mean(value: str, over: str | None = None) -> str:
    """Average the non-null values of a group or window, avoiding the rounding of decimal `avg`."""
    window = "" if over is None else f" OVER ({over})"
    return ratio(f"sum({value}){window}", f"count({value}){window}")


def percent(numerator: str, denominator: str) -> str:
    return ratio(f"100 * double({numerator})", denominator)


def percent_change(current: str, previous: str) -> str:
    return percent(f"({current}) - ({previous})", previous)


def share_of_total(value: str, within: str | None = None) -> str:
    """Return each row's percentage of the column total. Use on aggregates, not fact tables."""
    partition = "" if within is None else f"PARTITION BY {within}"
    return percent(value, f"sum({value}) OVER ({partition})")


def rounded_ratio(numerator: str, denominator: str, places: int = 0) -> str:
    """Round the exact quotient to `places` decimal places, with ties rounded away from zero.

    Uses integer division because floating-point error can round values near a tie incorrectly.
    """
    offset = f"if(({numerator}) < 0, -1, 1) * abs({denominator})"
    unscaled = f"({2 * 10**places} * ({numerator}) + {offset}) div nullif(2 * ({denominator}), 0)"
    return f"(({unscaled}) * {Decimal(1).scaleb(-places):f})"


def magnitude(value: str) -> str:
    """Map a value to a monotonically non-decreasing logarithmic bucket index.

    Each bucket is under one percent wide, and about 11,000 buckets cover all monetary amounts.
    """
    bucket = f"floor({MAGNITUDE_STEPS} * log1p(abs(double({value}))))"
    return f"int(signum({value}) * {bucket})"


@dataclass(frozen=True)
class Series:
    """A time series of `value`, over a `window` ordered by period number.

    Lookbacks use a ROWS frame, which skips missing periods. Set `by_calendar` to use a RANGE frame.
    """

    value: str
    window: str
    by_calendar: bool = False

    def earlier(self, periods: int) -> str:
        return f"max({self.value}) OVER ({self._frame(periods, periods)})"

    def trailing_mean(self, periods: int) -> str:
        return mean(self.value, over=self._frame(periods - 1, 0))

    def _frame(self, max_lag: int, min_lag: int) -> str:
        frame_type = "RANGE" if self.by_calendar else "ROWS"
        return f"{self.window} {frame_type} BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING"
