"""Forecast monthly unit demand per category and department as level * seasonality * trend.

Small categories have too few sales for reliable estimates, so each estimate is shrunk toward the
shop-wide value. The lower the sales volume, the stronger the shrinkage.
"""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions import literal, month_from_number, month_number, named, ratio
from tallyhouse.marts.dimensions import PRODUCT_RANGE
from tallyhouse.operators.stretches import explode_months, to_month_intervals

SEASON_MONTHS = 6
# Prior strength: the unit volume at which a series and the shop-wide prior have equal weight.
SEASON_PRIOR_UNITS = 30
GROWTH_PRIOR_UNITS = 500
# The share of last year's growth expected to persist, and the cap on the yearly growth factor.
GROWTH_DAMPING = 0.7
MAX_YEARLY_GROWTH = 2

_SERIES = f"PARTITION BY {', '.join(PRODUCT_RANGE)}"
_LAST_YEAR = "ahead BETWEEN -11 AND 0"
_YEAR_BEFORE = "ahead BETWEEN -23 AND -12"


def forecast_demand(
    performance: DataFrame, last_known_month: date, horizon: int = SEASON_MONTHS
) -> DataFrame:
    """Forecast `horizon` months after `last_known_month` from the monthly performance up to it.

    Each row also includes the actual units and a naive baseline: the last known month's units.
    """
    series = _monthly_units(
        performance, month_number(literal(last_known_month)), horizon
    )
    trend = f"pow(growth, {GROWTH_DAMPING} * (ahead - level_month) / 12)"
    return (
        _with_level(_with_growth(_with_seasonal_index(series)))
        .filter("ahead > 0")
        .selectExpr(
            *PRODUCT_RANGE,
            f"{month_from_number('month')} AS forecast_month",
            "units AS actual_units",
            "baseline_units",
            f"level * season * {trend} AS forecast_units",
        )
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row comparing the total absolute error of the forecast and the baseline."""
    return forecast.agg(
        *named(
            actual_units="sum(actual_units)",
            forecast_error="sum(abs(forecast_units - actual_units))",
            baseline_error="sum(abs(baseline_units - actual_units))",
            relative_error=ratio("forecast_error", "baseline_error"),
        )
    )


def _monthly_units(performance: DataFrame, origin: str, horizon: int) -> DataFrame:
    """Return monthly units for each series that started by `origin`, filling gaps with 0.

    `ahead` is the month offset from the forecast origin. The model only uses `known_units`.
    """
    sales = performance.selectExpr(
        *PRODUCT_RANGE, "items_sold", f"{month_number('order_month')} AS first_month"
    )
    series_key = ", ".join(PRODUCT_RANGE)
    end_month = f"{origin} + {horizon}"
    intervals = to_month_intervals(
        sales, series_key, until=end_month, started="min(first_month)"
    )
    return explode_months(intervals.filter(f"started <= {origin}")).selectExpr(
        *PRODUCT_RANGE,
        "month",
        f"month - {origin} AS ahead",
        "if(month = first_month, items_sold, 0) AS units",
        "if(ahead <= 0, units, NULL) AS known_units",
    )


def _with_seasonal_index(series: DataFrame) -> DataFrame:
    """Add `season`: a category's calendar-month units relative to a centred 12-month average."""

    def rolling_agg(agg_func: str, preceding: int, following: int) -> str:
        frame = f"ROWS BETWEEN {preceding} PRECEDING AND {following} FOLLOWING"
        return f"{agg_func}(known_units) OVER ({_SERIES} ORDER BY month {frame})"

    def seasonal_index(partition_by: str, prior: str) -> str:
        over_clause = f"OVER (PARTITION BY {partition_by})"
        observed = f"sum(if(usual > 0, known_units, 0)) {over_clause}"
        return _smoothed_ratio(
            observed, f"sum(usual) {over_clause}", prior, SEASON_PRIOR_UNITS
        )

    centred_mean = f"({rolling_agg('avg', 6, 5)} + {rolling_agg('avg', 5, 6)}) / 2"
    return (
        series.selectExpr(
            "*", f"if({rolling_agg('count', 6, 6)} = 13, {centred_mean}, 0) AS usual"
        )
        .selectExpr("*", f"{seasonal_index('month % 12', prior='1')} AS shop_season")
        .selectExpr(
            "*",
            f"{seasonal_index('month % 12, category', prior='shop_season')} AS season",
        )
    )


def _with_growth(series: DataFrame) -> DataFrame:
    """Add `growth`: the ratio of units in the last twelve months to the previous twelve."""

    def growth_factor(window_spec: str, prior: str) -> str:
        current = _sum_period_units(_LAST_YEAR, window_spec)
        previous = _sum_period_units(_YEAR_BEFORE, window_spec)
        estimate = _smoothed_ratio(current, previous, prior, GROWTH_PRIOR_UNITS)
        clamped = (
            f"least(greatest({estimate}, 1 / {MAX_YEARLY_GROWTH}), {MAX_YEARLY_GROWTH})"
        )
        return f"if(min(ahead) OVER ({window_spec}) <= -23, {clamped}, {prior})"

    with_shop_growth = series.selectExpr(
        "*", f"{growth_factor('', prior='1')} AS shop_growth"
    )
    return with_shop_growth.selectExpr(
        "*", f"{growth_factor(_SERIES, prior='shop_growth')} AS growth"
    )


def _with_level(series: DataFrame) -> DataFrame:
    """Add the last year's deseasonalized monthly `level`, its midpoint month and the baseline."""
    seasonal_index_sum = f"sum(if({_LAST_YEAR}, season, 0)) OVER ({_SERIES})"
    return series.select(
        "*",
        *named(
            level=ratio(_sum_period_units(_LAST_YEAR, _SERIES), seasonal_index_sum),
            level_month=f"avg(if({_LAST_YEAR}, ahead, NULL)) OVER ({_SERIES})",
            baseline_units=_sum_period_units("ahead = 0", _SERIES),
        ),
    )


def _sum_period_units(period_filter: str, window_spec: str) -> str:
    return f"sum(if({period_filter}, known_units, 0)) OVER ({window_spec})"


def _smoothed_ratio(
    numerator: str, denominator: str, prior: str, prior_units: int
) -> str:
    """Return a ratio of units shrunk toward `prior`, using `prior_units` as a pseudo-count."""
    return ratio(
        f"{numerator} + {prior_units} * {prior}", f"{denominator} + {prior_units}"
    )
