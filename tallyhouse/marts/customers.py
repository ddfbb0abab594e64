"""Customer lifecycle segmentation and the SCD Type 2 customer dimension.

Each customer is assigned one segment per month end, based on order recency and on whether their
cumulative spend reaches that month's VIP threshold. Keeping the full segment history, rather than
only the current segment, supports questions such as how many VIPs churned last year.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import (
    first_match,
    literal,
    money,
    month_from_number,
    month_number,
    named,
    ratio,
    total,
)
from tallyhouse.marts.sales import aggregate_customer_orders
from tallyhouse.operators.quantiles import Quantile, interval_amount_quantile
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.stretches import explode_months, to_month_intervals
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Layout

VIP = "VIP"
VIP_PERCENTILE = 90
ACTIVE_DAYS = 90
COOLING_DAYS = 180
AT_RISK_DAYS = 365
OPEN_END_DATE = "DATE '9999-12-31'"
SKETCH_ACCURACY = 1000

# Lifecycle segment rules. The first match applies, and the default is "Lapsed".
SEGMENT_RULES = {
    "Prospect": "cum_orders = 0",
    VIP: f"days_since_last_order <= {ACTIVE_DAYS} AND cum_net_revenue >= vip_cutoff",
    "New": f"days_since_last_order <= {ACTIVE_DAYS} AND cum_orders = 1",
    "Active": f"days_since_last_order <= {ACTIVE_DAYS}",
    "Cooling": f"days_since_last_order <= {COOLING_DAYS}",
    "At risk": f"days_since_last_order <= {AT_RISK_DAYS}",
}

# Current rows share one partition; expired rows are partitioned by the year they ended.
DIMENSION_LAYOUT = Layout("valid_to_year", derived_as="year(valid_to)", rebalance=True)
CUSTOMER_ATTRIBUTES = (
    "age",
    "gender",
    "country",
    "market",
    "region",
    "city",
    "state",
    "latitude",
    "longitude",
    "signup_date",
    "signup_cohort_month",
    "signup_channel",
    "signup_channel_is_paid",
)

_SHORTEST_MONTH_DAYS = 28
_MONTH_BITS = 17


def spend_history(
    users: DataFrame, lines: DataFrame, config: AnalysisConfig
) -> DataFrame:
    """Return each customer's cumulative orders, revenue and last order date as month intervals.

    The history starts at signup, or at the first order if that predates the signup.
    """
    signups = users.selectExpr("user_id", "signup_date AS day", "true AS is_signup")
    orders = aggregate_customer_orders(lines, revenue=total("net_revenue"))
    active_months = (
        union_all([signups, orders.selectExpr("*", "order_date AS day")])
        .groupBy("user_id", *named(first_month=month_number("day")))
        .agg(
            *named(
                signups="count(is_signup)",
                orders="count(order_id)",
                revenue=total("revenue"),
                latest_order="max(order_date)",
            )
        )
    )
    intervals = to_month_intervals(
        active_months,
        key="user_id",
        until=month_number(literal(config.as_of)),
        cum_orders="sum(orders)",
        cum_revenue="sum(revenue)",
        last_order_date="max(latest_order)",
    )
    return (
        intervals.selectExpr(
            "*", "max(signups) OVER (PARTITION BY user_id) > 0 AS is_known"
        )
        .filter("is_known")
        .selectExpr(
            "user_id",
            "first_month",
            "last_month",
            "cum_orders",
            f"{money('cum_revenue')} AS cum_net_revenue",
            "last_order_date",
        )
    )


def build_monthly_segments(history: DataFrame) -> DataFrame:
    """Expand a `spend_history` to one row per customer and month, with the month-end segment."""
    history = checkpoint(history)
    return _with_segment(explode_months(history), history).select(
        "user_id",
        "month_start",
        "cum_orders",
        "cum_net_revenue",
        "last_order_date",
        "days_since_last_order",
        "vip_cutoff",
        "segment",
    )


def build_customer_dimension(
    history: DataFrame, users: DataFrame, config: AnalysisConfig
) -> DataFrame:
    """Build one row per customer and contiguous segment period, with period-end totals."""
    as_of = literal(config.as_of)
    return (
        _build_segment_periods(checkpoint(history))
        .join(users, "user_id", "left")
        .selectExpr(
            f"{_surrogate_key('user_id', 'valid_from')} AS customer_sk",
            "user_id",
            "segment",
            "valid_from",
            f"coalesce(ended_on, {OPEN_END_DATE}) AS valid_to",
            "ended_on IS NULL AS is_current",
            f"bigint(datediff(coalesce(ended_on, {as_of}), valid_from)) AS days_in_segment",
            *CUSTOMER_ATTRIBUTES,
            "cum_orders AS orders_to_date",
            "cum_net_revenue AS net_revenue_to_date",
            "last_order_date",
            f"bigint(datediff(coalesce(ended_on, last_day({as_of})), last_order_date))"
            " AS days_since_last_order",
            f"{ratio('cum_net_revenue', 'cum_orders')} AS avg_order_value_to_date",
        )
    )


def get_current_customers(dimension: DataFrame) -> DataFrame:
    """Return the single current dimension row for each customer."""
    return dimension.filter("is_current").drop("valid_to", "is_current")


def estimate_vip_thresholds(history: DataFrame) -> DataFrame:
    """Estimate monthly VIP thresholds with a single-pass quantile sketch (rank error <= 0.1%)."""
    threshold_expr = (
        f"percentile_approx(cum_net_revenue, {VIP_PERCENTILE / 100}, {SKETCH_ACCURACY})"
    )
    return (
        explode_months(_filter_positive_revenue(history))
        .groupBy("month")
        .agg(*named(spenders="count(*)", vip_cutoff=money(threshold_expr)))
        .selectExpr(
            f"{month_from_number('month')} AS month_start", "spenders", "vip_cutoff"
        )
    )


def _filter_positive_revenue(history: DataFrame) -> DataFrame:
    return history.filter("cum_net_revenue > 0")


def _with_segment(customer_months: DataFrame, history: DataFrame) -> DataFrame:
    vip_quantile = Quantile("cum_net_revenue", VIP_PERCENTILE)
    monthly_thresholds = interval_amount_quantile(
        _filter_positive_revenue(history), vip_quantile, "vip_cutoff"
    )
    return customer_months.join(
        F.broadcast(monthly_thresholds), "month", "left"
    ).selectExpr(
        "*",
        f"{month_from_number('month')} AS month_start",
        "bigint(datediff(last_day(month_start), last_order_date)) AS days_since_last_order",
        f"{first_match(SEGMENT_RULES, otherwise='Lapsed')} AS segment",
    )


def _segment_change_candidates(history: DataFrame) -> DataFrame:
    """Expand each interval to only the months in which the segment can change.

    These are its first month, every month in which the last order is recent enough for the monthly
    VIP threshold to apply, and the months in which that order crosses each recency threshold.
    """
    active_offsets = range(_SHORTEST_MONTH_DAYS, ACTIVE_DAYS + 1, _SHORTEST_MONTH_DAYS)
    day_offsets = [*active_offsets, ACTIVE_DAYS + 1, COOLING_DAYS + 1, AT_RISK_DAYS + 1]
    months = ", ".join(
        month_number(f"date_add(last_order_date, {days})") for days in day_offsets
    )
    return history.selectExpr(
        "*", f"explode(array_distinct(array(first_month, {months}))) AS month"
    ).filter("month BETWEEN first_month AND last_month")


def _build_segment_periods(history: DataFrame) -> DataFrame:
    """Return the last candidate month of each segment period, with `valid_from` and `ended_on`."""
    window_spec = "PARTITION BY user_id ORDER BY month"
    return (
        _with_segment(_segment_change_candidates(history), history)
        .selectExpr(
            "*",
            f"min(month_start) OVER ({window_spec}) AS history_start",
            f"lead(month_start) OVER ({window_spec}) AS next_start",
            f"lead(segment) OVER ({window_spec}) AS next_segment",
        )
        .filter("next_segment IS DISTINCT FROM segment")
        .selectExpr(
            "*",
            f"coalesce(lag(next_start) OVER ({window_spec}), history_start) AS valid_from",
            "date_sub(next_start, 1) AS ended_on",
        )
    )


def _surrogate_key(user_id: str, valid_from: str) -> str:
    """Pack the user ID and month into 64 bits, since hashes would collide across billions of rows.

    IDs too large to pack are hashed into the negative range, which packed keys never use.
    """
    month = month_number(valid_from)
    is_packable = f"{user_id} BETWEEN 0 AND {2 ** (63 - _MONTH_BITS) - 1}"
    packed_key = f"shiftleft({user_id}, {_MONTH_BITS}) + {month}"
    return f"if({is_packable}, {packed_key}, xxhash64({user_id}, {month}) | shiftleft(1L, 63))"
