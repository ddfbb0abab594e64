"""Retention by first-purchase cohort, repeat purchase rates and active customer counts."""

from pyspark.sql import DataFrame

from tallyhouse.config import DAYS_PER_YEAR, AnalysisConfig
from tallyhouse.functions import (
    literal,
    month_from_number,
    month_number,
    named,
    percent,
    ratio,
    total,
)
from tallyhouse.marts.sales import aggregate_customer_orders
from tallyhouse.operators.quantiles import duration_quantiles, median
from tallyhouse.operators.reshape import stack_expr, union_all

COHORT_MATRIX_MONTHS = 12
ACTIVE_MONTHS = 12
# Inclusive range of days after a first order during which a reminder is sent.
REMINDER_WINDOW_DAYS = (30, 60)
# Repeat purchase windows, mapping months to length in days.
REPEAT_WINDOWS = {3: 90, 6: 180, 12: DAYS_PER_YEAR}


def has_elapsed(start_date: str, days: int, config: AnalysisConfig) -> str:
    """Build a SQL predicate that `start_date` plus `days` is not after the last complete month."""
    return (
        f"date_add({start_date}, {days}) <= {literal(config.last_complete_month_end)}"
    )


def cohort_retention(order_lines: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Compute retention and revenue per first-purchase cohort and complete month."""
    cohort_size = (
        "first(active_customers) OVER (PARTITION BY cohort_month ORDER BY order_month)"
    )
    running_revenue = (
        "sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY order_month)"
    )
    tenure = f"{month_number('order_month')} - {month_number('cohort_month')}"
    return (
        order_lines.filter("is_net_sale AND user_id IS NOT NULL")
        .filter(f"order_month <= {literal(config.last_complete_month)}")
        .groupBy("user_id", "order_month")
        .agg(*named(revenue=total("net_revenue")))
        .selectExpr("*", "min(order_month) OVER (PARTITION BY user_id) AS cohort_month")
        .groupBy("cohort_month", "order_month")
        .agg(*named(active_customers="count(*)", net_revenue=total("revenue")))
        .selectExpr(
            "*",
            f"{cohort_size} AS cohort_customers",
            f"{running_revenue} AS revenue_so_far",
        )
        .selectExpr(
            "cohort_month",
            "bigint(year(cohort_month)) AS cohort_year",
            "cohort_customers",
            f"bigint({tenure}) AS months_since_first_purchase",
            "active_customers",
            f"{percent('active_customers', 'cohort_customers')} AS retention_pct",
            "net_revenue",
            f"{ratio('net_revenue', 'cohort_customers')} AS revenue_per_cohort_customer",
            f"{ratio('revenue_so_far', 'cohort_customers')} AS cumulative_revenue_per_customer",
        )
    )


def retention_triangle(
    retention: DataFrame, months: int = COHORT_MATRIX_MONTHS
) -> DataFrame:
    """Pivot `cohort_retention` to a row per cohort and a column per month since first purchase."""
    pivot_exprs = {
        f"month_{month}": f"max(retention_pct) FILTER (WHERE months_since_first_purchase = {month})"
        for month in range(months + 1)
    }
    return retention.groupBy("cohort_month", "cohort_customers").agg(
        *named(**pivot_exprs)
    )


def repeat_rates(order_lines: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Compute the repeat purchase rate within each window, by year of first order.

    A customer counts toward a window's numerator and denominator only once it has fully elapsed
    for them. Otherwise right-censoring would understate the rates of recent cohorts.
    """
    observed = {
        days: has_elapsed("first_day", days, config) for days in REPEAT_WINDOWS.values()
    }
    sum_exprs = {
        "customers_acquired": "1",
        "revenue": f"if({observed[DAYS_PER_YEAR]}, revenue, 0)",
    }
    for days, is_observed in observed.items():
        sum_exprs[f"observed_{days}"] = f"if({is_observed}, 1, 0)"
        sum_exprs[f"repeated_{days}"] = f"if({is_observed} AND gap <= {days}, 1, 0)"
    gap_within_year = (
        f"if({observed[DAYS_PER_YEAR]} AND gap <= {DAYS_PER_YEAR}, gap, NULL)"
    )
    yearly_cohorts = duration_quantiles(
        _aggregate_first_year(order_lines).selectExpr(
            "*", "bigint(year(first_day)) AS cohort_year"
        ),
        ["cohort_year"],
        sum_exprs,
        median_days_to_second_order=median(gap_within_year),
    )
    return yearly_cohorts.selectExpr(
        "cohort_year",
        "customers_acquired",
        f"observed_{DAYS_PER_YEAR} AS customers_with_full_year",
        *(
            f"{percent(f'repeated_{days}', f'observed_{days}')} AS repeat_by_month_{month}_pct"
            for month, days in REPEAT_WINDOWS.items()
        ),
        f"{ratio('revenue', f'observed_{DAYS_PER_YEAR}')} AS revenue_per_customer_first_12m",
        "median_days_to_second_order",
    )


def find_customers_due_reminder(
    order_lines: DataFrame, users: DataFrame, config: AnalysisConfig
) -> DataFrame:
    """Return known customers whose only order is in the reminder window. Returned orders count."""
    min_days, max_days = REMINDER_WINDOW_DAYS
    return (
        aggregate_customer_orders(order_lines, revenue=total("net_revenue"))
        .groupBy("user_id")
        .agg(
            *named(
                orders="count(*)", first_day="min(order_date)", revenue="max(revenue)"
            )
        )
        .filter("orders = 1")
        .selectExpr(
            "user_id",
            "first_day AS first_order_date",
            f"bigint(datediff({literal(config.as_of)}, first_day)) AS days_since_first_order",
            "revenue AS first_order_value",
        )
        .filter(f"days_since_first_order BETWEEN {min_days} AND {max_days}")
        .join(users.select("user_id", "region", "signup_channel"), "user_id")
    )


def active_customers(
    order_lines: DataFrame, users: DataFrame, config: AnalysisConfig
) -> DataFrame:
    """Count customers who ordered in the trailing twelve months, per region and complete month.

    To avoid recounting each customer in twelve overlapping windows, this finds the months in
    which they become active or churn, and takes a running sum of those changes.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY ordered_in)"
    activation_flag = (
        f"if(ordered_in - lag(ordered_in) {user_window} <= {ACTIVE_MONTHS}, 0, 1)"
    )
    churn_flag = (
        f"if(lead(ordered_in) {user_window} - ordered_in <= {ACTIVE_MONTHS}, 0, 1)"
    )
    delta_rows = [
        ("ordered_in", "joins", "0"),
        (f"ordered_in + {ACTIVE_MONTHS}", "0", "leaves"),
    ]
    deltas = (
        order_lines.filter("NOT is_cancelled")
        .selectExpr("user_id", f"{month_number('order_month')} AS ordered_in")
        .distinct()
        .selectExpr("*", f"{activation_flag} AS joins", f"{churn_flag} AS leaves")
        .join(users, "user_id")
        .selectExpr("region", stack_expr(["month", "gained", "lost"], delta_rows))
    )
    start = month_number(literal(config.calendar_start))
    end = month_number(literal(config.last_complete_month))
    month_spine = (
        users.select("region")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence({start}, {end})) AS month",
            "0 AS gained",
            "0 AS lost",
        )
    )
    active_count = "sum(gained - lost) OVER (PARTITION BY region ORDER BY month)"
    return (
        union_all([deltas, month_spine])
        .groupBy("region", "month")
        .agg(*named(gained="sum(gained)", lost="sum(lost)"))
        .select(
            "*",
            *named(
                month_start=month_from_number("month"), active_customers=active_count
            ),
        )
        .filter(f"month BETWEEN {start} AND {end}")
        .select("month_start", "region", "active_customers", "gained", "lost")
    )


def _aggregate_first_year(order_lines: DataFrame) -> DataFrame:
    """Return each buyer's first order date, days to second order and first-year revenue."""
    is_order_start = (
        "order_date = min(order_date) OVER (PARTITION BY user_id, order_id)"
    )
    has_repeat_order = "orders > if(order_date = first_day, 1, 0)"
    return (
        order_lines.filter(
            "is_net_sale AND user_id IS NOT NULL AND order_id IS NOT NULL"
        )
        .groupBy("user_id", "order_id", "order_date")
        .agg(*named(revenue=total("net_revenue")))
        .selectExpr("*", f"{is_order_start} AS opens_order")
        .groupBy("user_id", "order_date")
        .agg(*named(orders="count_if(opens_order)", revenue=total("revenue")))
        .selectExpr("*", "min(order_date) OVER (PARTITION BY user_id) AS first_day")
        .groupBy("user_id", "first_day")
        .agg(
            *named(
                gap=f"min(datediff(order_date, first_day)) FILTER (WHERE {has_repeat_order})",
                revenue=total(
                    "revenue",
                    where=f"datediff(order_date, first_day) <= {DAYS_PER_YEAR}",
                ),
            )
        )
    )
