"""Customer lifetime value and the maximum affordable customer acquisition cost (CAC)."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig, BusinessSettings
from tallyhouse.functions import (
    literal,
    mean,
    money,
    month_from_number,
    month_number,
    named,
    percent,
    total,
)
from tallyhouse.operators.quantiles import median, monthly_amount_quantile
from tallyhouse.operators.stretches import explode_months, to_month_intervals
from tallyhouse.sources.scratch import checkpoint

CURVE_MONTHS = 24


def value_curve(lines: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Return one row per buyer for each of their first 24 months, even if inactive or future."""
    return _expand_to_monthly_curve(_build_tenure_intervals(lines), config)


def value_summary(
    lines: DataFrame,
    config: AnalysisConfig,
    acquisition_share: float = BusinessSettings.acquisition_share,
) -> DataFrame:
    """Summarise cumulative value by tenure month, over customers observed through that month."""
    observed = _expand_to_monthly_curve(
        checkpoint(_build_tenure_intervals(lines)), config
    ).filter("is_observed")
    medians = monthly_amount_quantile(
        observed,
        "month_index",
        median("cumulative_gross_margin"),
        "median_cumulative_margin",
    )
    means = observed.groupBy("month_index").agg(
        *named(
            customers_observed="count(*)",
            avg_cumulative_revenue=mean("cumulative_net_revenue"),
            margin=mean("cumulative_gross_margin"),
            avg_cumulative_orders=mean("cumulative_orders"),
        )
    )
    return means.join(medians, "month_index").selectExpr(
        "month_index AS months_since_first_purchase",
        "customers_observed",
        "avg_cumulative_revenue",
        "margin AS avg_cumulative_margin",
        "median_cumulative_margin",
        "avg_cumulative_orders",
        f"{percent('margin', 'max(margin) OVER ()')} AS pct_of_24_month_value",
        f"{acquisition_share} * margin AS max_affordable_cac",
    )


def _build_tenure_intervals(lines: DataFrame) -> DataFrame:
    active_months = (
        lines.filter("is_net_sale AND user_id IS NOT NULL")
        .groupBy("user_id", *named(first_month=month_number("order_month")))
        .agg(
            *named(
                orders="count(DISTINCT order_id)",
                revenue=total("net_revenue"),
                margin=total("gross_margin"),
            )
        )
    )
    return to_month_intervals(
        active_months,
        key="user_id",
        until=f"cohort + {CURVE_MONTHS - 1}",
        cohort="min(first_month)",
        orders_so_far="sum(orders)",
        revenue_so_far="sum(revenue)",
        margin_so_far="sum(margin)",
    )


def _expand_to_monthly_curve(intervals: DataFrame, config: AnalysisConfig) -> DataFrame:
    return explode_months(intervals).select(
        "user_id",
        *named(
            cohort_month=month_from_number("cohort"),
            cohort_year="bigint(year(cohort_month))",
            month_index="bigint(month - cohort)",
            tenure_month=month_from_number("month"),
            orders_in_month="if(month = first_month, orders, 0)",
            net_revenue_in_month=money("if(month = first_month, revenue, 0)"),
            gross_margin_in_month=money("if(month = first_month, margin, 0)"),
            cumulative_net_revenue=money("revenue_so_far"),
            cumulative_gross_margin=money("margin_so_far"),
            cumulative_orders="orders_so_far",
            is_observed=f"month <= {month_number(literal(config.last_complete_month))}",
        ),
    )
