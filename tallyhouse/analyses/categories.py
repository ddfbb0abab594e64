"""Category growth relative to overall company growth."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import (
    Series,
    first_match,
    literal,
    month_number,
    named,
    percent,
    percent_change,
    rounded_ratio,
    share_of_total,
    total,
)
from tallyhouse.marts.dimensions import PRODUCT_RANGE, join_product_attributes

MOMENTUM_CATEGORIES = 10
MOMENTUM_MONTHS = 11

# Minimum growth above the company's, in percentage points, for each buying recommendation.
BUYING_ADVICE_THRESHOLDS = {"Buy deeper": 50, "Hold": 0, "Watch": -50}

MONTHLY_MEASURES = {
    "order_year": "bigint(year(order_month))",
    "net_revenue": total("net_revenue"),
    "gross_margin": total("gross_margin"),
    "items_sold": "count(*)",
    "customers": "count(DISTINCT user_id)",
}


class GrowthExpressions(NamedTuple):
    """SQL expressions that `compute_growth` applies to monthly performance, in order."""

    totals: dict[str, str]
    company: dict[str, str]
    has_base: str
    comparisons: dict[str, str]
    columns: tuple[str, ...]


def monthly_performance(
    lines: DataFrame,
    products: DataFrame,
    config: AnalysisConfig,
    by_calendar: bool = False,
) -> DataFrame:
    """Aggregate net sales by product range and complete month.

    Comparisons with earlier periods skip missing months unless `by_calendar` is set.
    """
    sales = lines.filter(
        f"is_net_sale AND order_month <= {literal(config.last_complete_month)}"
    )
    return (
        join_product_attributes(sales, products, *PRODUCT_RANGE)
        .groupBy(*PRODUCT_RANGE, "order_month")
        .agg(*named(**MONTHLY_MEASURES))
        .select("*", *named(**monthly_comparisons(by_calendar)))
    )


def monthly_comparisons(by_calendar: bool) -> dict[str, str]:
    window_spec = f"PARTITION BY {', '.join(PRODUCT_RANGE)} ORDER BY {month_number('order_month')}"
    revenue = Series("net_revenue", window_spec, by_calendar)
    return {
        "net_revenue_same_month_last_year": revenue.earlier(12),
        "net_revenue_previous_month": revenue.earlier(1),
        "revenue_3_month_avg": revenue.trailing_mean(3),
        "pct_of_company_revenue": share_of_total("net_revenue", within="order_month"),
    }


def compute_growth(performance: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Compare category and company growth over the comparison years and add buying advice."""
    exprs = build_growth_expressions(config)
    return (
        performance.groupBy(PRODUCT_RANGE)
        .agg(*named(**exprs.totals))
        .select("*", *named(**exprs.company))
        .filter(exprs.has_base)
        .select("*", *named(**exprs.comparisons))
        .selectExpr(*exprs.columns)
    )


def build_growth_expressions(config: AnalysisConfig) -> GrowthExpressions:
    base_year, _, latest_year = config.comparison_years
    revenue_exprs = {
        f"revenue_{year}": total("net_revenue", where=f"order_year = {year}")
        for year in config.comparison_years
    }
    base_revenue = f"revenue_{base_year}"
    latest_revenue = f"revenue_{latest_year}"
    advice_conditions = {
        name: f"lead >= {threshold}"
        for name, threshold in BUYING_ADVICE_THRESHOLDS.items()
    }
    return GrowthExpressions(
        totals={
            **revenue_exprs,
            "margin": total("gross_margin", where=f"order_year = {latest_year}"),
        },
        company={
            "all_then": f"sum({base_revenue}) OVER ()",
            "all_now": f"sum({latest_revenue}) OVER ()",
        },
        has_base=f"{base_revenue} > 0",
        comparisons={
            "own": rounded_ratio(
                f"100 * ({latest_revenue} - {base_revenue})", base_revenue, places=1
            ),
            "company": rounded_ratio(
                "100 * (all_now - all_then)", "all_then", places=1
            ),
            "lead": "own - company",
            "share_then": percent(base_revenue, "all_then"),
            "share_now": percent(latest_revenue, "all_now"),
        },
        columns=(
            *PRODUCT_RANGE,
            *revenue_exprs,
            "double(own) AS growth_pct",
            "double(company) AS company_growth_pct",
            "double(lead) AS growth_vs_company_pts",
            f"share_then AS share_{base_year}_pct",
            f"share_now AS share_{latest_year}_pct",
            "share_now - share_then AS share_shift_pts",
            f"{percent('margin', latest_revenue)} AS margin_pct_{latest_year}",
            f"bigint(rank() OVER (ORDER BY {latest_revenue} DESC)) AS rank_by_size",
            f"{first_match(advice_conditions, otherwise='Cut back')} AS buying_recommendation",
        ),
    )


def compute_momentum(
    performance: DataFrame,
    config: AnalysisConfig,
    max_categories: int = MOMENTUM_CATEGORIES,
    lookback_months: int = MOMENTUM_MONTHS,
) -> DataFrame:
    """Compute year-over-year growth in recent months for the top categories by lifetime revenue."""
    top_categories = (
        performance.groupBy(PRODUCT_RANGE)
        .agg(*named(lifetime="sum(net_revenue)"))
        .orderBy(["lifetime", *PRODUCT_RANGE], ascending=[False, True, True])
        .limit(max_categories)
    )
    return (
        performance.join(top_categories, PRODUCT_RANGE, "semi")
        .filter(
            f"order_month > add_months({literal(config.last_complete_month)}, -{lookback_months})"
        )
        .selectExpr(
            "order_month",
            *PRODUCT_RANGE,
            "net_revenue",
            "net_revenue_same_month_last_year AS same_month_last_year",
            f"{percent_change('net_revenue', 'same_month_last_year')} AS yoy_growth_pct",
            "revenue_3_month_avg",
            "pct_of_company_revenue",
            "items_sold",
        )
    )
