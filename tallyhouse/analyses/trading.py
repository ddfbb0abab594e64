"""Sales performance: the weekly review, and the quarterly views and scorecard derived from it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyhouse.analyses.metrics import NET_ORDERS, LOSS_COLUMNS, TRADE_MEASURES, totals
from tallyhouse.analyses.stock import holding_cost
from tallyhouse.config import (
    RECENT_WEEKS,
    DAYS_PER_YEAR,
    AnalysisConfig,
    BusinessSettings,
)
from tallyhouse.functions import (
    Series,
    literal,
    named,
    percent,
    percent_change,
    ratio,
    total,
    week_start,
)
from tallyhouse.operators.quantiles import duration_quantiles, median
from tallyhouse.operators.reshape import stack_expr, union_all
from tallyhouse.staging.orders import filter_ordered_since

WEEKS_PER_YEAR = 52
BOARD_QUARTERS = 12
# Flag a weekly rate that is more than this many standard errors from its 52-week baseline.
EXCEPTION_SIGMAS = 3

REVENUE_BY_CUSTOMER_TYPE = (
    "revenue_from_new_customers",
    "revenue_from_returning_customers",
)
_IS_NEW = "customer_type = 'New'"
_IS_RETURNING = "customer_type = 'Returning'"
WEEKLY_MEASURES = {
    **TRADE_MEASURES,
    "revenue_from_new_customers": total("net_revenue", where=_IS_NEW),
    "revenue_from_returning_customers": total("net_revenue", where=_IS_RETURNING),
    "orders": NET_ORDERS,
    "active_customers": "count(DISTINCT user_id) FILTER (WHERE is_net_sale)",
    "new_customers": f"count(DISTINCT user_id) FILTER (WHERE is_net_sale AND {_IS_NEW})",
}


def weekly_review(
    lines: DataFrame, config: AnalysisConfig, by_calendar: bool = False
) -> DataFrame:
    """Aggregate order lines by complete week. Comparisons skip empty weeks unless `by_calendar`."""
    lines = _by_complete_week(lines, config)
    delivery_medians = duration_quantiles(
        lines,
        ["week_start"],
        median_hours_ship_to_delivery=median("hours_ship_to_delivery"),
    )
    weeks = lines.groupBy("week_start").agg(*named(**WEEKLY_MEASURES))
    weeks = weeks.join(delivery_medians, "week_start", "left")
    return weeks.selectExpr(*review_columns(config, by_calendar))


def review_columns(config: AnalysisConfig, by_calendar: bool) -> tuple[str, ...]:
    revenue = Series(
        "net_revenue", "ORDER BY floor(unix_date(week_start) / 7)", by_calendar
    )
    last_week = revenue.earlier(1)
    last_year = revenue.earlier(WEEKS_PER_YEAR)
    return (
        "week_start",
        "net_revenue",
        "gross_margin",
        f"{percent('gross_margin', 'net_revenue')} AS margin_pct",
        "orders",
        "active_customers",
        "items_sold",
        f"{ratio('net_revenue', 'orders')} AS avg_order_value",
        f"{ratio('items_sold', 'orders')} AS items_per_order",
        f"{percent('items_returned', 'items_sold + items_returned')} AS return_rate_pct",
        f"{percent('items_cancelled', 'items_ordered')} AS cancellation_rate_pct",
        *LOSS_COLUMNS,
        "new_customers",
        *REVENUE_BY_CUSTOMER_TYPE,
        f"{percent('revenue_from_new_customers', 'net_revenue')} AS pct_revenue_from_new_customers",
        "median_hours_ship_to_delivery",
        f"{last_week} AS net_revenue_last_week",
        f"{percent_change('net_revenue', last_week)} AS revenue_wow_pct",
        f"{last_year} AS net_revenue_same_week_last_year",
        f"{percent_change('net_revenue', last_year)} AS revenue_yoy_pct",
        f"{revenue.trailing_mean(4)} AS revenue_4_week_avg",
        f"week_start >= {literal(config.recent_weeks_start)} AS is_recent",
    )


def one_page_review(weeks: DataFrame) -> DataFrame:
    """Return the recent weeks of the weekly review, newest first."""
    return weeks.filter("is_recent").orderBy("week_start", ascending=False)


def quarterly_review(weeks: DataFrame, num_quarters: int = BOARD_QUARTERS) -> DataFrame:
    """Roll up the weekly review to the latest quarters, assigning each week by its start date."""
    rates = (
        "pct_revenue_from_new_customers",
        "return_rate_pct",
        "cancellation_rate_pct",
    )
    previous_revenue = "lag(net_revenue) OVER (ORDER BY quarter_start)"
    return (
        _aggregate_by_quarter(
            weeks,
            orders="sum(orders)",
            new_customers="sum(new_customers)",
            **totals(
                "net_revenue", "gross_margin", *REVENUE_BY_CUSTOMER_TYPE, *LOSS_COLUMNS
            ),
            **{f"avg_{rate}": f"avg({rate})" for rate in rates},
        )
        .selectExpr(
            "quarter_start",
            "net_revenue",
            "gross_margin",
            f"{percent('gross_margin', 'net_revenue')} AS margin_pct",
            "orders",
            f"{ratio('net_revenue', 'orders')} AS avg_order_value",
            "new_customers",
            *REVENUE_BY_CUSTOMER_TYPE,
            f"{percent('revenue_from_returning_customers', 'net_revenue')} AS returning_share_pct",
            *(f"avg_{rate}" for rate in rates),
            *LOSS_COLUMNS,
            f"{percent_change('net_revenue', previous_revenue)} AS revenue_qoq_pct",
        )
        .orderBy("quarter_start", ascending=False)
        .limit(num_quarters)
    )


def new_vs_returning(weeks: DataFrame) -> DataFrame:
    """Compare first-order and repeat-order revenue by quarter."""
    share = percent("sum(revenue_from_returning_customers)", "sum(net_revenue)")
    return _aggregate_by_quarter(
        weeks, **totals(*REVENUE_BY_CUSTOMER_TYPE), returning_share_pct=share
    )


def scorecard(weeks: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Compare four KPIs for the recent weeks with the preceding period of the same length.

    Percentages are ratios of sums: averaging weekly rates would ignore differences in volume.
    """

    def build_kpi_exprs(period_filter: str) -> dict[str, str]:
        revenue = total("net_revenue", period_filter)
        returning_revenue = total("revenue_from_returning_customers", period_filter)
        return {
            "net_revenue": revenue,
            "orders": total("orders", period_filter),
            "margin_pct": percent(total("gross_margin", period_filter), revenue),
            "returning_share_pct": percent(returning_revenue, revenue),
        }

    current = build_kpi_exprs("is_recent")
    previous = build_kpi_exprs("NOT is_recent")
    kpis = {
        name: f"array(double({current[name]}), double({previous[name]}))"
        for name in current
    }
    rows = ((literal(name), f"{name}[0]", f"{name}[1]") for name in kpis)
    return (
        weeks.filter(f"week_start >= {literal(_scorecard_start(config))}")
        .agg(*named(**kpis))
        .selectExpr(stack_expr(["metric", "current_value", "previous_value"], rows))
        .selectExpr(
            "*",
            "current_value - previous_value AS change",
            f"{percent_change('current_value', 'previous_value')} AS change_pct",
        )
    )


def filter_scorecard_lines(lines: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Drop order lines before the scorecard period to avoid computing their costs."""
    return filter_ordered_since(lines, _scorecard_start(config))


def daily_trade(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare daily sales with the same weekday 52 weeks earlier, zero-filling empty days."""
    measures = {
        "orders": NET_ORDERS,
        **{
            name: TRADE_MEASURES[name]
            for name in ("items_sold", "net_revenue", "gross_margin")
        },
    }
    daily_totals = lines.groupBy(*named(date_key="order_date")).agg(*named(**measures))
    year_ago = f"lag(net_revenue, {WEEKS_PER_YEAR}) OVER (PARTITION BY day_name ORDER BY date_key)"
    return (
        calendar.select(
            "date_key", "day_name", "retail_season", "is_weekend", "is_peak_trading"
        )
        .join(daily_totals, "date_key", "left")
        .fillna(0, list(measures))
        .selectExpr(
            "*",
            f"{year_ago} AS net_revenue_same_day_last_year",
            f"{percent_change('net_revenue', year_ago)} AS revenue_yoy_pct",
        )
    )


def loss_exceptions(lines: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Compare each complete week's return and cancellation rates with the preceding 52 weeks.

    Both rates are nearly constant, so most weekly variation is noise. `is_exception` flags
    statistically significant deviations, given the week's number of order lines.
    """
    rate_definitions = [
        ("'return_rate'", "items_returned", "items_sold + items_returned"),
        ("'cancellation_rate'", "items_cancelled", "items_ordered"),
    ]
    prior_year_window = (
        "OVER (PARTITION BY measure ORDER BY unix_date(week_start)"
        f" RANGE BETWEEN {7 * WEEKS_PER_YEAR} PRECEDING AND 1 PRECEDING)"
    )
    baseline = percent(
        f"sum(lost_items) {prior_year_window}", f"sum(items) {prior_year_window}"
    )
    standard_error = "sqrt(usual_pct * (100 - usual_pct) / items)"
    return (
        _by_complete_week(lines, config)
        .groupBy("week_start")
        .agg(*named(**TRADE_MEASURES))
        .selectExpr(
            "week_start",
            stack_expr(["measure", "lost_items", "items"], rate_definitions),
        )
        .filter("items > 0")
        .selectExpr(
            "*",
            f"{percent('lost_items', 'items')} AS rate_pct",
            f"{baseline} AS usual_pct",
        )
        .selectExpr(
            "*",
            f"{ratio('rate_pct - usual_pct', standard_error)} AS standard_errors",
            f"(abs(standard_errors) > {EXCEPTION_SIGMAS}) IS TRUE AS is_exception",
        )
    )


def margin_drains(
    lines: DataFrame,
    inventory_items: DataFrame,
    config: AnalysisConfig,
    holding_rate: float = BusinessSettings.holding_rate,
) -> DataFrame:
    """Rank the annual costs of holding stock, cancellations, returns and discounts."""
    past_year_lines = filter_ordered_since(lines, config.trailing_start(DAYS_PER_YEAR))
    stock = inventory_items.filter("is_on_hand").selectExpr("unit_cost AS cost_on_hand")
    loss_exprs = {
        "Holding stock": holding_cost(total("cost_on_hand"), holding_rate),
        "Cancellations": total("sale_price - unit_cost", where="is_cancelled"),
        "Returns": total("margin_lost_to_return"),
        "Discounts": total(
            "discount_amount", where="is_net_sale AND discount_amount > 0"
        ),
    }
    rows = ((literal(category), f"double(`{category}`)") for category in loss_exprs)
    return (
        union_all([past_year_lines, stock])
        .agg(*named(margin=total("gross_margin"), **loss_exprs))
        .selectExpr("margin", stack_expr(["drain", "yearly_cost"], rows))
        .selectExpr(
            "drain",
            "yearly_cost",
            f"{percent('yearly_cost', 'margin')} AS pct_of_gross_margin",
            "bigint(rank() OVER (ORDER BY yearly_cost DESC)) AS drain_rank",
        )
    )


def in_complete_weeks(config: AnalysisConfig) -> str:
    start_date = literal(config.calendar_start)
    end_date = literal(config.last_complete_week_end)
    return f"order_date BETWEEN {start_date} AND {end_date}"


def _scorecard_start(config: AnalysisConfig) -> date:
    return config.recent_weeks_start - timedelta(weeks=RECENT_WEEKS)


def _by_complete_week(lines: DataFrame, config: AnalysisConfig) -> DataFrame:
    lines = lines.filter(in_complete_weeks(config))
    return lines.selectExpr("*", f"{week_start('order_date')} AS week_start")


def _aggregate_by_quarter(weeks: DataFrame, **measures: str) -> DataFrame:
    quarter = named(quarter_start="trunc(week_start, 'quarter')")
    return weeks.groupBy(*quarter).agg(*named(**measures))
