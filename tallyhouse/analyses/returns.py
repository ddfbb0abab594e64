"""Return rates, losses from returns, and the effect of returns on repeat purchases."""

from pyspark.sql import DataFrame

from tallyhouse.analyses.metrics import RETURN_RATE, totals
from tallyhouse.analyses.retention import has_elapsed
from tallyhouse.config import DAYS_PER_YEAR, AnalysisConfig
from tallyhouse.functions import mean, named, percent, share_of_total, total
from tallyhouse.marts.dimensions import (
    join_customer_attributes,
    join_product_attributes,
)
from tallyhouse.marts.sales import aggregate_customer_orders
from tallyhouse.operators.ranking import rank_descending

PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "department",
    "brand",
    "price_band",
)
PRODUCT_MEASURES = {
    "items_shipped": "count_if(NOT is_cancelled)",
    "items_returned": "count_if(is_returned)",
    "items_cancelled": "count_if(is_cancelled)",
    "return_rate_pct": RETURN_RATE,
    **totals("net_revenue", "gross_margin", "revenue_lost_to_return"),
    **totals("margin_lost_to_return", "revenue_lost_to_cancellation"),
    "avg_days_to_return": mean("days_delivered_to_return"),
}


def by_product(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate returns, cancellations and the resulting losses for each ordered product."""
    metrics = order_lines.groupBy("product_id").agg(*named(**PRODUCT_MEASURES))
    return metrics.join(products, "product_id").selectExpr(
        *PRODUCT_COLUMNS, *PRODUCT_MEASURES
    )


def by_category(product_returns: DataFrame) -> DataFrame:
    """Aggregate returns by category and department, ranked by lost margin."""
    lost_margin = "sum(margin_lost_to_return)"
    return product_returns.groupBy("category", "department").agg(
        *named(
            items_shipped="sum(items_shipped)",
            items_returned="sum(items_returned)",
            return_rate_pct=percent("sum(items_returned)", "sum(items_shipped)"),
            **totals("net_revenue", "gross_margin"),
            **totals("margin_lost_to_return", "revenue_lost_to_cancellation"),
            pct_of_margin_lost=percent(
                lost_margin, f"sum(gross_margin) + {lost_margin}"
            ),
            pct_of_all_return_losses=share_of_total(lost_margin),
            leakage_rank=f"bigint(rank() OVER (ORDER BY {lost_margin} DESC))",
        )
    )


def by_brand(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's return rate by units and by value, ranked by lost margin."""
    brand_returns = (
        join_product_attributes(
            order_lines.filter("NOT is_cancelled"), products, "brand"
        )
        .groupBy("brand")
        .agg(
            *named(
                items_shipped="count(*)",
                items_returned="count_if(is_returned)",
                **totals(
                    "gross_revenue", "revenue_lost_to_return", "margin_lost_to_return"
                ),
                return_rate_pct=RETURN_RATE,
            )
        )
        .selectExpr(
            "*",
            f"{percent('revenue_lost_to_return', 'gross_revenue')} AS return_rate_by_value_pct",
        )
    )
    return rank_descending(brand_returns, "margin_lost_to_return", "leakage_rank")


def first_order_effect(order_lines: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Compute one-year repeat purchase rates by whether the first order had a return.

    Results cover two populations: all customers and those with a net sale. The latter excludes
    only returners who did not repurchase, so selection bias inflates its post-return repeat rate.
    """
    orders = aggregate_customer_orders(
        order_lines, returned="bool_or(is_returned)", value=total("sale_price")
    )
    first_orders = (
        orders.groupBy("user_id")
        .agg(*named(first="min(struct(order_date, order_id, returned, value))"))
        .selectExpr(
            "user_id", "first.order_date AS first_day", "first.returned", "first.value"
        )
        .filter(has_elapsed("first_day", DAYS_PER_YEAR, config))
    )
    sale_dates = (
        order_lines.filter("is_net_sale").select("user_id", "order_date").distinct()
    )
    customers = (
        first_orders.join(sale_dates, "user_id", "left")
        .groupBy("user_id", "returned", "value")
        .agg(
            *named(
                kept_something="count(order_date) > 0",
                came_back=f"bool_or(datediff(order_date, first_day) BETWEEN 1 AND {DAYS_PER_YEAR})",
            )
        )
    )
    populations = "if(kept_something, array('all', 'with_net_sale'), array('all'))"
    return (
        customers.selectExpr("*", f"explode({populations}) AS population")
        .groupBy(
            "population",
            *named(first_order_experience="if(returned, 'Returned', 'Kept')"),
        )
        .agg(
            *named(
                customers="count(*)",
                avg_first_order_value=mean("value"),
                came_back_within_a_year="count_if(came_back)",
                repeat_rate_pct=percent("count_if(came_back)", "count(*)"),
            )
        )
    )


def by_delivery_speed(order_lines: DataFrame, users: DataFrame) -> DataFrame:
    """Compute return rates by region and whole days in transit, compared to the regional rate."""
    delivered_lines = order_lines.filter(
        "NOT is_cancelled AND hours_ship_to_delivery IS NOT NULL"
    )
    window = "OVER (PARTITION BY region)"
    region_rate = percent(
        f"sum(items_returned) {window}", f"sum(items_delivered) {window}"
    )
    return (
        join_customer_attributes(delivered_lines, users, "region")
        .groupBy("region", *named(transit_days="hours_ship_to_delivery div 24"))
        .agg(
            *named(
                items_delivered="count(*)",
                items_returned="count_if(is_returned)",
                return_rate_pct=RETURN_RATE,
            )
        )
        .selectExpr("*", f"return_rate_pct - {region_rate} AS points_vs_region")
    )
