"""Order cancellation rates and the attributes associated with them."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import (
    capped_count,
    first_match,
    literal,
    mean,
    named,
    percent,
    share_of_total,
    total,
)
from tallyhouse.marts.dimensions import with_center_name, join_product_attributes
from tallyhouse.marts.sales import ORDER_SEQUENCE
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import with_group_row_number
from tallyhouse.operators.reshape import stack_expr

TOP_MARKETS = 8

# Order-level and product-level breakdown dimensions, each mapped to its SQL expression.
ORDER_DIMENSIONS = {
    "overall": "'all'",
    "order_position": capped_count("order_position_all_orders", 3),
    "items_in_order": capped_count("items_in_order", 4),
    "region": "region",
    "market": "market",
    "signup_channel": "signup_channel",
    "day_of_week": "date_format(order_date, 'EEEE')",
    "year": "string(year(order_date))",
}
PRODUCT_DIMENSIONS = {
    "price_band": "price_band",
    "department": "department",
    "warehouse": "distribution_center_name",
}

_PRODUCT_COLUMNS = ("category", "department", "brand", "price_band")
_ORDER_DAY_KEYS = ("user_id", "order_date", "order_id")
_CUSTOMER_COLUMNS = ("market", "region", "signup_channel", "age", "gender")
LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "user_id",
    "order_date",
    "order_month",
    "bigint(year(order_date)) AS order_year",
    "date_format(order_date, 'EEEE') AS order_day_name",
    "is_cancelled",
    "sale_price",
    "order_position_all_orders",
    *_PRODUCT_COLUMNS,
    "distribution_center_name",
    *_CUSTOMER_COLUMNS,
    "items_in_order",
    "order_value",
)


def enrich_lines(
    lines: DataFrame, products: DataFrame, centers: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich the order lines of known products with attributes that may explain cancellations."""
    lines = join_product_attributes(lines, products, *_PRODUCT_COLUMNS)
    # The struct makes the join null-safe on customer and order. The leading numeric key sorts fast.
    join_key_exprs = (
        "coalesce(order_id, 0) AS order_key",
        f"struct({', '.join(_ORDER_DAY_KEYS)}) AS order_day",
    )
    order_days = (
        _aggregate_order_days(lines, users)
        .selectExpr("*", *join_key_exprs)
        .drop(*_ORDER_DAY_KEYS)
    )
    enriched_lines = lookup_join(
        lines.selectExpr("*", *join_key_exprs), order_days, "order_key", "order_day"
    )
    return with_center_name(enriched_lines, centers).selectExpr(*LINE_COLUMNS)


def rates_by_dimension(
    lines: DataFrame,
    products: DataFrame,
    centers: DataFrame,
    users: DataFrame,
    max_markets: int = TOP_MARKETS,
) -> DataFrame:
    """Compute the cancellation rate per dimension value. A wide spread suggests a cause.

    No dimension needs both order and product attributes, so lines are pre-aggregated separately
    for each before joining.
    """
    lines = join_product_attributes(lines, products, *_PRODUCT_COLUMNS)
    loss_measures = {
        "cancelled": "count_if(is_cancelled)",
        "lost": total("sale_price", "is_cancelled"),
    }
    product_totals = lines.groupBy(
        "price_band", "department", "distribution_center_id"
    ).agg(*named(items="count(*)", **loss_measures))

    def unpivot_dimensions(dimensions: dict[str, str], counts: DataFrame) -> DataFrame:
        rows = ((literal(name), expr) for name, expr in dimensions.items())
        return counts.selectExpr(
            "items", *loss_measures, stack_expr(["cut", "value"], rows)
        )

    size_rank = (
        "row_number() OVER (PARTITION BY cut ORDER BY items DESC, value NULLS FIRST)"
    )
    rate = "cancellation_rate_pct"
    dimension_window = "OVER (PARTITION BY cut)"
    return (
        unpivot_dimensions(
            ORDER_DIMENSIONS, _aggregate_order_days(lines, users, **loss_measures)
        )
        .union(
            unpivot_dimensions(
                PRODUCT_DIMENSIONS, with_center_name(product_totals, centers)
            )
        )
        .groupBy("cut", "value")
        .agg(
            *named(
                items="sum(items)",
                cancelled="sum(cancelled)",
                cancellation_rate_pct=percent("sum(cancelled)", "sum(items)"),
                revenue_lost=total("lost"),
            )
        )
        .selectExpr("*", f"{size_rank} AS size_rank")
        .filter(f"cut <> 'market' OR size_rank <= {max_markets}")
        .selectExpr(
            "* EXCEPT (size_rank)",
            f"{rate} - max(if(cut = 'overall', {rate}, NULL)) OVER () AS points_vs_average",
            f"max({rate}) {dimension_window} - min({rate}) {dimension_window} AS spread_within_cut",
        )
    )


def summarize_cancellation_scope(
    lines: DataFrame, products: DataFrame, config: AnalysisConfig
) -> DataFrame:
    """Summarize orders by cancellation scope, comparing the first year with the last complete one.

    Full cancellations suggest payment or checkout problems; partial ones suggest stock problems.
    """
    scope_conditions = {"None": "cancelled = 0", "Whole": "cancelled = items"}
    years = (config.calendar_start.year, config.last_complete_year)
    return (
        join_product_attributes(lines.filter("order_id IS NOT NULL"), products)
        .groupBy("order_id")
        .agg(
            *named(
                order_year="year(min(order_date))",
                items="count(*)",
                cancelled="count_if(is_cancelled)",
                value=total("sale_price"),
                lost=total("sale_price", where="is_cancelled"),
            )
        )
        .groupBy(
            *named(cancellation_type=first_match(scope_conditions, otherwise="Part"))
        )
        .agg(
            *named(
                orders="count(*)",
                pct_of_orders=share_of_total("count(*)"),
                avg_items_per_order=mean("items"),
                avg_order_value=mean("value"),
                revenue_lost=total("lost"),
                **{
                    f"pct_of_{year}_orders": share_of_total(
                        f"count_if(order_year = {year})"
                    )
                    for year in years
                },
            )
        )
    )


def _aggregate_order_days(
    lines: DataFrame, users: DataFrame, **measures: str
) -> DataFrame:
    """Aggregate by customer, date and order; add customer attributes, order totals and sequence."""
    measures |= {"items": "count(*)", "value": total("sale_price")}
    order_days = lines.groupBy(*_ORDER_DAY_KEYS).agg(*named(**measures))
    # The fact table's sequence skips cancelled orders, so it would hide first-order cancellations.
    order_days = with_group_row_number(
        order_days, "user_id", ORDER_SEQUENCE, "order_position_all_orders"
    )
    order_totals = order_days.groupBy("order_id").agg(
        *named(items_in_order="sum(items)", order_value=total("value"))
    )
    with_customers = lookup_join(
        order_days, users.select("user_id", *_CUSTOMER_COLUMNS), "user_id"
    )
    return lookup_join(with_customers, order_totals, "order_id")
