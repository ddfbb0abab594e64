"""Sales fact table: one row per order line."""

from pyspark.sql import DataFrame

from tallyhouse.functions import first_match, money, named
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import with_group_row_number
from tallyhouse.sources.tables import Layout
from tallyhouse.staging.orders import MILESTONES

FACT_LAYOUT = Layout(
    "order_month", cluster_by=("product_id", "user_id", "order_item_id")
)
FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "user_id",
    "product_id",
    "inventory_item_id",
    "distribution_center_id",
    "order_date",
    "order_month",
    "order_ts",
    "item_status",
    "customer_order_seq",
    "is_first_order",
    "customer_type",
    "sale_price",
    "unit_cost",
    "gross_revenue",
    "net_revenue",
    "gross_margin",
    "discount_amount",
    "is_cancelled",
    "is_returned",
    "is_net_sale",
    "revenue_lost_to_cancellation",
    "revenue_lost_to_return",
    "margin_lost_to_return",
    *MILESTONES,
    "has_valid_ship_timeline",
    "hours_order_to_ship",
    "hours_ship_to_delivery",
    "hours_order_to_delivery",
    "days_delivered_to_return",
)
# Sort key for a customer's orders.
ORDER_SEQUENCE = ("order_date", "order_id")
# Columns that depend on the customer's other orders, not only on the line itself.
ORDER_HISTORY_COLUMNS = ("customer_order_seq", "is_first_order", "customer_type")


def aggregate_customer_orders(lines: DataFrame, **measures: str) -> DataFrame:
    """Aggregate non-cancelled lines by customer and order, keeping the earliest order date."""
    return (
        lines.filter(
            "NOT is_cancelled AND user_id IS NOT NULL AND order_id IS NOT NULL"
        )
        .groupBy("user_id", "order_id")
        .agg(*named(order_date="min(order_date)", **measures))
    )


def build_sales_fact(lines: DataFrame, outlines: DataFrame) -> DataFrame:
    """Build the sales fact by adding loss and order history columns to staged order lines."""
    return with_order_history(with_losses(lines), outlines).selectExpr(*FACT_COLUMNS)


def with_order_history(lines: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add the order history columns. `outlines` must include every line for these customers."""
    orders = aggregate_customer_orders(outlines)
    orders = with_group_row_number(
        orders, "user_id", ORDER_SEQUENCE, "customer_order_seq"
    )
    lines_with_seq = lookup_join(
        lines, orders.drop("order_date"), "user_id", "order_id"
    )
    return _with_first_order_columns(lines_with_seq, "customer_order_seq = 1")


def with_customer_type(lines: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add only the `customer_type` column, for reports that run directly on an export.

    Classifying customers as new or returning only requires each customer's first order, which
    `min_by` finds without a sort.
    """
    first_orders = (
        outlines.filter("NOT is_cancelled AND order_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *named(
                first_order_id=f"min_by(order_id, struct({', '.join(ORDER_SEQUENCE)}))"
            )
        )
    )
    classified = _with_first_order_columns(
        lookup_join(lines, first_orders, "user_id"), "order_id = first_order_id"
    )
    return classified.drop("first_order_id", "is_first_order")


def with_losses(lines: DataFrame) -> DataFrame:
    """Add the revenue lost to cancellations and the revenue and margin lost to returns."""
    return lines.selectExpr(
        "*",
        f"{money('if(is_cancelled, sale_price, 0)')} AS revenue_lost_to_cancellation",
        f"{money('if(is_returned, sale_price, 0)')} AS revenue_lost_to_return",
        f"{money('if(is_returned, sale_price - unit_cost, 0)')} AS margin_lost_to_return",
    )


def _with_first_order_columns(lines: DataFrame, is_first_order: str) -> DataFrame:
    # A cancelled order is never a first order. Without a separate type, all cancellations
    # would be attributed to returning customers.
    customer_type = first_match(
        {"Cancelled": "is_cancelled", "New": "is_first_order"}, "Returning"
    )
    return lines.selectExpr(
        "*", f"{is_first_order} AS is_first_order", f"{customer_type} AS customer_type"
    )
