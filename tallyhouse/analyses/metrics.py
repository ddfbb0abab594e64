"""Aggregate expressions over order lines, shared across analyses."""

from tallyhouse.functions import percent, total

# Returned lines as a percentage of non-cancelled lines.
RETURN_RATE = percent("count_if(is_returned)", "count_if(NOT is_cancelled)")
CANCELLATION_RATE = percent("count_if(is_cancelled)", "count(*)")
# Number of orders with at least one net sale line.
NET_ORDERS = "count(DISTINCT if(is_net_sale, order_id, NULL))"

LOSS_COLUMNS = ("revenue_lost_to_cancellation", "revenue_lost_to_return")


def totals(*columns: str) -> dict[str, str]:
    """Map each amount column name to its sum expression."""
    return {column: total(column) for column in columns}


# Additive order line measures, which can be rolled up by summing.
TRADE_MEASURES = {
    "items_ordered": "count(*)",
    "items_sold": "count_if(is_net_sale)",
    "items_cancelled": "count_if(is_cancelled)",
    "items_returned": "count_if(is_returned)",
    **totals("net_revenue", "gross_margin", *LOSS_COLUMNS),
}
