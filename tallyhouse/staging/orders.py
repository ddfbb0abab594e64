"""Stage orders and order lines. The single source of truth for revenue, margin and fulfilment times.

Revenue depends on the line-level status: cancelled lines have no revenue, and returned lines have
gross revenue only. Any other non-null status is a *net sale*. Lines with a null status retain
their amounts, but count as neither sold nor lost.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import (
    literal,
    money,
    month_start,
    utc_date,
    whole_units_between,
)
from tallyhouse.operators.copies import Deduplicator, shuffle_out_copies
from tallyhouse.operators.joins import lookup_join
from tallyhouse.staging.settings import filter_to_cutoff

IS_CANCELLED = "status = 'Cancelled'"
IS_RETURNED = "status = 'Returned'"
IS_NET_SALE = f"NOT ({IS_CANCELLED} OR {IS_RETURNED})"
MILESTONES = ("shipped_at", "delivered_at", "returned_at")
# Columns derived from a line's inventory unit and product.
COSTING = ("distribution_center_id", "unit_cost", "discount_amount")

_ORDER_DATE_EXPRS = (
    "created_at AS order_ts",
    f"{utc_date('created_at')} AS order_date",
    f"{month_start('order_date')} AS order_month",
)
_STATUS_FLAGS = (f"{IS_CANCELLED} AS is_cancelled", f"{IS_RETURNED} AS is_returned")
_NET_SALE_FLAG = f"{IS_NET_SALE} AS is_net_sale"


def stage_orders(
    order_headers: DataFrame,
    config: AnalysisConfig,
    deduplicate: Deduplicator = shuffle_out_copies,
) -> DataFrame:
    """Return one row per order header version, since the source does not identify the latest."""
    return deduplicate(
        filter_to_cutoff(order_headers, config), order_headers.columns
    ).selectExpr(
        "order_id",
        "user_id",
        "status AS order_status",
        *_ORDER_DATE_EXPRS,
        *MILESTONES,
        "num_of_item AS header_item_count",
        *_STATUS_FLAGS,
    )


def project_order_lines(order_items: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Select the keys, order dates and status flags of each line without deduplicating.

    Deduplication shuffles all lines. Jobs unaffected by duplicates, such as finding first orders
    or basket contents, use this projection to avoid the shuffle.
    """
    return filter_to_cutoff(order_items, config).selectExpr(
        "order_id",
        "user_id",
        "product_id",
        *_ORDER_DATE_EXPRS,
        *_STATUS_FLAGS,
        _NET_SALE_FLAG,
    )


def deduplicate_lines(
    order_items: DataFrame,
    config: AnalysisConfig,
    deduplicate: Deduplicator = shuffle_out_copies,
) -> DataFrame:
    """Return deduplicated source lines created on or before the analysis date."""
    # Duplicates are identical in every column. The two extra key columns enable predicate pushdown.
    return deduplicate(
        filter_to_cutoff(order_items, config), ["id", "status", "created_at"]
    )


def filter_ordered_since(lines: DataFrame, start_date: date) -> DataFrame:
    """Keep lines from `start_date` onward, with data skipping on both exports and stored tables."""
    start_ts = datetime.combine(start_date, time(), timezone.utc)
    start_month = start_date.replace(day=1)
    return lines.filter(
        f"order_ts >= {literal(start_ts)} AND order_month >= {literal(start_month)}"
    )


def with_costing(lines: DataFrame, units: DataFrame, products: DataFrame) -> DataFrame:
    """Add the `COSTING` columns. A missing unit cost falls back to the product's list cost."""
    units = units.selectExpr(
        "inventory_item_id", "distribution_center_id", "unit_cost AS own_cost"
    )
    products = products.select("product_id", "list_cost", "retail_price")
    return lookup_join(
        lookup_join(lines, units, "inventory_item_id"), products, "product_id"
    ).selectExpr(
        *lines.columns,
        "distribution_center_id",
        "coalesce(own_cost, list_cost) AS unit_cost",
        f"{money('retail_price - sale_price')} AS discount_amount",
    )


def stage_order_items(
    lines: DataFrame, units: DataFrame, products: DataFrame
) -> DataFrame:
    """Add costs, revenue and fulfilment durations to the output of `deduplicate_lines`.

    Expects staged `units` and `products`. A duration is null if its end precedes its start, so
    invalid timestamps cannot understate delivery times.
    """
    is_cancelled_or_returned = "is_cancelled OR is_returned"
    return with_costing(lines, units, products).selectExpr(
        "id AS order_item_id",
        "order_id",
        "user_id",
        "product_id",
        "inventory_item_id",
        "distribution_center_id",
        "status AS item_status",
        *_ORDER_DATE_EXPRS,
        *MILESTONES,
        f"{money('sale_price')} AS sale_price",
        "unit_cost",
        *_STATUS_FLAGS,
        _NET_SALE_FLAG,
        f"{money('if(is_cancelled, 0, sale_price)')} AS gross_revenue",
        f"{money(f'if({is_cancelled_or_returned}, 0, sale_price)')} AS net_revenue",
        f"{money(f'if({is_cancelled_or_returned}, 0, sale_price - unit_cost)')} AS gross_margin",
        "discount_amount",
        "shipped_at IS NULL OR shipped_at >= created_at AS has_valid_ship_timeline",
        f"{_duration_hours('created_at', 'shipped_at')} AS hours_order_to_ship",
        f"{_duration_hours('shipped_at', 'delivered_at')} AS hours_ship_to_delivery",
        f"if(shipped_at >= created_at, {_duration_hours('created_at', 'delivered_at')}, NULL)"
        " AS hours_order_to_delivery",
        f"{whole_units_between('delivered_at', 'returned_at', 'days')} AS days_delivered_to_return",
    )


def _duration_hours(start: str, end: str) -> str:
    return f"if({end} >= {start}, {whole_units_between(start, end, 'hours')}, NULL)"
