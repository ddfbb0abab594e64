"""Inventory snapshot: one row per product and distribution center as of the analysis date."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import (
    first_match,
    literal,
    money,
    named,
    ratio,
    rounded_ratio,
    total,
)
from tallyhouse.staging.orders import filter_ordered_since

DEMAND_DAYS = 90
MIN_COVER_DAYS = 14
MAX_COVER_DAYS = 180
DEAD_STOCK = "Dead stock"
OVERSTOCKED = "Overstocked"

SNAPSHOT_KEY = ["product_id", "distribution_center_id"]


def build_inventory_snapshot(
    units: DataFrame, lines: DataFrame, config: AnalysisConfig
) -> DataFrame:
    """Compute days of cover and stock status from on-hand stock and recent demand."""
    avg_age = rounded_ratio(
        "sum(days_in_stock) FILTER (WHERE is_on_hand)", "count_if(is_on_hand)"
    )
    stock = units.groupBy(SNAPSHOT_KEY).agg(
        *named(
            units_on_hand="count_if(is_on_hand)",
            stock_value_at_cost=total("unit_cost", where="is_on_hand"),
            avg_days_in_stock=f"bigint({avg_age})",
            units_sold_lifetime="count_if(NOT is_on_hand)",
        )
    )
    demand = (
        filter_ordered_since(lines, config.trailing_start(DEMAND_DAYS))
        .filter("is_net_sale")
        .groupBy(SNAPSHOT_KEY)
        .agg(*named(sold="count(*)", revenue=total("net_revenue")))
    )
    # Compare days of cover using integer arithmetic to avoid rounding errors at the thresholds.
    unit_days = f"units_on_hand * {DEMAND_DAYS}"
    status = first_match(
        {
            "Out of stock": "units_on_hand = 0",
            DEAD_STOCK: "sold IS NULL",
            "Stockout risk": f"{unit_days} < sold * {MIN_COVER_DAYS}",
            OVERSTOCKED: f"{unit_days} > sold * {MAX_COVER_DAYS}",
        },
        otherwise="Healthy",
    )
    return stock.join(demand, SNAPSHOT_KEY, "left").selectExpr(
        f"{literal(config.as_of)} AS snapshot_date",
        *stock.columns,
        "coalesce(sold, 0) AS units_sold_90d",
        f"{money('coalesce(revenue, 0)')} AS net_revenue_90d",
        f"units_sold_90d / {DEMAND_DAYS} AS avg_daily_demand",
        f"{ratio(unit_days, 'sold')} AS days_of_cover",
        f"{status} AS stock_status",
    )
