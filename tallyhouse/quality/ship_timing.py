"""Analyse order lines whose ship timestamp precedes their order timestamp.

If the anomaly is limited to one status, year or warehouse, those lines can be excluded. If it is
widespread, all order-to-ship durations are unreliable and only ship-to-delivery can be reported.
"""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import (
    first_match,
    literal,
    named,
    percent,
    utc_date,
    whole_units_between,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import duration_quantiles, median
from tallyhouse.operators.reshape import stack_expr
from tallyhouse.staging.settings import filter_to_cutoff

# Order-to-ship lag buckets, each with its inclusive lower bound in whole hours.
LAG_CLASSES = {"valid": 0, "hour": -1, "day": -24, "week": -168}


def summarise_ship_timing(
    order_items: DataFrame,
    products: DataFrame,
    config: AnalysisConfig,
    strict: bool = False,
) -> DataFrame:
    """Count raw lines with a negative ship lag by magnitude, status, year and product warehouse.

    Lags are truncated to whole hours, so a line shipped less than an hour before it was ordered
    counts as valid unless `strict` is set.
    """
    lag = whole_units_between("created_at", "shipped_at", "hours")
    if strict:
        lag = f"if(shipped_at < created_at, least({lag}, -1), {lag})"
    shipment_counts = (
        filter_to_cutoff(order_items, config)
        .filter("shipped_at IS NOT NULL")
        .groupBy(
            "product_id",
            "status",
            *named(
                year=f"year({utc_date('created_at')})",
                lag=lag,
                transit=whole_units_between("shipped_at", "delivered_at", "hours"),
                arrived_later="delivered_at > shipped_at",
            ),
        )
        .count()
    )
    lag_buckets = {name: f"lag >= {hours}" for name, hours in LAG_CLASSES.items()}
    sections = {
        "overall": "'all'",
        "magnitude": first_match(lag_buckets, otherwise="longer"),
        "status": "status",
        "year": "string(year)",
        "warehouse": "coalesce(distribution_center_name, 'unknown')",
    }
    warehouse_lookup = products.select("product_id", "distribution_center_name")
    unpivoted = lookup_join(shipment_counts, warehouse_lookup, "product_id").selectExpr(
        "*",
        stack_expr(
            ["section", "item"],
            ((literal(name), expr) for name, expr in sections.items()),
        ),
    )
    counts = {
        "shipped_items": "count",
        "invalid_items": "if(lag < 0, count, 0)",
        "invalid_delivered": "if(lag < 0 AND transit IS NOT NULL, count, 0)",
        "invalid_delivered_after_ship": "if(lag < 0 AND arrived_later, count, 0)",
    }
    medians = {
        "median_hours_order_to_ship": median("if(lag >= 0, lag, NULL)"),
        "median_hours_ship_to_delivery": median("if(lag >= 0, transit, NULL)"),
    }
    keys = ["section", "item"]
    return duration_quantiles(
        unpivoted, keys, counts, weight="count", **medians
    ).selectExpr(
        *keys,
        *counts,
        f"{percent('invalid_items', 'shipped_items')} AS invalid_pct",
        *medians,
    )
