"""Smoke test metrics for the staging layer: row counts, mapping coverage and monetary totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions import UNKNOWN, literal, named, percent, ratio, total
from tallyhouse.operators.quantiles import duration_quantiles, median
from tallyhouse.operators.reshape import stack_expr, union_all

TOP_MARKETS = 8

# Aggregate expressions per staged table, keyed by (section, item). Row counts are added separately.
_METRICS_BY_TABLE = {
    "stg_orders": {},
    "stg_products": {},
    "stg_users": {("mapping_gap", "users"): f"count_if(signup_channel = '{UNKNOWN}')"},
    "stg_events": {("mapping_gap", "events"): f"count_if(channel = '{UNKNOWN}')"},
    "stg_inventory_items": {
        ("inventory", "on_hand"): "count_if(is_on_hand)",
        ("inventory", "sold"): "count_if(NOT is_on_hand)",
    },
    "stg_order_items": {
        ("mapping_gap", "items"): "count_if(unit_cost IS NULL)",
        ("money", "gross_revenue"): total("gross_revenue"),
        ("money", "net_revenue"): total("net_revenue"),
        ("money", "gross_margin"): total("gross_margin"),
        ("money", "margin_pct"): percent(total("gross_margin"), total("net_revenue")),
        ("money", "lost_to_cancellations"): total("sale_price", where="is_cancelled"),
        ("money", "lost_to_returns"): total("sale_price", where="is_returned"),
        ("money", "avg_order_value"): ratio(
            total("net_revenue"), "count(DISTINCT if(is_net_sale, order_id, NULL))"
        ),
        ("fulfillment", "valid_timeline_items"): "count_if(has_valid_ship_timeline)",
    },
}
SMOKE_TEST_TABLES = tuple(_METRICS_BY_TABLE)


def smoke_test(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return metrics for `SMOKE_TEST_TABLES` in long format (section, item, value)."""
    users = staged["stg_users"]
    market_counts = _value_counts(users, top_markets="market")
    duration_cols = ("hours_ship_to_delivery", "days_delivered_to_return")
    medians = duration_quantiles(
        staged["stg_order_items"],
        keys=[],
        **{f"median_{col}": median(col) for col in duration_cols},
    )
    return union_all(
        [
            *(
                _compute_metrics(
                    staged[table], {("row_count", table): "count(*)", **metrics}
                )
                for table, metrics in _METRICS_BY_TABLE.items()
            ),
            _compute_metrics(
                medians, {("fulfillment", name): name for name in medians.columns}
            ),
            market_counts.orderBy(["value", "item"], ascending=[False, True]).limit(
                TOP_MARKETS
            ),
            _value_counts(users, region="region", signup_channel="signup_channel"),
            _value_counts(staged["stg_events"], event_channel="channel"),
        ]
    )


def _compute_metrics(
    df: DataFrame, metrics: Mapping[tuple[str, str], str]
) -> DataFrame:
    exprs = (
        f"double({expr}) AS {section}_{item}"
        for (section, item), expr in metrics.items()
    )
    stack_rows = (
        (literal(section), literal(item), f"{section}_{item}")
        for section, item in metrics
    )
    return df.selectExpr(*exprs).selectExpr(
        stack_expr(["section", "item", "value"], stack_rows)
    )


def _value_counts(df: DataFrame, **sections: str) -> DataFrame:
    stack_rows = ((literal(section), column) for section, column in sections.items())
    return (
        df.selectExpr(stack_expr(["section", "item"], stack_rows))
        .groupBy("section", "item")
        .agg(*named(value="double(count(*))"))
    )
