"""Datasets for the executive dashboard.

Charts define no metrics of their own. Each is derived from a published view, which keeps the
dashboard consistent with the analyses.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.analyses import retention, trading
from tallyhouse.analyses.stock import holding_cost
from tallyhouse.config import BusinessSettings
from tallyhouse.functions import literal, named
from tallyhouse.operators.reshape import stack_expr, union_all
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import side_by_side
from tallyhouse.sources import files
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Table

TRAPPED_CASH_CATEGORIES = 10
CHARTS = ("weekly_trend", "segments", "trapped_cash", "growth")


def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Publish the views, write a table per dashboard element, and return the union of `CHARTS`."""
    builders_by_view = _element_builders(warehouse)

    def get_table(element: str) -> Table:
        return Table(
            warehouse.spark, files.join(warehouse.target, "dashboard", element)
        )

    def publish_view(view: str) -> None:
        df = warehouse.publish(view)
        builders = builders_by_view[view]
        if len(builders) > 1:
            df = checkpoint(df)
        for element, builder in builders.items():
            get_table(element).replace(builder(df))

    with side_by_side(warehouse.spark, len(builders_by_view)) as submit:
        for view in builders_by_view:
            submit(publish_view, view)
    return union_all(
        get_table(chart).read().selectExpr(f"{literal(chart)} AS chart", "*")
        for chart in CHARTS
    )


def _element_builders(
    warehouse: Warehouse,
) -> dict[str, dict[str, Callable[[DataFrame], DataFrame]]]:
    """Map each view to the builders of the dashboard elements derived from it."""
    return {
        "weekly_business_review": {
            "kpi_scorecard": lambda weeks: trading.scorecard(weeks, warehouse.config),
            "weekly_trend": _weekly_trend_chart,
            "new_vs_returning_by_quarter": trading.new_vs_returning,
        },
        "cohort_retention": {"retention_triangle": retention.retention_triangle},
        "rfm_segments": {"segments": _segments_chart},
        "stock_position": {
            "trapped_cash": lambda stock: _trapped_cash_chart(stock, warehouse.settings)
        },
        "category_growth": {"growth": _growth_chart},
    }


def _weekly_trend_chart(weeks: DataFrame) -> DataFrame:
    return _unpivot_for_chart(
        weeks.select("week_start", "net_revenue", "revenue_4_week_avg")
    )


def _segments_chart(customers: DataFrame) -> DataFrame:
    measures = named(customers="count(*)", monetary_value="sum(monetary_value)")
    return _unpivot_for_chart(customers.groupBy("rfm_segment").agg(*measures))


def _trapped_cash_chart(stock: DataFrame, settings: BusinessSettings) -> DataFrame:
    measures = named(
        stock_value_at_cost="sum(stock_value_at_cost)",
        annual_holding_cost=holding_cost(
            "sum(stock_value_at_cost)", settings.holding_rate
        ),
        units_sold_90d="sum(units_sold_90d)",
    )
    return _unpivot_for_chart(
        stock.groupBy("category")
        .agg(*measures)
        .orderBy(["stock_value_at_cost", "category"], ascending=[False, True])
        .limit(TRAPPED_CASH_CATEGORIES)
    )


def _growth_chart(growth: DataFrame) -> DataFrame:
    return growth.selectExpr(
        "category AS label", "department AS metric", "growth_vs_company_pts AS value"
    )


def _unpivot_for_chart(df: DataFrame) -> DataFrame:
    """Unpivot to (label, metric, value). The first column is the label; the rest are metrics."""
    label_col, *metric_cols = df.columns
    stack_rows = ((literal(metric), f"double({metric})") for metric in metric_cols)
    return df.selectExpr(
        f"string({label_col}) AS label", stack_expr(["metric", "value"], stack_rows)
    )
