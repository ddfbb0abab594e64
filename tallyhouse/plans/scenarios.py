"""Run the reports that depend on business settings under multiple scenarios."""

from collections.abc import Mapping
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.config import BusinessSettings
from tallyhouse.functions import literal, named, total
from tallyhouse.operators.reshape import constant_table, union_all
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import side_by_side
from tallyhouse.sources import files

# The scenarios compared by default.
STANDING_SCENARIOS = {
    "default": BusinessSettings(),
    "revised": BusinessSettings(
        holding_rate=0.18,
        acquisition_share=0.5,
        region="Europe",
        clearance_lines=4750,
        calendar_offsets=True,
        strict_timing=True,
    ),
}


class ReportSpec(NamedTuple):
    """A report's sort order, and the aggregate `value` per `item` used to compare scenarios."""

    order_by: tuple[str, ...]
    item: str
    value: str
    where: str = "true"


REPORTS = {
    "stock_by_category": ReportSpec(
        ("category", "department"), "category", "sum(annual_holding_cost)"
    ),
    "value_curve_summary": ReportSpec(
        ("months_since_first_purchase",),
        "months_since_first_purchase",
        "max(max_affordable_cac)",
    ),
    "regional_dc_case": ReportSpec((), "region", "max(units_at_90_day_cover)"),
    "clearance_list": ReportSpec(
        ("clearance_rank",), "clearance_rank", "max(cumulative_pct_of_trapped_cash)"
    ),
    "category_performance": ReportSpec(
        ("category", "department", "order_month"),
        "order_month",
        total("net_revenue_same_month_last_year"),
    ),
    "ship_timing_investigation": ReportSpec(
        ("section", "item"), "item", "max(invalid_items)", where="section = 'overall'"
    ),
}


def compare_scenarios(
    warehouse: Warehouse, scenarios: Mapping[str, BusinessSettings]
) -> DataFrame:
    """Export each scenario's reports and settings, and return their combined summary metrics."""
    if not scenarios or not all(
        name.strip(".") and "/" not in name for name in scenarios
    ):
        raise ValueError(
            "Give at least one scenario, each with a name that a folder can have"
        )

    def export_and_summarize(
        scenario: str, scenario_warehouse: Warehouse, report: str
    ) -> DataFrame:
        order_by, item, value, predicate = REPORTS[report]
        folder = files.join("scenarios", scenario, report)
        keys = named(
            scenario=literal(scenario), report=literal(report), item=f"string({item})"
        )
        return (
            scenario_warehouse.export_report(
                folder, getattr(scenario_warehouse, report), *order_by
            )
            .filter(predicate)
            .groupBy(*keys)
            .agg(*named(value=f"double({value})"))
        )

    warehouse.compute_once("stg_order_items", "fact_inventory_snapshot")
    futures = []
    with side_by_side(warehouse.spark, len(REPORTS)) as submit:
        for scenario, settings in scenarios.items():
            scenario_warehouse, settings_dict = warehouse.under(settings), asdict(
                settings
            )
            settings_df = constant_table(
                scenario_warehouse.spark, list(settings_dict), [settings_dict.values()]
            )
            submit(
                scenario_warehouse.export_report,
                files.join("scenarios", scenario, "settings"),
                settings_df,
            )
            futures += [
                submit(export_and_summarize, scenario, scenario_warehouse, report)
                for report in REPORTS
            ]
    return union_all(future.result() for future in futures)
