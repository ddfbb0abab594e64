"""Incrementally maintain weekly revenue, margin and losses from the order line stream.

A line whose unit is not yet in inventory falls back to the list cost and has a *provisional* margin.
These lines are stored, and their costs are recomputed when the inventory or analysis date changes.
"""

from pyspark.sql import DataFrame

from tallyhouse.analyses.metrics import LOSS_COLUMNS, TRADE_MEASURES
from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import literal, money, named, total, utc_date, week_start
from tallyhouse.marts.sales import with_losses
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Table
from tallyhouse.staging.orders import IS_NET_SALE, deduplicate_lines, stage_order_items
from tallyhouse.streaming.costs import CostLookupCache
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.streaming.sinks import add_to_totals, append_batch

_ORDER_DATE = utc_date("created_at")
_IS_COUNTABLE_ORDER = f"order_id IS NOT NULL AND {IS_NET_SALE}"


def maintain_weekly_sales(run: StreamRun) -> DataFrame:
    """Add each batch's new lines to the weekly totals and return the updated totals.

    Distinct order counts are not additive across batches. Order ids are therefore tracked per
    week, like line ids, and each batch counts only previously unseen orders.
    """
    stream = run.read("order_items")
    weekly_table = run.table("weekly_trade")
    provisional_table = run.table("provisional_lines")
    margins_table = run.table("provisional_margins")
    seen_lines = run.seen_ids("weekly_lines", "id", _ORDER_DATE)
    seen_orders = run.seen_ids("weekly_orders", "order_id", _ORDER_DATE)

    def write_batch(batch: DataFrame, batch_id: int, config: AnalysisConfig) -> None:
        costs = CostLookupCache(run, config)
        units, products = costs.for_lines(batch)
        with (
            seen_lines.unseen(batch, batch_id) as new_lines,
            seen_orders.unseen(
                batch.filter(_IS_COUNTABLE_ORDER), batch_id
            ) as new_order_sales,
        ):
            lines = deduplicate_lines(new_lines, config)
            unmatched = lines.filter("inventory_item_id IS NOT NULL")
            unmatched = lookup_join(unmatched, units, "inventory_item_id", how="anti")
            append_batch(
                provisional_table,
                unmatched.selectExpr("*", f"{batch_id}L AS batch"),
                batch_id,
            )
            # Read back so a replay flags the same lines, even if their units have since arrived.
            flags = provisional_table.read().filter(f"batch = {batch_id}")
            flags = flags.selectExpr("id AS order_item_id", "true AS is_provisional")
            staged = stage_order_items(lines, units, products).join(
                flags, "order_item_id", "left"
            )
            add_to_totals(
                weekly_table,
                _compute_increments(staged, new_order_sales),
                ["week_start"],
                batch_id,
            )
        _recompute_provisional_margins(
            weekly_table, provisional_table, margins_table, costs
        )

    run.process_to_date("weekly_trade", stream, write_batch)
    costs = CostLookupCache(run, run.dates())
    if weekly_table.exists():
        _recompute_provisional_margins(
            weekly_table, provisional_table, margins_table, costs
        )
        weekly_totals = weekly_table.read()
    else:
        empty_batch = run.empty_batch(stream)
        staged = stage_order_items(empty_batch, *costs.for_lines(empty_batch))
        weekly_totals = _compute_increments(
            staged.selectExpr("*", "false AS is_provisional"), empty_batch
        )
    return weekly_totals.selectExpr(
        "week_start",
        f"week_start < {literal(run.dates().last_complete_week_end)} AS is_complete",
        "items_ordered",
        "items_sold",
        "items_cancelled",
        "items_returned",
        "orders",
        "net_revenue",
        "gross_margin",
        *LOSS_COLUMNS,
    )


def _compute_increments(
    staged_lines: DataFrame, new_order_sales: DataFrame
) -> DataFrame:
    provisional_margin = total("gross_margin", where="is_provisional")
    sales_metrics = (
        with_losses(staged_lines)
        .groupBy(*named(week_start=week_start("order_date")))
        .agg(*named(**TRADE_MEASURES, provisional_margin=provisional_margin))
    )
    order_counts = new_order_sales.groupBy(
        *named(week_start=week_start(_ORDER_DATE))
    ).agg(*named(orders="count(DISTINCT order_id)"))
    return union_all([sales_metrics, order_counts])


def _recompute_provisional_margins(
    weekly_table: Table,
    provisional_table: Table,
    margins_table: Table,
    costs: CostLookupCache,
) -> None:
    """Recompute the stored provisional margins from current costs, once per cost version."""
    if margins_table.is_tagged(costs.version):
        return
    lines = provisional_table.read()
    weekly_totals = weekly_table.read()
    current_margins = checkpoint(
        stage_order_items(lines, *costs.for_lines(lines))
        .groupBy(*named(week_start=week_start("order_date")))
        .agg(*named(margin=total("gross_margin")))
    )
    update_exprs = {
        "gross_margin": money(
            "gross_margin - provisional_margin + coalesce(margin, 0)"
        ),
        "provisional_margin": money("coalesce(margin, 0)"),
    }
    columns = named(
        **{name: update_exprs.get(name, name) for name in weekly_totals.columns}
    )
    weekly_table.replace(
        weekly_totals.join(current_margins, "week_start", "left").select(columns),
        weekly_table.latest().tag,
    )
    margins_table.replace(current_margins, costs.version)
