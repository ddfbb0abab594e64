"""Reconcile clickstream purchase events with order lines.

Both streams are aggregated into one balance per customer and day instead of being joined, so either
side may arrive months late. Reconciled balances are retained, since late rows can reopen them.
"""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import named, utc_date
from tallyhouse.operators.merge import merge_into
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import Layout
from tallyhouse.staging.events import IS_PURCHASE
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.streaming.sinks import Summary, match_on_keys

_CUSTOMER_DAY_KEY = ("user_id", "activity_date")


def _aggregate_balances(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy(*_CUSTOMER_DAY_KEY)
        .agg(
            *named(
                purchase_events="sum(purchase_events)", order_lines="sum(order_lines)"
            )
        )
        .selectExpr("*", "purchase_events - order_lines AS difference")
    )


BALANCES = Summary(
    "purchase_balances",
    Layout("quarter", "trunc(activity_date, 'quarter')", rebalance=True),
    combine=_aggregate_balances,
    match=match_on_keys(*_CUSTOMER_DAY_KEY),
    fixed_partition=True,
)


def maintain_mismatches(run: StreamRun) -> DataFrame:
    """Maintain and return the customer-days whose purchase event and order line counts differ.

    Each batch inserts, updates or deletes the mismatches it affects, so the table is always up
    to date.
    """
    purchases = _label_source(run.read("web_events").filter(IS_PURCHASE), is_event=True)
    stream = purchases.union(_label_source(run.read("order_items"), is_event=False))
    seen_events = run.seen_ids("tieout_events", "id", "activity_date")
    seen_lines = run.seen_ids("tieout_lines", "id", "activity_date")
    balances = run.live_table(BALANCES)
    mismatches = run.table("open_purchase_mismatches", BALANCES.layout)

    def write_batch(batch: DataFrame, batch_id: int, _: AnalysisConfig) -> None:
        with (
            seen_events.unseen(batch.filter("is_event"), batch_id) as events,
            seen_lines.unseen(batch.filter("NOT is_event"), batch_id) as lines,
            cached(_compute_balances(events.union(lines))) as batch_balances,
        ):
            balances.add(batch_balances, batch_id)
            if mismatches.exists():
                updated_balances = balances.read_changed_by(batch_balances)
                merge_into(
                    mismatches,
                    updated_balances,
                    _CUSTOMER_DAY_KEY,
                    delete_when="difference = 0",
                )
            else:
                mismatches.replace(batch_balances.filter("difference <> 0"))

    run.process_to_date("purchase_tieout", stream, write_batch)
    return (
        mismatches.read()
        if mismatches.exists()
        else _compute_balances(run.empty_batch(stream))
    )


def _label_source(df: DataFrame, is_event: bool) -> DataFrame:
    date_expr = f"{utc_date('created_at')} AS activity_date"
    return df.selectExpr(
        "id", "user_id", "created_at", date_expr, f"{is_event} AS is_event"
    )


def _compute_balances(batch: DataFrame) -> DataFrame:
    indicator_columns = named(
        purchase_events="int(is_event)", order_lines="int(NOT is_event)"
    )
    return _aggregate_balances(
        batch.distinct().select(*_CUSTOMER_DAY_KEY, *indicator_columns)
    )
