"""Sessionized visits and audience reach. Source sessions never time out and can span days."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions import (
    id_bit,
    id_block,
    literal,
    mapped,
    named,
    share_of_total,
    whole_units_between,
)
from tallyhouse.operators.quantiles import duration_quantiles, median
from tallyhouse.operators.reshape import stack_expr
from tallyhouse.operators.sessionize import sessionize
from tallyhouse.staging.events import FUNNEL_STEPS

VISIT_TIMEOUT = timedelta(minutes=30)
REACH_GRAINS = ("month", "quarter", "year")
# A HyperLogLog (HLL) sketch with 2^14 registers uses at most 16 KB and has a 0.8% standard error.
SKETCH_BITS = 14


def visitor_events(page_views: DataFrame) -> DataFrame:
    """Key page views by user id when signed in, falling back to the session id."""
    visitor_key = "coalesce(concat('u:', user_id), concat('s:', session_id))"
    return page_views.filter(
        "user_id IS NOT NULL OR session_id IS NOT NULL"
    ).selectExpr("event_id", f"{visitor_key} AS visitor", "event_ts", "event_type")


def sessionize_page_views(
    page_views: DataFrame, timeout: timedelta = VISIT_TIMEOUT, ahead: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate page views and assign each a visit number and a position within that visit."""
    return sessionize(visitor_events(page_views), timeout, ahead=ahead)


def page_transitions(page_views: DataFrame) -> DataFrame:
    """Compute the count and median duration of page type transitions, including entry and exit.

    Each view emits a transition to the next page or the exit, and a visit's first view also emits
    the entry transition. Transitions can then be pre-aggregated per partition instead of shuffled.
    """

    def to_page_type(event_type: str) -> str:
        return mapped(
            event_type, {step: step for step in FUNNEL_STEPS}, otherwise="other"
        )

    next_page = f"if(next_event_ts IS NULL, 'exit', {to_page_type('next_event_type')})"
    dwell_seconds = whole_units_between("event_ts", "next_event_ts", "seconds")
    transition_rows = [
        ("page_number = 1", "'entry'", to_page_type("event_type"), "NULL"),
        ("true", to_page_type("event_type"), next_page, dwell_seconds),
    ]
    transitions = (
        sessionize_page_views(page_views, ahead=["event_ts", "event_type"])
        .selectExpr(
            stack_expr(["is_move", "from_page", "to_page", "seconds"], transition_rows)
        )
        .filter("is_move")
    )
    stats = duration_quantiles(
        transitions,
        ["from_page", "to_page"],
        {"moves": "1"},
        median_seconds=median("seconds"),
    )
    return stats.select(
        "*", *named(pct_of_from_page=share_of_total("moves", within="from_page"))
    )


def channel_reach(page_views: DataFrame) -> DataFrame:
    """Estimate distinct sessions and customers per channel by month, quarter and year.

    Only partial aggregates are shuffled. Duplicates affect neither the HLL sketches nor the id
    bitmasks used to count events. Quarters and years are rolled up from the monthly aggregates.
    """
    group_keys = ["event_month", "channel"]
    # Hash session ids because HLL sketches ignore empty strings.
    session_hash = "if(session_id IS NULL, NULL, xxhash64(session_id))"
    sketches = page_views.groupBy(group_keys).agg(
        *named(
            sessions=f"hll_sketch_agg({session_hash}, {SKETCH_BITS})",
            customers=f"hll_sketch_agg(user_id, {SKETCH_BITS})",
        )
    )
    event_counts = (
        page_views.groupBy(*group_keys, *named(block=id_block("event_id")))
        .agg(*named(ids=f"bit_or({id_bit('event_id')})"))
        .groupBy(group_keys)
        .agg(*named(events="sum(bit_count(ids))"))
    )
    periods = (
        (literal(grain), f"trunc(event_month, {literal(grain)})")
        for grain in REACH_GRAINS
    )
    return (
        sketches.join(event_counts, group_keys)
        .selectExpr("*", stack_expr(["grain", "period_start"], periods))
        .groupBy("grain", "period_start", "channel")
        .agg(
            *named(
                events="sum(events)",
                sessions="hll_sketch_estimate(hll_union_agg(sessions, true))",
                customers="hll_sketch_estimate(hll_union_agg(customers, true))",
            )
        )
    )
