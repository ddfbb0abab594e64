"""Session fact table: one row per clickstream session.

Session attributes are min, max or bitwise OR aggregates over events. These are partially aggregated
before the shuffle, so even a heavily skewed session only costs the scan of its events.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions import (
    first_match,
    id_bit,
    id_block,
    id_place,
    month_start,
    named,
    utc_date,
    whole_units_between,
)
from tallyhouse.sources.tables import Layout
from tallyhouse.staging.events import FUNNEL_STEPS, IS_PURCHASE
from tallyhouse.staging.settings import is_paid

# Sort key for a session's events. Timestamps are not used because clocks can move backwards.
PAGE_ORDER = "sequence_number IS NULL, sequence_number, event_id"

# Maps each event type to the column that flags whether it occurred in the session.
STEP_FLAGS = {
    "home": "reached_home",
    "department": "reached_department",
    "product": "reached_product",
    "cart": "reached_cart",
    "purchase": "reached_purchase",
    "cancel": "had_cancel_event",
}
# Attributes taken from the session's first event, in addition to the channel.
LANDING_ATTRIBUTES = ("browser", "state", "city")

FACT_LAYOUT = Layout(
    "session_month", cluster_by=("channel", "session_start_ts", "session_id")
)
FACT_COLUMNS = (
    "session_id",
    "session_date",
    "session_month",
    "session_start_ts",
    "session_end_ts",
    "session_seconds",
    "channel",
    "channel_is_paid",
    *LANDING_ATTRIBUTES,
    "user_id",
    "is_signed_in",
    "event_count",
    "max_funnel_step",
    *STEP_FLAGS.values(),
    "converted",
    "items_purchased",
)

# Maps each measure to its aggregate function and per-event expression.
_MEASURES = {
    "session_start_ts": ("min", "event_ts"),
    "session_end_ts": ("max", "event_ts"),
    "user_id": ("max", "user_id"),
    "steps": ("bit_or", "shiftleft(1, int(coalesce(funnel_step, 0)))"),
}
_EVENT_AGGREGATES = {
    name: f"{agg_func}({expr})" for name, (agg_func, expr) in _MEASURES.items()
}
_MERGE_AGGREGATES = {
    name: f"{agg_func}({name})" for name, (agg_func, _) in _MEASURES.items()
}


def build_session_fact(page_views: DataFrame, has_copies: bool = True) -> DataFrame:
    """Build one row per session with its landing attributes, duration and funnel steps.

    Pass `has_copies=False` if the page views are known to have no duplicates, to save a shuffle.
    """
    if has_copies:
        return counted_sessions(page_views, *LANDING_ATTRIBUTES).selectExpr(
            *FACT_COLUMNS
        )
    counts = {"event_count": "count(*)", "items_purchased": f"count_if({IS_PURCHASE})"}
    return session_outlines(page_views, *LANDING_ATTRIBUTES, **counts).selectExpr(
        *FACT_COLUMNS
    )


def counted_sessions(page_views: DataFrame, *arrival_details: str) -> DataFrame:
    """Aggregate sessions with deduplicated counts and the given subset of `LANDING_ATTRIBUTES`."""
    counts = {
        "event_count": "sum(bit_count(event_bits))",
        "items_purchased": "sum(bit_count(purchase_bits))",
    }
    return _aggregate_sessions(
        _preaggregate_page_views(page_views, arrival_details),
        arrival_details,
        _MERGE_AGGREGATES | counts,
    )


def join_fragments(fragments: DataFrame) -> DataFrame:
    """Merge per-batch `counted_sessions` into full sessions. Batches must not share page views."""
    counts = {column: f"sum({column})" for column in ("event_count", "items_purchased")}
    return _aggregate_sessions(
        fragments, LANDING_ATTRIBUTES, _MERGE_AGGREGATES | counts
    )


def session_outlines(
    page_views: DataFrame, *arrival_details: str, **extra: str
) -> DataFrame:
    """Compute `counted_sessions` without the counts in one shuffle, plus any `extra` aggregates."""
    return _aggregate_sessions(page_views, arrival_details, _EVENT_AGGREGATES | extra)


def _preaggregate_page_views(
    page_views: DataFrame, arrival_details: tuple[str, ...]
) -> DataFrame:
    """Pre-aggregate measures per session and block of 64 IDs, keeping the first view's sort key.

    Event IDs are recorded in a bitmap, where duplicates set the same bit. This gives distinct
    counts without shuffling individual page views to deduplicate them.
    """
    bit_position = id_place("event_id")
    bit_mask = id_bit("event_id")
    # Sequence numbers in a group share their upper 32 bits, so the sort key fits in one integer.
    block_keys = named(
        block=id_block("event_id"), upper="shiftright(sequence_number, 32)"
    )
    sort_key = (
        f"shiftleft(coalesce(sequence_number, 0) & {2**32 - 1}, 6) + {bit_position}"
    )
    return page_views.groupBy(
        "session_id", "channel", *arrival_details, *block_keys
    ).agg(
        *named(
            **_EVENT_AGGREGATES,
            sequence_number="min(sequence_number)",
            event_id=f"min_by(event_id, {sort_key})",
            event_bits=f"bit_or({bit_mask})",
            purchase_bits=f"bit_or(if({IS_PURCHASE}, {bit_mask}, 0))",
        )
    )


def _aggregate_sessions(
    df: DataFrame, arrival_details: tuple[str, ...], aggregates: dict[str, str]
) -> DataFrame:
    """Aggregate by session, keeping `steps` and the first view's sort key for re-aggregation."""
    landing_columns = ("channel", *arrival_details)
    first_event = f"min(struct({PAGE_ORDER}, {', '.join(landing_columns)}))"
    has_step = {
        number: f"bit_get(steps, {number}) = 1" for number in FUNNEL_STEPS.values()
    }
    derived_columns = named(
        session_date=utc_date("session_start_ts"),
        session_month=month_start("session_date"),
        session_seconds=whole_units_between(
            "session_start_ts", "session_end_ts", "seconds"
        ),
        **{
            name: f"arrival.{name}"
            for name in ("sequence_number", "event_id", *landing_columns)
        },
        channel_is_paid=is_paid("arrival.channel"),
        is_signed_in="user_id IS NOT NULL",
        max_funnel_step=f"bigint({first_match(dict(reversed(has_step.items())))})",
        **{flag: has_step[FUNNEL_STEPS[step]] for step, flag in STEP_FLAGS.items()},
        converted="bigint(reached_purchase)",
    )
    return (
        df.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(*named(arrival=first_event, **aggregates))
        .select("*", *derived_columns)
        .drop("arrival")
    )
