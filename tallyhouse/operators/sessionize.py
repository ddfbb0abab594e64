"""Sessionize each visitor's events into visits, which end after an inactivity gap.

Time is bucketed into slots the length of that gap. Events in one slot always belong to the same
visit, so each slot can be aggregated to a span from its first to its last timestamp. The date range
bounds the number of spans, so they can be sorted per visitor even for a hot key such as a crawler.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions import id_bit, id_block, named
from tallyhouse.operators.ranking import with_global_row_number
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.session import MAX_PARTITIONS

HOT_KEY_THRESHOLD = 50_000
TASK_ROWS = 250_000

_SPAN_KEY = ["slot", "block", "visitor"]
_VISITOR_WINDOW = "PARTITION BY visitor ORDER BY start_ts, end_ts"


def aggregate_event_spans(
    events: DataFrame, gap: timedelta, **conditions: str
) -> DataFrame:
    """Aggregate events into spans in which consecutive events are at most `gap` apart.

    Each keyword adds a column counting the span's distinct `event_id`s that meet its condition.
    """
    bit = id_bit("event_id")
    masks = {
        name: f"bit_or(if({condition}, {bit}, 0))"
        for name, condition in conditions.items()
    }
    counts = {name: f"sum(bit_count({name}))" for name in conditions}
    return (
        _aggregate_spans(
            _with_slot_and_block(events, gap, block=id_block("event_id")), **masks
        )
        .groupBy("visitor", "slot")
        .agg(*named(start_ts="min(start_ts)", end_ts="max(end_ts)", **counts))
    )


def with_visit_number(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add `visit_number`, shared by spans that overlap or are at most `gap` apart."""
    preceding_window = (
        f"{_VISITOR_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    idle_micros = (
        f"unix_micros(start_ts) - unix_micros(max(end_ts) OVER ({preceding_window}))"
    )
    visit_number_expr = f"sum(_opens) OVER ({_VISITOR_WINDOW})"
    return (
        spans.selectExpr("*", f"if({idle_micros} <= {_to_micros(gap)}, 0, 1) AS _opens")
        .selectExpr("*", f"{visit_number_expr} AS visit_number")
        .drop("_opens")
    )


def sessionize(
    events: DataFrame,
    gap: timedelta,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
    ahead: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate events and add `visit_number`, `page_number` and `visit_start_ts`.

    Events need a non-null `visitor` and `event_ts`, and an `event_id` that breaks ties. Visitors
    with over `hot_key_threshold` events are split across tasks; the rest take a single shuffle.
    Each column named in `ahead` adds `next_<column>`, from the visit's next event if it has one.
    """
    regular_events, hot_events = split_hot_keys(events, "visitor", hot_key_threshold)
    sessionized = _sessionize_by_visitor(regular_events, gap, ahead)
    if hot_events is None:
        return sessionized
    return sessionized.unionByName(
        _sessionize_by_time_slot(hot_events, gap, max(hot_key_threshold, 1), ahead)
    )


def _sessionize_by_visitor(
    events: DataFrame, gap: timedelta, ahead: Sequence[str]
) -> DataFrame:
    """Sessionize with a per-visitor window, targeting at most about `TASK_ROWS` rows per task."""
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, min(1 + events.count() // TASK_ROWS, MAX_PARTITIONS)
    )
    window = "PARTITION BY visitor ORDER BY event_ts, event_id"
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    idle_micros = f"unix_micros(event_ts) - unix_micros(lag(event_ts) OVER ({window}))"
    return (
        events.repartition(num_partitions, "visitor")
        .selectExpr(
            "*",
            f"({idle_micros} <= {_to_micros(gap)}) IS NOT TRUE AS opens",
            f"dense_rank() OVER ({window}) AS position",
            f"lag(event_id) OVER ({window}) AS previous_id",
        )
        .filter("previous_id IS DISTINCT FROM event_id")
        .selectExpr(
            *events.columns,
            f"sum(int(opens)) {running_window} AS visit_number",
            f"position - max(if(opens, position, 0)) {running_window} + 1L AS page_number",
            f"max(if(opens, event_ts, NULL)) {running_window} AS visit_start_ts",
            *_next_event_exprs(f"lead({{}}) OVER ({window})", gap, ahead),
        )
    )


def _sessionize_by_time_slot(
    events: DataFrame, gap: timedelta, block_size: int, ahead: Sequence[str]
) -> DataFrame:
    """Derive visits from time slots, numbering pages by their offset from the visit's first event.

    A burst of events can skew a single slot, so slots are split into blocks of `block_size` events.
    """
    numbered_df = with_global_row_number(
        events.distinct(), ["visitor", "event_ts", "event_id"], "position"
    )
    numbered_df = _with_slot_and_block(
        numbered_df, gap, block=f"position div {block_size}"
    )
    visit_window = "OVER (PARTITION BY visitor, visit_number)"
    spans = with_visit_number(
        _aggregate_spans(numbered_df, first="min(position)"), gap
    ).selectExpr(
        "*",
        f"min(first) {visit_window} AS first_page",
        f"min(start_ts) {visit_window} AS visit_start_ts",
    )
    if ahead:
        next_event_expr = f"struct({', '.join(events.columns)}) AS successor"
        next_events = numbered_df.selectExpr(
            "visitor", "position - 1 AS position", next_event_expr
        )
        numbered_df = numbered_df.join(next_events, ["position", "visitor"], "left")
    return numbered_df.join(spans, _SPAN_KEY).selectExpr(
        *events.columns,
        "visit_number",
        "position - first_page + 1 AS page_number",
        "visit_start_ts",
        *_next_event_exprs("successor.{}", gap, ahead),
    )


def _next_event_exprs(
    template: str, gap: timedelta, columns: Sequence[str]
) -> list[str]:
    """Build `next_<column>` expressions. `template` reads a column of the visitor's next event."""
    idle_micros = f"unix_micros({template.format('event_ts')}) - unix_micros(event_ts)"
    return [
        f"if({idle_micros} <= {_to_micros(gap)}, {template.format(column)}, NULL) AS next_{column}"
        for column in columns
    ]


def _with_slot_and_block(events: DataFrame, gap: timedelta, block: str) -> DataFrame:
    event_micros = "unix_micros(event_ts)"
    slot = f"{event_micros} - pmod({event_micros}, {_to_micros(gap)})"
    return events.select("*", *named(slot=slot, block=block))


def _aggregate_spans(bucketed_events: DataFrame, **measures: str) -> DataFrame:
    aggregates = named(start_ts="min(event_ts)", end_ts="max(event_ts)", **measures)
    return bucketed_events.groupBy(_SPAN_KEY).agg(*aggregates)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
