"""Incrementally maintain the visits table from the page view stream.

Spark's session windows need a watermark before they emit a visit, and cannot reopen it afterwards.
Instead, each micro-batch is sessionized independently and merged into the table, where its visits
can extend or bridge existing ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analyses.visits import VISIT_TIMEOUT, visitor_events
from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import month_start, named, utc_date
from tallyhouse.operators.sessionize import aggregate_event_spans, with_visit_number
from tallyhouse.sources.tables import Layout
from tallyhouse.staging.events import IS_PURCHASE, clean_page_views
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.streaming.sinks import Summary


def _merge_spans(spans: DataFrame) -> DataFrame:
    return (
        with_visit_number(spans, VISIT_TIMEOUT)
        .groupBy("visitor", "visit_number")
        .agg(
            *named(
                start_ts="min(start_ts)",
                end_ts="max(end_ts)",
                event_count="sum(event_count)",
                purchase_events="sum(purchase_events)",
            )
        )
        .drop("visit_number")
    )


def _match_within_timeout(stored: DataFrame, new: DataFrame, how: str) -> DataFrame:
    """Match stored visits that had not timed out by the start of the visitor's earliest new visit."""
    cutoffs = new.groupBy(F.col("visitor").alias("_visitor")).agg(
        (F.min("start_ts") - F.lit(VISIT_TIMEOUT)).alias("_since")
    )
    return stored.join(cutoffs, F.expr("visitor = _visitor AND end_ts >= _since"), how)


_LOOKBACK_START = f"start_ts - INTERVAL {VISIT_TIMEOUT.total_seconds()} SECONDS"
# Partition visits by end month so that new page views never affect earlier partitions.
VISITS = Summary(
    "visits",
    Layout("end_month", month_start(utc_date("end_ts")), rebalance=True),
    combine=_merge_spans,
    match=_match_within_timeout,
    earliest_partition=month_start(utc_date(_LOOKBACK_START)),
)

_UNUSED_VISIT_COLUMNS = (
    "sequence_number",
    "ip_address",
    "city",
    "state",
    "postal_code",
    "browser",
    "traffic_source",
    "uri",
)


def maintain_visits(run: StreamRun) -> DataFrame:
    """Merge new page views into the visits table and return all visits, including open ones."""
    page_views = run.read("web_events", unused=_UNUSED_VISIT_COLUMNS)
    table = run.live_table(VISITS)
    seen_ids = run.seen_ids("visit_events", "event_id", utc_date("event_ts"))

    def process_batch(batch: DataFrame, batch_id: int, config: AnalysisConfig) -> None:
        with seen_ids.unseen(
            visitor_events(clean_page_views(batch, config)), batch_id
        ) as new_events:
            table.add(_build_visits(new_events), batch_id)

    run.process_to_date("visits", page_views, process_batch)
    table.merge()
    if table.exists():
        visits = table.read()
    else:
        visits = _build_visits(
            visitor_events(clean_page_views(run.empty_batch(page_views), run.dates()))
        )
    return visits.withColumnsRenamed(
        {"start_ts": "visit_start_ts", "end_ts": "visit_end_ts"}
    )


def _build_visits(events: DataFrame) -> DataFrame:
    spans = aggregate_event_spans(
        events, VISIT_TIMEOUT, event_count="true", purchase_events=IS_PURCHASE
    )
    return _merge_spans(spans)
