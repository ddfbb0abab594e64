"""Incrementally maintain the session fact table from the page view stream."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.marts.sessions import (
    LANDING_ATTRIBUTES,
    FACT_COLUMNS,
    FACT_LAYOUT,
    counted_sessions,
    join_fragments,
    build_session_fact,
)
from tallyhouse.staging.events import clean_page_views
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.streaming.sinks import Summary, match_on_keys

SESSIONS = Summary(
    "fact_sessions",
    FACT_LAYOUT,
    join_fragments,
    match_on_keys("session_id"),
    indexed_by="session_id",
)

_UNUSED_SESSION_COLUMNS = ("ip_address", "postal_code", "uri")


def maintain_sessions(run: StreamRun) -> DataFrame:
    """Upsert the sessions affected by new page views and return the fact table.

    Each session keeps exactly one row, even if a late event moves it to an earlier month.
    """
    page_views = run.read("web_events", unused=_UNUSED_SESSION_COLUMNS)
    table = run.live_table(SESSIONS)
    seen_events = run.seen_ids("session_events", "event_id", "event_date")

    def write_batch(batch: DataFrame, batch_id: int, config: AnalysisConfig) -> None:
        with seen_events.unseen(clean_page_views(batch, config), batch_id) as new_views:
            table.add(counted_sessions(new_views, *LANDING_ATTRIBUTES), batch_id)

    run.process_to_date("sessions", page_views, write_batch)
    if not table.exists():
        return build_session_fact(
            clean_page_views(run.empty_batch(page_views), run.dates())
        )
    table.merge()
    return table.read().select(*FACT_COLUMNS)
