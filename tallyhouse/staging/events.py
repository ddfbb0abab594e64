"""Stage clickstream events with standardized channel names and IP addresses removed."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import mapped, month_start, utc_date
from tallyhouse.operators.copies import drop_copies
from tallyhouse.staging.settings import is_paid, filter_to_cutoff, visit_channel

# Maps each event type to its position in the purchase funnel.
FUNNEL_STEPS = {
    "home": 1,
    "department": 2,
    "product": 3,
    "cart": 4,
    "purchase": 5,
    "cancel": 6,
}
IS_PURCHASE = "event_type = 'purchase'"


def clean_page_views(web_events: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Project page views to the staging schema without deduplicating. Supports streaming input.

    Deduplication requires extra passes over the largest table. Jobs unaffected by duplicates,
    such as min/max aggregations, use this instead of `stage_events`.
    """
    return filter_to_cutoff(web_events, config).selectExpr(
        "id AS event_id",
        "user_id",
        "session_id",
        "sequence_number",
        "created_at AS event_ts",
        f"{utc_date('created_at')} AS event_date",
        f"{month_start('event_date')} AS event_month",
        "event_type",
        f"bigint({mapped('event_type', FUNNEL_STEPS)}) AS funnel_step",
        f"{visit_channel('traffic_source')} AS channel",
        f"{is_paid('channel')} AS channel_is_paid",
        "browser",
        "city",
        "state",
        "postal_code",
        "uri",
        "user_id IS NOT NULL AS is_signed_in",
    )


def stage_events(web_events: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Deduplicate and clean page views."""
    # Duplicates are identical in every column. Adding columns to the key lets filters on them be
    # pushed down to the scan, while the remaining columns can still be pruned.
    dedup_columns = ["id", "user_id", "session_id", "event_type", "created_at"]
    return clean_page_views(drop_copies(web_events, dedup_columns), config)
