"""Settings shared by all staging tables: the analysis date cutoff and channel mappings."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import UNKNOWN, is_in, literal, mapped
from tallyhouse.operators.reshape import constant_table


class Channel(NamedTuple):
    name: str
    at_signup: str
    on_site: str
    is_paid: bool


# Marketing channels and their traffic source values in the signup form and site tracking.
CHANNELS = (
    Channel("Paid Search", at_signup="Search", on_site="Adwords", is_paid=True),
    Channel("Organic", at_signup="Organic", on_site="Organic", is_paid=False),
    Channel("Paid Social", at_signup="Facebook", on_site="Facebook", is_paid=True),
    Channel("Email", at_signup="Email", on_site="Email", is_paid=False),
    Channel("Display & Video", at_signup="Display", on_site="YouTube", is_paid=True),
)


def signup_channel(traffic_source: str) -> str:
    return mapped(traffic_source, {ch.at_signup: ch.name for ch in CHANNELS}, UNKNOWN)


def visit_channel(traffic_source: str) -> str:
    return mapped(traffic_source, {ch.on_site: ch.name for ch in CHANNELS}, UNKNOWN)


def source_to_channel(traffic_source: str) -> str:
    """Build a SQL expression that maps a signup or site traffic source to its channel."""
    channel_by_source = {
        source: ch.name for ch in CHANNELS for source in (ch.at_signup, ch.on_site)
    }
    return mapped(traffic_source, channel_by_source, UNKNOWN)


def is_paid(channel: str) -> str:
    return is_in(channel, (ch.name for ch in CHANNELS if ch.is_paid))


def filter_to_cutoff(df: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Keep source rows with a non-null `created_at` on or before the analysis date."""
    return df.filter(f"created_at <= {literal(config.cutoff)}")


def channel_map(spark: SparkSession) -> DataFrame:
    """Return the channel mappings as a lookup table for SQL users of the warehouse."""
    rows = [
        (source_value, system, channel.name, channel.is_paid)
        for channel in CHANNELS
        for system, source_value in (
            ("users", channel.at_signup),
            ("events", channel.on_site),
        )
    ]
    return constant_table(
        spark, ["source_value", "source_system", "channel", "is_paid"], rows
    )


def analysis_dates(spark: SparkSession, config: AnalysisConfig) -> DataFrame:
    """Return a single-row table of the analysis dates used to build the warehouse."""
    dates = {
        "as_of_date": config.as_of,
        "as_of_ts": config.cutoff,
        "last_complete_month": config.last_complete_month,
        "last_complete_month_end": config.last_complete_month_end,
        "calendar_start": config.calendar_start,
    }
    return constant_table(spark, list(dates), [list(dates.values())])
