"""Streaming jobs that ingest new files and return the updated table.

Options are passed to `StreamRun`. Reuse the same `target` to resume from the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.streaming.quality import monitor_order_lines
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.streaming.sessions import maintain_sessions
from tallyhouse.streaming.tieout import maintain_mismatches
from tallyhouse.streaming.trade import maintain_weekly_sales
from tallyhouse.streaming.visits import maintain_visits


def stream_fact_sessions(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Incrementally update the session fact table from page views and return its main columns."""
    return maintain_sessions(_create_stream_run(spark, folder, **options)).select(
        "session_id",
        "session_date",
        "session_start_ts",
        "session_end_ts",
        "session_seconds",
        "channel",
        "browser",
        "user_id",
        "event_count",
        "max_funnel_step",
        "reached_product",
        "reached_cart",
        "reached_purchase",
        "items_purchased",
    )


def stream_visits(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Incrementally update visits from page views, merging visits bridged by a late event."""
    return maintain_visits(_create_stream_run(spark, folder, **options))


def stream_weekly_trade(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Incrementally update weekly revenue, margin and losses from order lines."""
    return maintain_weekly_sales(_create_stream_run(spark, folder, **options))


def stream_quality_monitor(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Validate incoming order lines, quarantine invalid rows and count failures by month."""
    return monitor_order_lines(_create_stream_run(spark, folder, **options))


def stream_purchase_tieout(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Track mismatches between purchase events and order lines by customer and day."""
    return maintain_mismatches(_create_stream_run(spark, folder, **options))


def _create_stream_run(
    spark: SparkSession, folder: str, target: str | None = None, **options
) -> StreamRun:
    return StreamRun(spark, folder, target or scratch_folder(spark), **options)
