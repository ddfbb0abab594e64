"""Run data quality checks on the order line stream."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import literal, month_start, named, utc_date
from tallyhouse.operators.reshape import stack_expr
from tallyhouse.quality.checks import LINE_CHECKS
from tallyhouse.quality.subjects import flag_future
from tallyhouse.sources.scratch import cached
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.streaming.sinks import add_to_totals, append_batch


def monitor_order_lines(run: StreamRun) -> DataFrame:
    """Ingest all lines, copy failing ones to a review table, and return monthly failure counts."""
    stream = run.read("order_items")
    landing_table = run.table("landed_order_items")
    review_table = run.table("order_items_for_review")
    monthly_failures = run.table("monthly_line_failures")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_add_failed_checks(batch, run.dates())) as lines:
            append_batch(landing_table, lines.drop("failed_checks"), batch_id)
            append_batch(
                review_table, lines.filter("size(failed_checks) > 0"), batch_id
            )
            keys = ["order_month", "check_name", "severity"]
            add_to_totals(
                monthly_failures, _count_monthly_failures(lines), keys, batch_id
            )

    run.process("quality_monitor", stream, write_batch)
    if monthly_failures.exists():
        return monthly_failures.read()
    return _count_monthly_failures(
        _add_failed_checks(run.empty_batch(stream), run.dates())
    )


def _add_failed_checks(lines: DataFrame, config: AnalysisConfig) -> DataFrame:
    failure_exprs = ", ".join(
        f"if({check.fails}, {literal(check.name)}, NULL)" for check in LINE_CHECKS
    )
    return flag_future(lines, config).selectExpr(
        *lines.columns, f"array_compact(array({failure_exprs})) AS failed_checks"
    )


def _count_monthly_failures(checked_lines: DataFrame) -> DataFrame:
    counts = {
        c.name: f"count_if(array_contains(failed_checks, '{c.name}'))"
        for c in LINE_CHECKS
    }
    rows = (
        (literal(c.name), literal(c.severity), "lines", c.name) for c in LINE_CHECKS
    )
    return (
        checked_lines.groupBy(*named(order_month=month_start(utc_date("created_at"))))
        .agg(*named(lines="count(*)", **counts))
        .selectExpr(
            "order_month",
            stack_expr(
                ["check_name", "severity", "rows_checked", "failing_rows"], rows
            ),
        )
    )
