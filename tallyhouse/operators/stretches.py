"""Monthly histories stored as intervals: one row per change instead of one row per month.

An *interval* is a row whose values are valid from `first_month` to `last_month`, both encoded by
`month_number`. Most customers are inactive in most months, so the intervals are shuffled first and
only then exploded into months, within each task.
"""

from pyspark.sql import DataFrame


def to_month_intervals(
    active_months: DataFrame, key: str, until: str, **running_aggs: str
) -> DataFrame:
    """Convert each row to an interval ending before the key's next row, capped at month `until`.

    Each keyword adds a running aggregate over the key's rows. The input has at most one row per
    `key` and `first_month`, so window partitions stay small.
    """
    window = f"PARTITION BY {key} ORDER BY first_month"
    running_window = f"{window} ROWS UNBOUNDED PRECEDING"
    return active_months.selectExpr(
        "*",
        f"lead(first_month) OVER ({window}) AS _next_month",
        *(
            f"{expr} OVER ({running_window}) AS {name}"
            for name, expr in running_aggs.items()
        ),
    ).selectExpr(
        "* EXCEPT (_next_month)", f"least(_next_month - 1, {until}) AS last_month"
    )


def explode_months(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per `month` that it covers."""
    return intervals.filter("first_month <= last_month").selectExpr(
        "*", "explode(sequence(first_month, last_month)) AS month"
    )
