"""Exact quantiles computed from value counts, without collecting a group's values in one task.

The p-th percentile of n values is the value at ascending position ceil(p * n / 100) (nearest rank).
The result is always an input value, and the median is the lower median. Nulls are ignored.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import magnitude, named
from tallyhouse.operators.stretches import explode_months, to_month_intervals


class Quantile(NamedTuple):
    value: str
    percent: int


def median(value: str) -> Quantile:
    return Quantile(value, 50)


def duration_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str] | None = None,
    weight: str = "1",
    **quantiles: Quantile,
) -> DataFrame:
    """Compute per-group quantiles of durations in whole hours or days, and any `sums`, in one pass.

    Rows are pre-aggregated to a count per duration before the shuffle, so group size is bounded by
    the date range rather than the row count. Each row counts as `weight` occurrences of its value.
    """
    sums = sums or {}
    value_exprs = list(dict.fromkeys(quantile.value for quantile in quantiles.values()))
    histogram = (
        rows.selectExpr(
            "*", f"posexplode(array({', '.join(value_exprs)})) AS (_measure, _value)"
        )
        .groupBy(*keys, "_measure", "_value")
        .agg(
            *named(_rows=f"sum(if(_value IS NULL, 0, {weight}))"),
            *named(**{name: f"sum({amount})" for name, amount in sums.items()}),
        )
    )
    if keys:
        histogram = histogram.repartition(*keys)
    window = f"PARTITION BY {', '.join([*keys, '_measure'])}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(_rows) OVER ({window} ORDER BY _value ROWS UNBOUNDED PRECEDING) AS _reached",
        f"sum(_rows) OVER ({window}) AS _all",
    )
    quantile_exprs = {
        name: f"bigint(min(_value) FILTER (WHERE _measure = {value_exprs.index(value)}"
        f" AND 100 * _reached >= {percent} * _all))"
        for name, (value, percent) in quantiles.items()
    }
    sum_exprs = {name: f"sum({name}) FILTER (WHERE _measure = 0)" for name in sums}
    return cumulative.groupBy(*keys).agg(*named(**sum_exprs, **quantile_exprs))


def monthly_amount_quantile(
    df: DataFrame, month_col: str, quantile: Quantile, output_col: str
) -> DataFrame:
    """Compute a quantile of a high-cardinality amount, returning one row per `month_col`.

    The first pass counts rows per magnitude bucket to find the bucket containing the quantile. The
    second counts individual amounts in that bucket only. `df` is read twice, so it should be cheap
    to compute. The broadcast side has one row per month.
    """
    amounts = _bucket_by_magnitude(df, quantile.value, month_col)
    target_buckets = _find_quantile_bucket(
        amounts.groupBy(month_col, "_size_class").count(), month_col, quantile.percent
    )
    return _value_at_position(
        amounts.join(F.broadcast(target_buckets), [month_col, "_size_class"]),
        month_col,
        output_col,
    )


def interval_amount_quantile(
    intervals: DataFrame, quantile: Quantile, output_col: str
) -> DataFrame:
    """Compute `monthly_amount_quantile` over month intervals without exploding them first.

    An interval increments its bucket's count in its first month and decrements it after its last.
    It is then expanded only to the months in which its bucket contains the quantile.
    """
    amounts = _bucket_by_magnitude(
        intervals.filter("first_month <= last_month"),
        quantile.value,
        "first_month",
        "last_month",
    )
    delta_expr = "stack(2, first_month, 1, last_month + 1, -1) AS (first_month, step)"
    deltas = (
        amounts.selectExpr("_size_class", delta_expr)
        .groupBy("_size_class", "first_month")
        .agg(*named(step="sum(step)"))
    )
    counts = to_month_intervals(deltas, "_size_class", until="NULL", count="sum(step)")
    target_buckets = _find_quantile_bucket(
        explode_months(counts.filter("count > 0")), "month", quantile.percent
    )
    candidates = amounts.join(F.broadcast(target_buckets), "_size_class")
    return _value_at_position(
        candidates.filter("month BETWEEN first_month AND last_month"),
        "month",
        output_col,
    )


def _bucket_by_magnitude(
    df: DataFrame, value_expr: str, *passthrough_cols: str
) -> DataFrame:
    return df.filter(f"{value_expr} IS NOT NULL").selectExpr(
        *passthrough_cols,
        f"{value_expr} AS _value",
        f"{magnitude(value_expr)} AS _size_class",
    )


def _find_quantile_bucket(counts: DataFrame, month_col: str, percent: int) -> DataFrame:
    """Return the bucket containing each month's quantile, and the quantile's `_position` in it."""
    position = f"({percent} * sum(count) OVER (PARTITION BY {month_col}) + 99) div 100"
    offset = f"sum(count) OVER (PARTITION BY {month_col} ORDER BY _size_class) - count"
    return (
        counts.selectExpr("*", f"{position} - ({offset}) AS _position")
        .filter("_position BETWEEN 1 AND count")
        .select(month_col, "_size_class", "_position")
    )


def _value_at_position(
    amounts: DataFrame, month_col: str, output_col: str
) -> DataFrame:
    return (
        amounts.groupBy(month_col, "_position", "_value")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {month_col} ORDER BY _value) AS _reached",
        )
        .filter("_reached >= _position")
        .groupBy(month_col)
        .agg(*named(**{output_col: "min(_value)"}))
    )
