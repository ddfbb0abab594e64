"""As-of lookups that avoid processing all rows of a key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.sources.scratch import checkpoint


def forward_fill(
    df: DataFrame, key: str, order_by: Sequence[str | Column], value: str
) -> DataFrame:
    """Fill each null `value` with the last preceding non-null one for its non-null `key`, if any.

    Each task fills one range partition. A partition only needs the last non-null value from the
    preceding partitions, so one row per partition is broadcast.
    """
    # Checkpoint to fix the sampled partition boundaries and row IDs, which follow the sort order.
    ordered = checkpoint(
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    latest = f"max_by(struct({key}, {value}), _id) FILTER (WHERE {value} IS NOT NULL)"
    preceding_window = (
        "ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    boundary_values = (
        ordered.groupBy("_range")
        .agg(*named(latest=latest))
        .selectExpr(
            "_range", f"last(latest, true) OVER ({preceding_window}) AS _carried"
        )
    )
    key_window = f"PARTITION BY _range, {key} ORDER BY _id ROWS UNBOUNDED PRECEDING"
    fallback = f"if(_carried.{key} = {key}, _carried.{value}, NULL)"
    return (
        ordered.join(F.broadcast(boundary_values), "_range")
        .withColumn(
            value,
            F.expr(f"coalesce(last({value}, true) OVER ({key_window}), {fallback})"),
        )
        .select(df.columns)
    )
