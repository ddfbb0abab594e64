"""Compute global row positions and cumulative offsets without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.sources.scratch import checkpoint


def with_cumulative_offsets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based `position` and a `start` offset, the total `size` of all preceding rows.

    Computes a running total within each range partition, then adds the totals of the preceding
    partitions. Rows that share a leading key can span multiple partitions. Range sampling scans
    `df` an extra time, so it should be cheap to read.
    """
    # Checkpoint to fix the range boundaries, which would otherwise be resampled on recomputation.
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(*named(rows="count(*)", total="sum(size)"))
        .selectExpr(
            "_range",
            "sum(rows) OVER (ORDER BY _range) - rows AS _rows_before",
            "sum(total) OVER (ORDER BY _range) - total AS _size_before",
        )
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return checkpoint(
        partitioned.join(F.broadcast(partition_offsets), "_range").select(
            *df.columns,
            (F.col("_rows_before") + F.row_number().over(window) - 1).alias("position"),
            (F.col("_size_before") + F.sum("size").over(window) - F.col("size")).alias(
                "start"
            ),
        )
    )
