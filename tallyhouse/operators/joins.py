"""Joins from fact tables to dimension and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint

# At this row count, a table with a few numeric columns takes tens of megabytes.
BROADCAST_ROWS = 500_000


def lookup_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `rows` to the lookup `table`, tolerating skew from hot or null join keys.

    Spark broadcasts `table` if it is small enough. Otherwise adaptive query execution splits skewed
    partitions of `rows`, but only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. An aggregation on the same key immediately before or after
    the join silently disables this optimization. Adding the key's hash to the join keys prevents
    that by giving the join a distinct partitioning.
    """
    key_hash = f"hash({', '.join(keys)}) AS _key_hash"
    left = rows.selectExpr("*", key_hash)
    right = table.selectExpr("*", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def materialize_for_join(table: DataFrame) -> DataFrame:
    """Materialize a narrow table so that `lookup_join` is planned using its actual row count.

    This matters when nearly all rows share a few keys. If Spark only detects that the table is
    small after shuffling the rows, it stops splitting skewed partitions and runs one task per key.
    """
    table = checkpoint(table)
    return with_join_hint(table, table.count())


def with_join_hint(table: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if a narrow table is small enough, otherwise a sort-merge join."""
    return table.hint("broadcast" if row_count <= BROADCAST_ROWS else "merge")


def null_safe_filter_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a "semi" or "anti" join using null-safe key equality."""
    other_keys = others.selectExpr(*(f"{key} AS _other_{key}" for key in keys))
    join_condition = " AND ".join(f"{key} <=> _other_{key}" for key in keys)
    return rows.join(other_keys, F.expr(join_condition), how)
