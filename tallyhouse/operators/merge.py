"""Apply inserts, updates and deletes to a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import null_safe_filter_join
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import Table


def merge_into(
    table: Table, changes: DataFrame, keys: Sequence[str], delete_when: str = "false"
) -> None:
    """Upsert `changes` into `table` by key in a single commit.

    Changes matching `delete_when` delete the existing row instead. Columns not in the table's
    schema are ignored. Only affected partitions are rewritten; for the rest, only the key columns
    are read.
    """
    with cached(changes):
        upserts = changes.filter(f"({delete_when}) IS NOT TRUE")
        matched = null_safe_filter_join(table.read(), changes, keys, "semi")
        if partitions := get_affected_partitions(table, upserts, matched):
            unchanged = null_safe_filter_join(
                table.read(partitions), changes, keys, "anti"
            )
            table.replace_partitions(
                unchanged.union(upserts.selectExpr(*unchanged.columns)), partitions
            )


def get_affected_partitions(table: Table, *dfs: DataFrame) -> set[str]:
    """Return the partitions of `table` that the rows in `dfs` belong to."""
    if table.layout.partition_value is None:
        raise ValueError(f"{table.path} is not partitioned")
    partition_expr = f"string({table.layout.partition_value}) AS value"
    values = union_all(df.selectExpr(partition_expr) for df in dfs)
    return {value for (value,) in values.distinct().collect()}
