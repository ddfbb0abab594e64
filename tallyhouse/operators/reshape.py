"""Helpers for building long-format reports, with one row per metric value."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import literal
from tallyhouse.functions.expressions import Value


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_expr(columns: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a `stack` expression that expands each input row into the given rows of expressions."""
    rows = list(rows)
    stack_args = ", ".join(expr for row in rows for expr in row)
    return f"stack({len(rows)}, {stack_args}) AS ({', '.join(columns)})"


def constant_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Create a small DataFrame of literals that Spark can read without starting Python workers."""
    literal_rows = ([literal(value) for value in row] for row in rows)
    return spark.range(1, numPartitions=1).selectExpr(stack_expr(columns, literal_rows))
