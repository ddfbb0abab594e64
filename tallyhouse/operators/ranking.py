"""Row numbers, ranks and n-tiles that never sort a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import is_in, magnitude, named
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import checkpoint


def top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, limit: int
) -> DataFrame:
    """Return each group's top rows with their `rank`. Tasks apply `limit` before the shuffle."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rank"
    )
    return df.selectExpr("*", rank_expr).filter(f"rank <= {limit}")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number using range partitioning and per-partition offsets."""
    # Checkpoint to freeze the sampled range boundaries and the row ids (consecutive per partition).
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_offsets = (
        sorted_df.groupBy("_range")
        .agg(*named(size="count(*)", last_id="max(_id)"))
        .selectExpr("_range", "sum(size) OVER (ORDER BY _range) - last_id AS _shift")
    )
    joined_df = sorted_df.join(F.broadcast(partition_offsets), "_range")
    return joined_df.selectExpr(*df.columns, f"_id + _shift AS {output_col}")


def with_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each non-null `key`, splitting large groups across tasks."""
    numbered_df = with_global_row_number(df, [key, *order_by], "_position")
    group_starts = numbered_df.groupBy(key).agg(*named(_start="min(_position)"))
    row_number_expr = f"_position - _start + 1 AS {output_col}"
    return lookup_join(numbered_df, group_starts, key).selectExpr(
        *df.columns, row_number_expr
    )


def cumulative_totals_desc(df: DataFrame, amount_col: str) -> DataFrame:
    """Return one row per distinct non-null `amount_col`, with running totals in descending order.

    `rows_here` counts the rows with this amount; `rows_so_far` and `amount_so_far` include them.
    Totals are computed within each magnitude bucket, then offset by the total of higher buckets.
    """

    def build_totals(over_clause: str, suffix: str) -> list[Column]:
        sums = {"rows": "sum(rows_here)", "amount": "sum(amount_here)"}
        return named(
            **{
                f"{name}_{suffix}": f"{expr} {over_clause}"
                for name, expr in sums.items()
            }
        )

    histogram = df.groupBy(amount_col).agg(
        *named(
            rows_here="count(*)",
            amount_here=f"sum({amount_col})",
            size_class=magnitude(amount_col),
        )
    )
    offset_window = "OVER (ORDER BY size_class DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    buckets = histogram.groupBy("size_class").agg(*build_totals("", "here"))
    return (
        histogram.join(
            buckets.select("size_class", *build_totals(offset_window, "above")),
            "size_class",
        )
        .select(
            "*",
            *build_totals(
                f"OVER (PARTITION BY size_class ORDER BY {amount_col} DESC)", "in_class"
            ),
        )
        .selectExpr(
            amount_col,
            "rows_here",
            "coalesce(rows_above, 0) + rows_in_class AS rows_so_far",
            "coalesce(amount_above, 0) + amount_in_class AS amount_so_far",
        )
    )


def rank_descending(df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Add a rank: one more than the number of rows with a larger non-null `amount_col`."""
    df = checkpoint(df)
    rank_expr = f"rows_so_far - rows_here + 1 AS {output_col}"
    ranks = cumulative_totals_desc(df, amount_col).selectExpr(amount_col, rank_expr)
    return lookup_join(df, ranks, amount_col).selectExpr(*df.columns, output_col)


def with_ntiles(df: DataFrame, num_tiles: int, **orderings: Sequence[str]) -> DataFrame:
    """Add one column per keyword, equivalent to a global SQL `ntile(num_tiles)` in that ordering.

    An ordering is a list of non-null integer expressions, sorted ascending, with no ties. Only the
    sort keys at the tile boundaries are collected; rows are then assigned a tile by comparison with
    those keys, without a further shuffle.
    """
    df = checkpoint(df)
    sort_keys = [
        f"array({', '.join(f'bigint({expr})' for expr in exprs)})"
        for exprs in orderings.values()
    ]
    ntile_exprs = []
    for name, key, boundaries in zip(
        orderings, sort_keys, _ntile_boundaries(df, sort_keys, num_tiles)
    ):
        comparisons = (
            f"int({key} >= array({', '.join(f'{n}L' for n in boundary)}))"
            for boundary in boundaries
        )
        ntile_exprs.append(f"{' + '.join(['1L', *comparisons])} AS {name}")
    return df.selectExpr("*", *ntile_exprs)


def _ntile_boundaries(
    df: DataFrame, sort_keys: list[str], num_tiles: int
) -> list[list[list[int]]]:
    """Return each sort key's value at the start of every tile except the first."""
    row_count = df.count()
    tile_size, remainder = divmod(row_count, num_tiles)
    boundary_positions = [
        key_index * row_count + tile * tile_size + min(tile, remainder) + 1
        for key_index in range(len(sort_keys))
        for tile in range(1, min(num_tiles, row_count))
    ]
    boundary_rows = []
    if boundary_positions:
        keys_df = df.selectExpr(
            f"posexplode(array({', '.join(sort_keys)})) AS (ordering, sort_key)"
        )
        numbered_df = with_global_row_number(
            keys_df, ["ordering", "sort_key"], "position"
        )
        boundary_rows = numbered_df.filter(
            is_in("position", boundary_positions)
        ).collect()
    return [
        [row.sort_key for row in boundary_rows if row.ordering == key_index]
        for key_index in range(len(sort_keys))
    ]
