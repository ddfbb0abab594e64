"""Partition an ordered table into contiguous shards, minimizing the size of the largest shard.

Rows are given cumulative offsets, and a shard may end only on a group boundary. Binary search finds
the minimum capacity at which greedy packing fits within the requested number of shards.

The search only needs the group boundaries near the split points. It starts with no interior
boundaries and treats unresolved intervals as splittable anywhere, which gives a lower bound on the
capacity. Spark then fetches a bounded number of boundaries per iteration from the intervals that
were split, until every split point is a real boundary. The result is then both feasible and
optimal. Rows are processed only by built-in Spark functions.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.llm.ordering import with_cumulative_offsets
from tallyhouse.sources.scratch import checkpoint


def assign_balanced_shards(
    rows: DataFrame,
    shards: int,
    size: str | Column,
    group_key: str | Column,
    id_col: str = "doc_id",
    fan_out: int = 256,
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard), both numbered consecutively from 0.

    Rows are ordered by `group_key`, nulls first, then by id. Rows with the same `group_key` stay in
    one shard. The largest shard is as small as these constraints permit, and within that capacity
    shards are balanced as evenly as the groups allow. A `size` that is null or below 1 counts as 1.
    Duplicate rows each get a slot. If there are too few groups, the trailing shards are empty.

    All columns are shuffled, so drop large ones first and join them back afterwards. `fan_out`
    controls how finely boundaries are refined per iteration and does not affect the result.
    """
    if shards < 1 or fan_out < 2:
        raise ValueError(
            "There must be at least one shard, and a fan-out of at least two"
        )
    size, group_key = (
        F.col(column) if isinstance(column, str) else column
        for column in (size, group_key)
    )
    sized_df = rows.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        group_key.alias("group"),
        F.col(id_col).alias("id"),
    )
    offsets_df = with_cumulative_offsets(checkpoint(sized_df), ["group", "id"])
    groups_df = offsets_df.groupBy("group").agg(
        *named(start="min(start)", end="max(start + size)")
    )
    split_points = _optimal_split_points(
        _GroupBoundaries(checkpoint(groups_df.drop("group")), fan_out), shards
    )

    sharded_df = offsets_df.withColumn(
        "shard", F.expr(_binary_search_sql(split_points, "start"))
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(*named(first="min(position)"))
    row = F.col("row").withField("shard", F.col("shard"))
    row = row.withField("slot", F.col("position") - F.col("first"))
    return (
        sharded_df.join(F.broadcast(shard_starts_df), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


class _GroupBoundaries:
    """Group boundaries found so far. Adjacent ones enclose one group or an unresolved interval."""

    def __init__(self, groups_df: DataFrame, fan_out: int):
        self._groups, self._fan_out = groups_df, fan_out
        self.total = groups_df.agg(F.max("end")).first()[0] or 0
        self._edges = sorted({0, self.total})
        self._group_starts = set()

    def around(self, point: int) -> tuple[int, int]:
        """Return the nearest candidate split points at or before, and at or after, `point`."""
        point = min(max(point, 0), self.total)
        start, end = self._stretch(point)
        return (start, end) if start in self._group_starts else (point, point)

    def is_edge(self, point: int) -> bool:
        return self._stretch(point)[0] == point

    def refine(self, points: Iterable[int]) -> None:
        """Split the points' intervals into `fan_out` bins per point; fetch each bin's last group."""
        bins_per_interval = Counter()
        for point in points:
            if not self.is_edge(point):
                bins_per_interval[self._stretch(point)] += self._fan_out
        intervals = [
            {
                "stretch": interval_id,
                "low": low,
                "high": high,
                "step": -((low - high) // num_bins),
            }
            for interval_id, ((low, high), num_bins) in enumerate(
                sorted(bins_per_interval.items()), 1
            )
        ]
        intervals_df = self._groups.sparkSession.createDataFrame(
            pa.Table.from_pylist(intervals)
        )
        lower_bounds = [interval["low"] for interval in intervals]
        last_groups = (
            self._groups.withColumn(
                "stretch", F.expr(_binary_search_sql(lower_bounds, "start"))
            )
            .join(F.broadcast(intervals_df), "stretch")
            .filter("start < high")
            .groupBy("stretch", F.expr("(start - low) DIV step"))
            .agg(*named(start="max(start)", end="max(end)"))
            .collect()
        )
        self._group_starts.update(row.start for row in last_groups)
        self._edges = sorted(
            {*self._edges, *self._group_starts, *(row.end for row in last_groups)}
        )

    def _stretch(self, point: int) -> tuple[int, int]:
        boundaries = self._edges
        return (
            boundaries[bisect_right(boundaries, point) - 1],
            boundaries[bisect_left(boundaries, point)],
        )


def _optimal_split_points(boundaries: _GroupBoundaries, shards: int) -> list[int]:
    """Return the start offset of every shard except the first."""
    while True:
        capacity = bisect_left(
            range(boundaries.total),
            True,
            key=lambda candidate: _greedy_shard_ends(boundaries, shards, candidate)[-1]
            == boundaries.total,
        )
        split_points, probe_points = _balanced_split_points(
            boundaries, shards, capacity
        )
        points = [
            *_greedy_shard_ends(boundaries, shards, capacity),
            *split_points,
            *probe_points,
        ]
        if all(map(boundaries.is_edge, points)):
            return sorted(set(split_points) - {0})
        boundaries.refine(points)


def _greedy_shard_ends(
    boundaries: _GroupBoundaries, shards: int, capacity: int
) -> list[int]:
    """Return the shard end offsets when each shard is packed with as many groups as fit."""
    ends = [0]
    for _ in range(shards):
        ends.append(boundaries.around(ends[-1] + capacity)[0])
    return ends[1:]


def _balanced_split_points(
    boundaries: _GroupBoundaries, shards: int, capacity: int
) -> tuple[list[int], list[int]]:
    """Return balanced split points for a feasible capacity, and the probe points they depend on.

    Greedy packing would leave all spare capacity in the last shards. Instead, each shard targets an
    equal share of the remaining size, provided that it and all later shards stay within capacity.
    """
    min_splits = [boundaries.total]
    for _ in range(shards - 1):
        min_splits.append(boundaries.around(min_splits[-1] - capacity)[1])
    split_points, probe_points = [0], list(min_splits)
    for remaining_shards in range(shards - 1, 0, -1):
        start = split_points[-1]
        target = start + max((boundaries.total - start) // (remaining_shards + 1), 1)
        (before, after), max_split = (
            boundaries.around(target),
            boundaries.around(start + capacity)[0],
        )
        nearest = (
            before if before > start and target - before <= after - target else after
        )
        split_points.append(min(max(nearest, min_splits[remaining_shards]), max_split))
        probe_points += [nearest, max_split]
    return split_points[1:], probe_points


def _binary_search_sql(points: list[int], column: str) -> str:
    """Build SQL that uses binary search to count the sorted `points` that are <= `column`."""
    if not points:
        return "0"
    steps = ", ".join(str(2**bit) for bit in reversed(range(len(points).bit_length())))
    probe = (
        f"get(array({', '.join(f'{point}L' for point in points)}), passed + step - 1)"
    )
    advance = f"if({probe} <= {column}, passed + step, passed)"
    return f"aggregate(array({steps}), 0, (passed, step) -> {advance})"
