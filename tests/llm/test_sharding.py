import random
from collections import Counter
from functools import cache

import pytest

from tallyhouse.llm.sharding import assign_balanced_shards
from tests.llm.support import table, add_conflicting_columns
from tests.support import collect_rows

GROUPED_SCHEMA = "doc_id long, family int, bytes long"


def find_min_capacity(sizes, n_shards):
    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), solve(end, remaining_shards - 1)) for end in ends
        )

    return solve(0, n_shards)


def collect_sharded_rows(spark, rows, n_shards, **options):
    input_df = add_conflicting_columns(
        table(spark, rows, GROUPED_SCHEMA), "size", "group", "row", "shard", "start"
    )
    result = assign_balanced_shards(input_df, n_shards, "bytes", "family", **options)
    assert result.columns == [*input_df.columns, "slot"]
    return collect_rows(result.orderBy("shard", "slot"))


def totals(rows, group_col):
    bytes_by_group = Counter()
    for row in rows:
        bytes_by_group[row[group_col]] += row["bytes"]
    return list(bytes_by_group.values())


@pytest.mark.parametrize(
    "shards, fan_out, hot_rows", [(1, 256, 0), (7, 3, 0), (5, 8, 150)]
)
def test_contiguous_partitioning_minimises_max_shard_size(
    spark, shards, fan_out, hot_rows
):
    rng = random.Random(shards)
    families = [rng.randrange(120) for _ in range(300)] + [60] * hot_rows
    input_rows = [
        (*row, int(rng.paretovariate(1.5) * 20)) for row in enumerate(families)
    ]
    rows = collect_sharded_rows(spark, input_rows, shards, fan_out=fan_out)

    expected_order = sorted((family, doc_id) for doc_id, family, _ in input_rows)
    assert [(row["family"], row["doc_id"]) for row in rows] == expected_order
    assert len({(row["family"], row["shard"]) for row in rows}) == len(set(families))
    assert max(totals(rows, "shard")) == find_min_capacity(
        totals(rows, "family"), shards
    )
    row_counts = Counter(row["shard"] for row in rows)
    assert list(row_counts) == list(range(shards))
    assert [row["slot"] for row in rows] == [
        slot for n in row_counts.values() for slot in range(n)
    ]
    if fan_out < 256:
        assert rows == collect_sharded_rows(spark, input_rows, shards)


def test_spreads_spare_capacity_so_last_shard_is_not_empty(spark):
    rows = collect_sharded_rows(spark, [(i, i, 10) for i in range(9)], 4)
    assert sorted(totals(rows, "shard")) == [20, 20, 20, 30]


def test_handles_nulls_duplicates_and_more_shards_than_groups(spark):
    input_rows = [
        (1, 5, 10**12),
        (1, 5, 10**12),
        (None, None, None),
        (2, None, 0),
        (3, 7, -4),
    ]
    assignments = [
        (row["doc_id"], row["shard"], row["slot"])
        for row in collect_sharded_rows(spark, input_rows, 16)
    ]
    assert assignments == [(None, 0, 0), (2, 0, 1), (1, 1, 0), (1, 1, 1), (3, 2, 0)]


def test_empty_input_returns_no_rows(spark):
    assert collect_sharded_rows(spark, [], 16) == []
