"""Test the distributed operators against simple Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from itertools import count, permutations

import pytest

from tallyhouse.operators.as_of import forward_fill
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.quantiles import (
    Quantile,
    duration_quantiles,
    monthly_amount_quantile,
    interval_amount_quantile,
)
from tallyhouse.operators.ranking import (
    with_ntiles,
    with_group_row_number,
    with_global_row_number,
    rank_descending,
)
from tallyhouse.operators.sessionize import sessionize
from tests.support import create_df, collect_rows, settings


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Stop AQE from coalescing small inputs, which would hide bugs at partition boundaries."""
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, no_coalesce_conf):
        yield


@pytest.fixture
def chance():
    return random.Random(7)


def collect_sorted_tuples(df, *columns):
    return sorted(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def quantile(values, percent):
    non_null = sorted(value for value in values if value is not None)
    return non_null[-(-percent * len(non_null) // 100) - 1] if non_null else None


def find_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: (min(members), len(members)) for node, members in components.items()}


def test_group_row_number_continues_across_partitions(spark, chance):
    rows = [
        (chance.randrange(3), key, chance.choice([1, 1, None, key]))
        for key in range(300)
    ]
    result = with_group_row_number(
        create_df(spark, "day, id, owner", rows), "owner", ["day", "id"], "n"
    )
    counters = defaultdict(lambda: count(1))
    expected = [
        (key, None if owner is None else next(counters[owner]))
        for _, key, owner in sorted(rows)
    ]
    assert collect_sorted_tuples(result, "id", "n") == sorted(expected)


def test_global_row_number_continues_across_range_partitions(spark, chance):
    rows = [(chance.choice([0, 0, chance.randrange(50)]), key) for key in range(400)]
    result = with_global_row_number(
        create_df(spark, "value, id", rows), ["value", "id"], "n"
    )
    assert collect_sorted_tuples(result, "n", "id") == [
        (n, key) for n, (_, key) in enumerate(sorted(rows), 1)
    ]


@pytest.mark.parametrize("size", [1, 4, 5, 11, 503])
def test_ntiles_match_window_function(spark, chance, size):
    df = create_df(
        spark, "id, a, b", [(n, chance.randrange(3), -(n**2) % 97) for n in range(size)]
    )
    result = with_ntiles(df, 5, x=["-a", "id"], y=["a", "b", "-id"])
    expected = df.selectExpr(
        "id",
        "ntile(5) OVER (ORDER BY -a, id) AS x",
        "ntile(5) OVER (ORDER BY a, b, -id) AS y",
    )
    assert collect_sorted_tuples(result, "id", "x", "y") == collect_sorted_tuples(
        expected, "*"
    )


def test_tied_amounts_share_a_rank(spark, chance):
    amounts = [
        Decimal(chance.choice([0, chance.randint(-999, 99_999)])) / 100
        for _ in range(300)
    ]
    result = rank_descending(
        create_df(spark, "id, amount", enumerate(amounts)), "amount", "rank"
    )
    expected = [
        (n, 1 + sum(other > amount for other in amounts))
        for n, amount in enumerate(amounts)
    ]
    assert collect_sorted_tuples(result, "id", "rank") == expected


def test_duration_quantiles_skip_nulls_and_count_each_row_once(spark, chance):
    groups = {
        size: [chance.randint(-3, 20) for _ in range(size)] + [None]
        for size in range(25)
    }
    df = create_df(
        spark,
        "size, hours",
        [(size, h) for size, hours in groups.items() for h in hours],
    )
    result = duration_quantiles(
        df, ["size"], {"n": "1"}, low=Quantile("-hours", 50), high=Quantile("hours", 90)
    )
    assert collect_sorted_tuples(result, "size", "n", "low", "high") == [
        (size, size + 1, quantile([-h for h in hours[:-1]], 50), quantile(hours, 90))
        for size, hours in groups.items()
    ]


@pytest.mark.parametrize("percent", [50, 90, 100])
def test_amount_quantiles_are_exact_within_a_bucket(spark, chance, percent):
    def random_amount():
        return (
            Decimal(chance.choice([-50_000, 0, 900_000]) + chance.randrange(40)) / 100
        )

    groups = {
        size: [random_amount() for _ in range(size)] + [None] for size in range(1, 40)
    }
    df = create_df(
        spark,
        "month, spend",
        [(m, amount) for m, amounts in groups.items() for amount in amounts],
    )
    result = monthly_amount_quantile(df, "month", Quantile("spend", percent), "line")
    assert collect_sorted_tuples(result, "*") == [
        (m, quantile(amounts, percent)) for m, amounts in groups.items()
    ]


@pytest.mark.parametrize("percent", [50, 90, 100])
def test_interval_quantiles_match_monthly_quantiles(spark, chance, percent):
    intervals = [(60, 62, None)]
    by_month = defaultdict(list)
    for _ in range(300):
        first_month = chance.choice([0, 40]) + chance.randrange(12)
        last_month = first_month + chance.randrange(-2, 9)
        spend = (
            Decimal(chance.choice([-50_000, 0, 900_000]) + chance.randrange(40)) / 100
        )
        intervals.append((first_month, last_month, spend))
        for month in range(first_month, last_month + 1):
            by_month[month].append(spend)
    df = create_df(spark, "first_month, last_month, spend", intervals)
    result = interval_amount_quantile(df, Quantile("spend", percent), "line")
    assert collect_sorted_tuples(result, "*") == sorted(
        (m, quantile(amounts, percent)) for m, amounts in by_month.items()
    )


@pytest.mark.parametrize(
    "hot_rows", [0, 150, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_sessionize_is_consistent_for_hot_and_regular_keys(spark, chance, hot_rows):
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    delays = [0 * gap, gap / 7, gap - epsilon, gap, gap + epsilon, 50 * gap]
    events, expected = [], []
    for visitor, event_count in {"crawler's": 400, "b": 40, "c": 1}.items():
        event_ts = datetime(1969, 12, 20, 23, 45)
        visit = 0
        for _ in range(event_count):
            delay = chance.choice(delays)
            event_ts += delay
            if visit == 0 or delay > gap:
                visit, page, start_ts = visit + 1, 0, event_ts
            page += 1
            events.append((len(events), visitor, event_ts.replace(tzinfo=timezone.utc)))
            expected.append((len(expected), visit, page, start_ts))
    with_duplicates = events + chance.sample(events, 100)
    result = sessionize(
        create_df(spark, "event_id, visitor, event_ts", with_duplicates), gap, hot_rows
    )
    assert (
        collect_sorted_tuples(
            result, "event_id", "visit_number", "page_number", "visit_start_ts"
        )
        == expected
    )


def test_connected_components_on_chain_star_and_random_edges(spark, chance):
    chain = [(n, n + 1) for n in range(-200, 200)]
    star = [(5000, n) for n in range(1000, 1200)]
    random_edges = [
        (chance.randrange(2000, 2200), chance.randrange(2000, 2200)) for _ in range(90)
    ]
    edges = chain + star + random_edges + [(9, 8), (7000, 7000)]
    result = connected_components(create_df(spark, "a, b", edges))
    expected = sorted(
        (node, *component)
        for node, component in find_connected_components(edges).items()
    )
    assert (
        collect_sorted_tuples(result, "node", "component", "component_size") == expected
    )


@pytest.mark.parametrize(
    ("block_size", "mask_bits"),
    [(100, 63), (4, 63), (4, 3), (4, 0), (1, 63)],
    ids=[
        "no bulk",
        "all large in bulk",
        "some large in blocks",
        "only blocks",
        "every bit used",
    ],
)
class TestBaskets:
    @pytest.fixture
    def contents(self, chance):
        large = [range(60), range(20, 50), range(20, 50)]
        large += [chance.sample(range(70), 12) for _ in range(4)]
        isolated = [
            range(100, 106),
            range(100, 106),
            [105, 106],
            [105, 106],
            [110, 111],
            [110, 111],
        ]
        small = [chance.sample(range(45, 90), chance.randint(1, 3)) for _ in range(110)]
        return large + isolated + small

    @pytest.fixture
    def baskets(self, spark, contents, block_size, mask_bits):
        basket_items = [
            (basket, item) for basket, items in enumerate(contents) for item in items
        ]
        return Baskets(
            create_df(spark, "basket, item", basket_items * 2), block_size, mask_bits
        )

    def test_top_partners(self, baskets, contents):
        item_counts = Counter(item for items in contents for item in items)
        partners_by_item = defaultdict(list)
        pair_counts = Counter(
            pair for items in contents for pair in permutations(items, 2)
        )
        for (item, partner), pair_count in pair_counts.items():
            partners_by_item[item].append((-pair_count, partner))
        columns = ("item", "rank", "partner", "shared", "baskets", "partner_baskets")
        assert collect_sorted_tuples(baskets.top_partners(3), *columns) == sorted(
            (
                item,
                rank,
                partner,
                -negated_count,
                item_counts[item],
                item_counts[partner],
            )
            for item, partners in partners_by_item.items()
            for rank, (negated_count, partner) in enumerate(sorted(partners)[:3], 1)
        )

    def test_clusters(self, baskets, contents):
        min_lift = Fraction(39, 2)
        item_counts = Counter(item for items in contents for item in items)
        pair_counts = Counter(
            pair for items in contents for pair in permutations(items, 2)
        )
        edges = [
            (a, b)
            for (a, b), pair_count in pair_counts.items()
            if pair_count >= 2
            and pair_count * len(contents) >= min_lift * item_counts[a] * item_counts[b]
        ]
        degrees = Counter(a for a, _ in edges)
        expected = sorted(
            (item, *cluster, degrees[item])
            for item, cluster in find_connected_components(edges).items()
        )
        assert len({row[1] for row in expected}) > 1
        result = baskets.clusters(min_shared=2, min_lift=min_lift)
        assert (
            collect_sorted_tuples(result, "item", "cluster", "cluster_size", "links")
            == expected
        )


def test_identical_large_baskets_avoid_pair_explosion(spark):
    # Self-joining even one of these baskets would produce 400 million rows.
    basket_items = spark.range(100 * 20_000).selectExpr(
        "id % 100 AS basket", "id div 100 AS item"
    )
    result = Baskets(basket_items).top_partners(2)
    assert collect_sorted_tuples(
        result.groupBy("partner", "shared").count(), "partner", "shared", "count"
    ) == [
        (0, 100, 19_999),
        (1, 100, 19_999),
        (2, 100, 2),
    ]


def test_forward_fill_crosses_partitions_but_not_keys(spark, chance):
    rows = [(chance.choice([0, 1, 1, 1, 1, 2]), step, None) for step in range(600)]
    rows += [(0, 300.5, 7), (1, 20.5, 8), (1, 550.5, 9)]
    expected, latest = [], {}
    for key, step, value in sorted(rows):
        latest[key] = latest.get(key) if value is None else value
        expected.append((key, step, latest[key]))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        filled = forward_fill(
            create_df(spark, "key, step, value", rows), "key", ["step"], "value"
        )
    assert collect_sorted_tuples(filled, "key", "step", "value") == expected
