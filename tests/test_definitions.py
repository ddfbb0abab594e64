"""Hand-calculated test cases for the business definitions most prone to subtle errors."""

from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from tallyhouse import AnalysisConfig, Warehouse
from tallyhouse.analyses import (
    categories,
    fulfillment,
    funnel,
    retention,
    returns,
    stock,
    trading,
    visits,
)
from tallyhouse.quality.ship_timing import summarise_ship_timing
from tests.support import collect_by_key, collect_rows, write_export


@pytest.fixture
def shop(spark, tmp_path):
    """Return a factory that builds a Warehouse from rows, defaulting ids to 1-based row numbers."""

    def build_warehouse(config=None, **tables):
        tables_with_ids = {
            table: [{"id": row_id, **row} for row_id, row in enumerate(rows, 1)]
            for table, rows in tables.items()
        }
        return Warehouse(spark, write_export(tmp_path, **tables_with_ids), config)

    return build_warehouse


def make_order_line(user, order, day, status="Complete", price=10, **extra_fields):
    order_line = {
        "user_id": user,
        "order_id": order,
        "created_at": day,
        "status": status,
    }
    return {**order_line, "sale_price": price, **extra_fields}


def columns(df, *names):
    return [
        tuple(row.values()) for row in collect_rows(df.orderBy(names[0]).select(*names))
    ]


def test_status_determines_line_revenue_and_margin(shop):
    statuses = ["Complete", "Returned", "Cancelled", "cancelled", None]
    staged_df = shop(
        order_items=[
            make_order_line(1, 1, "2026-01-01", status, product_id=1)
            for status in statuses
        ],
        products=[{"cost": 4}],
    ).stg_order_items
    amount_columns = ("gross_revenue", "net_revenue", "gross_margin")
    assert columns(staged_df, "order_item_id", "is_net_sale", *amount_columns) == [
        (1, True, 10, 10, 6),
        (2, False, 10, 0, 0),
        (3, False, 0, 0, 0),
        (4, True, 10, 10, 6),
        (5, None, 10, 10, 6),
    ]


def test_cancelled_order_does_not_count_as_first_order(shop):
    warehouse = shop(
        order_items=[
            make_order_line(1, 30, "2026-01-01", "Cancelled"),
            make_order_line(1, 20, "2026-01-02"),
            make_order_line(1, 20, "2026-01-09", "Cancelled"),
            make_order_line(1, 10, "2026-01-03"),
            make_order_line(None, 40, "2026-01-01"),
        ]
    )
    expected_types = {
        1: "Cancelled",
        2: "New",
        3: "Cancelled",
        4: "Returning",
        5: "Returning",
    }
    sequence_numbers = collect_by_key(
        warehouse.fact_order_items, "order_item_id", "customer_order_seq"
    )
    assert sequence_numbers == {1: None, 2: 1, 3: 1, 4: 2, 5: None}
    assert (
        collect_by_key(warehouse.fact_order_items, "order_item_id", "customer_type")
        == expected_types
    )
    assert (
        collect_by_key(
            warehouse.lines_by_customer_type, "order_item_id", "customer_type"
        )
        == expected_types
    )


def test_customer_dimension_tracks_every_segment_transition(shop):
    customers_df = shop(
        AnalysisConfig(date(2022, 3, 15)),
        shop_users=[{"created_at": "2020-01-20"}, {"created_at": "2020-01-01"}],
        order_items=[
            make_order_line(2, 1, "2020-01-01", price=100),
            make_order_line(1, 2, "2020-03-10"),
            make_order_line(1, 3, "2020-04-01"),
            make_order_line(1, 4, "2022-01-05", price=500),
        ],
    ).dim_customers
    assert columns(
        customers_df.filter("user_id = 1"), "valid_from", "valid_to", "segment"
    ) == [
        (date(2020, 1, 1), date(2020, 2, 29), "Prospect"),
        (date(2020, 3, 1), date(2020, 3, 31), "New"),
        (date(2020, 4, 1), date(2020, 6, 30), "Active"),
        (date(2020, 7, 1), date(2020, 8, 31), "Cooling"),
        (date(2020, 9, 1), date(2021, 3, 31), "At risk"),
        (date(2021, 4, 1), date(2021, 12, 31), "Lapsed"),
        (date(2022, 1, 1), date(9999, 12, 31), "VIP"),
    ]


def test_surrogate_keys_are_unique_for_extreme_customer_ids(shop):
    user_ids = [0, 1, -1, 2**46 - 1, 2**46, 2**47, 2**63 - 1, -(2**63)]
    customers_df = shop(
        shop_users=[
            {"id": user_id, "created_at": "2025-01-01"} for user_id in user_ids
        ],
        order_items=[make_order_line(user_id, 1, "2025-06-01") for user_id in user_ids],
    ).dim_customers
    keys = [row["customer_sk"] for row in collect_rows(customers_df)]
    assert len(set(keys)) == len(keys) > len(user_ids) and None not in keys


def test_stock_status_at_threshold_boundaries(shop):
    on_hand_and_sold = {
        1: (0, 1),
        2: (1, 0),
        3: (6, 45),
        4: (7, 45),
        5: (2, 1),
        6: (3, 1),
    }
    units, lines, unit_ids = [], [], count(1)
    for product, (on_hand, sold) in on_hand_and_sold.items():
        for sold_at in [None] * on_hand + ["2026-06-20"] * sold:
            unit = {
                "id": next(unit_ids),
                "product_id": product,
                "product_distribution_center_id": 1,
            }
            units.append({**unit, "created_at": "2026-01-01", "sold_at": sold_at})
            if sold_at:
                lines.append(
                    make_order_line(
                        1, 1, sold_at, product_id=product, inventory_item_id=unit["id"]
                    )
                )
    snapshot_df = shop(inventory_items=units, order_items=lines).fact_inventory_snapshot
    assert collect_by_key(snapshot_df, "product_id", "stock_status") == {
        1: "Out of stock",
        2: "Dead stock",
        3: "Stockout risk",
        4: "Healthy",
        5: "Healthy",
        6: "Overstocked",
    }


def test_repeat_rate_excludes_incomplete_observation_windows(shop):
    warehouse = shop(
        order_items=[
            make_order_line(1, 1, "2026-01-10"),
            make_order_line(2, 2, "2026-08-01"),
            make_order_line(2, 3, "2026-08-21"),
        ]
    )
    (cohort,) = collect_rows(retention.repeat_rates(warehouse.lines, warehouse.config))
    assert (cohort["customers_acquired"], cohort["repeat_by_month_3_pct"]) == (2, 0)
    assert cohort["repeat_by_month_12_pct"] is None


def test_customers_with_only_returns_lower_repeat_rate(shop):
    warehouse = shop(
        order_items=[
            make_order_line(1, 1, "2024-01-01", "Returned", price=30),
            make_order_line(2, 2, "2024-01-01", "Returned", price=50),
            make_order_line(2, 3, "2024-12-31"),
        ]
    )
    effect_df = returns.first_order_effect(warehouse.lines, warehouse.config)
    assert columns(
        effect_df, "population", "repeat_rate_pct", "avg_first_order_value"
    ) == [
        ("all", 50, 40),
        ("with_net_sale", 100, 50),
    ]


@pytest.mark.parametrize(
    ("pages", "stages"),
    [
        ("product home cart purchase", (1, 1, 1)),
        ("cart product purchase", (1, 0, 0)),
        ("product purchase cart", (1, 1, 0)),
        ("cart product purchase cart", (1, 1, 0)),
        ("cart product cart cart purchase cart", (1, 1, 1)),
        ("cart purchase", (0, 0, 0)),
    ],
)
def test_funnel_respects_page_view_order(shop, pages, stages):
    events = [
        {"id": -n, "session_id": "s", "sequence_number": n, "event_type": page}
        for n, page in enumerate(pages.split())
    ]
    views_df = shop(
        web_events=[{**event, "created_at": "2026-01-01"} for event in events]
    ).page_views
    assert columns(
        funnel.ordered_funnel(views_df), "viewed", "carted", "purchased"
    ) == [stages]


@pytest.mark.parametrize(
    ("strict", "nearly_on_time"),
    [(False, {"valid": 1, "hour": 1}), (True, {"hour": 2})],
)
def test_shipping_under_an_hour_early_counts_as_valid_unless_strict(
    shop, strict, nearly_on_time
):
    ship_times = [
        "2026-01-11 11:30",
        "2026-01-11 10:30",
        "2026-01-10 06:00",
        "2026-01-01 12:00",
    ]
    warehouse = shop(
        order_items=[
            make_order_line(1, 1, "2026-01-11 12:00", shipped_at=ts)
            for ts in ship_times
        ]
    )
    report_df = summarise_ship_timing(
        warehouse.order_items, warehouse.dim_products, warehouse.config, strict
    )
    bucket_counts = collect_by_key(
        report_df.filter("section = 'magnitude'"), "item", "shipped_items"
    )
    assert bucket_counts == {**nearly_on_time, "week": 1, "longer": 1}


def test_growth_comparison_years_derive_from_analysis_date(shop):
    growth_df = shop(
        AnalysisConfig(date(2025, 2, 1)),
        products=[{"category": "Denim"}],
        order_items=[
            make_order_line(1, 1, "2020-05-01", price=200, product_id=1),
            make_order_line(1, 2, "2024-05-01", price="200.10", product_id=1),
        ],
    ).category_growth
    assert columns(growth_df, "revenue_2020", "revenue_2024", "growth_pct") == [
        (200, Decimal("200.10"), 0.1)
    ]


@pytest.mark.parametrize(("by_calendar", "after_gap"), [(False, 2), (True, None)])
def test_comparisons_skip_empty_periods_unless_calendar_based(
    shop, by_calendar, after_gap
):
    order_dates = ["2026-01-30", "2026-02-02", "2026-04-01"]
    lines = [
        make_order_line(1, n, day, price=n, product_id=1)
        for n, day in enumerate(order_dates, 1)
    ]
    warehouse = shop(order_items=lines, products=[{}])
    sales_df = warehouse.lines
    products_df = warehouse.stg_products
    config = warehouse.config
    weekly_df = trading.weekly_review(
        warehouse.lines_by_customer_type, config, by_calendar
    )
    monthly_df = categories.monthly_performance(
        sales_df, products_df, config, by_calendar
    )
    expected = {1: None, 2: 1, 3: after_gap}
    assert collect_by_key(weekly_df, "net_revenue", "net_revenue_last_week") == expected
    assert (
        collect_by_key(monthly_df, "net_revenue", "net_revenue_previous_month")
        == expected
    )


def test_date_dimension_covers_every_day_through_analysis_date(shop):
    days = {row["date_key"]: row for row in collect_rows(shop().dim_date)}
    assert (min(days), max(days), len(days)) == (
        date(2019, 1, 1),
        date(2026, 9, 17),
        2817,
    )
    assert days[date(2022, 11, 20)] == {
        "date_key": date(2022, 11, 20),
        "year": 2022,
        "quarter": 4,
        "month_number": 11,
        "month_label": "Nov 2022",
        "month_start": date(2022, 11, 1),
        "month_end": date(2022, 11, 30),
        "week_start": date(2022, 11, 14),
        "day_of_week": 1,
        "day_name": "Sun",
        "is_weekend": True,
        "retail_season": "Autumn",
        "is_peak_trading": True,
        "is_complete_day": True,
        "is_complete_month": True,
    }
    assert not days[date(2022, 11, 19)]["is_peak_trading"]
    assert not days[date(2026, 9, 1)]["is_complete_month"]


def make_inventory_item(center_id, stocked_at, sold_at=None, cost=4):
    foreign_keys = {"product_id": 1, "product_distribution_center_id": center_id}
    return {**foreign_keys, "created_at": stocked_at, "sold_at": sold_at, "cost": cost}


def test_stock_carries_forward_through_months_without_movements(shop):
    units = [
        make_inventory_item(1, "2026-05-10"),
        make_inventory_item(1, "2026-05-20", "2026-07-01", cost=6),
    ]
    sold_before_stocked = make_inventory_item(1, "2026-08-05", "2026-06-01")
    warehouse = shop(products=[{}], inventory_items=[*units, sold_before_stocked])
    history_df = stock.stock_by_month(
        warehouse.stg_inventory_items, warehouse.stg_products, warehouse.config
    )
    rows = columns(
        history_df, "month_start", "units_sold", "units_on_hand", "stock_at_cost"
    )
    assert [row[1:] for row in rows] == [(0, 2, 10), (0, 2, 10), (1, 1, 4), (1, 1, 4)]


def test_surplus_stock_transfers_to_center_with_earliest_stockout(shop):
    sold = [
        make_inventory_item(center_id, "2026-01-01", "2026-09-01")
        for center_id in (1, 1, 1, 2, 2)
    ]
    on_hand = [
        make_inventory_item(center_id, "2026-01-01") for center_id in (1, 3, 3, 3)
    ]
    warehouse = shop(
        products=[{"cost": 5}],
        distribution_centers=[{}, {}, {}],
        inventory_items=sold + on_hand,
        order_items=[
            make_order_line(1, 1, "2026-09-01", product_id=1, inventory_item_id=item_id)
            for item_id in range(1, 6)
        ],
    )
    lookup_tables = (warehouse.stg_products, warehouse.stg_distribution_centers)
    plan_df = stock.plan_replenishment(
        warehouse.fact_inventory_snapshot, *lookup_tables
    )
    plan_columns = ("units_to_transfer", "units_to_buy", "purchase_cost")
    assert columns(plan_df, "distribution_center_id", *plan_columns) == [
        (1, 1, 1, 5),
        (2, 2, 0, 0),
    ]


def test_inactivity_gap_produces_exit_and_new_entry(shop):
    pages = {"10:00": "home", "10:01": "search", "11:00": "home"}
    events = [
        {"user_id": 1, "created_at": f"2026-01-01 {time}", "event_type": page}
        for time, page in pages.items()
    ]
    transitions = collect_rows(
        visits.page_transitions(shop(web_events=events).page_views)
    )
    assert {tuple(transition.values()) for transition in transitions} == {
        ("entry", "home", 2, None, 100),
        ("home", "other", 1, 60, 50),
        ("home", "exit", 1, None, 50),
        ("other", "exit", 1, None, 100),
    }


def test_distance_uses_shortest_path_across_antimeridian(shop):
    shipment = {
        "shipped_at": "2026-01-01",
        "delivered_at": "2026-01-03",
        "inventory_item_id": 1,
    }
    warehouse = shop(
        shop_users=[{"created_at": "2025-01-01", "latitude": 0.0, "longitude": 170.0}],
        distribution_centers=[{"latitude": 0.0, "longitude": -170.0}],
        inventory_items=[make_inventory_item(1, "2025-01-01")],
        order_items=[make_order_line(1, 1, "2026-01-01", **shipment)],
    )
    location_tables = (warehouse.stg_users, warehouse.stg_distribution_centers)
    bands_df = fulfillment.transit_by_distance(warehouse.lines, *location_tables)
    assert columns(bands_df, "from_km", "median_hours") == [(2000, 48)]
