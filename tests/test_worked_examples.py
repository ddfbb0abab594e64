"""Test reports on small datasets against hand-calculated expected values."""

from datetime import date, timedelta
from itertools import count

import pytest

from tallyhouse import AnalysisConfig
from tallyhouse.analyses.rfm import SCORE_LABELS
from tallyhouse.functions import named
from tallyhouse.jobs import all_jobs
from tallyhouse.sources.export import ALL_SCHEMAS
from tests.support import parse_utc, create_df, collect_rows, write_export

LONG_AGO = "2019-01-01"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that assigns input keys from 1 and returns selected columns as sorted rows."""
    export_ids = count()

    def run_job(job_name, columns, **tables):
        keyed_tables = {
            name: [
                {next(iter(ALL_SCHEMAS[name])): key, **row}
                for key, row in enumerate(rows, 1)
            ]
            for name, rows in tables.items()
        }
        result_df = all_jobs()[job_name](
            spark, write_export(tmp_path / str(next(export_ids)), **keyed_tables)
        )
        column_names = columns.split(", ")
        return [
            tuple(row.values())
            for row in collect_rows(
                result_df.select(column_names).orderBy(column_names)
            )
        ]

    return run_job


def days_ago(days):
    return str(AnalysisConfig().as_of - timedelta(days=days))


def make_order_line(
    user, order, day, status="Complete", price=10, product=1, **overrides
):
    foreign_keys = {"user_id": user, "order_id": order, "product_id": product}
    return {
        **foreign_keys,
        "created_at": day,
        "status": status,
        "sale_price": price,
        **overrides,
    }


def view(session_id, created_at, event_type="home", user=None, **overrides):
    return {
        "session_id": session_id,
        "created_at": created_at,
        "event_type": event_type,
        "user_id": user,
        **overrides,
    }


def make_users(num_users, **overrides):
    return [{"created_at": LONG_AGO, **overrides}] * num_users


def test_each_rfm_rule_assigns_segment_and_priority(spark):
    expected = {
        "444": ("Champions", 2),
        "344": ("Loyal", 4),
        "533": ("Loyal", 4),
        "425": ("Promising newcomers", 5),
        "244": ("Cannot lose them", 1),
        "243": ("At risk", 3),
        "235": ("At risk", 3),
        "325": ("Needs attention", 6),
        "352": ("Needs attention", 6),
        "223": ("Hibernating", 7),
        "222": ("Lost", 8),
        "532": ("Lost", 8),
    }
    scores_df = create_df(
        spark, "r_score, f_score, m_score", [tuple(map(int, cell)) for cell in expected]
    )
    rows = scores_df.select(*named(**SCORE_LABELS)).collect()
    assert {
        row.rfm_cell: (row.rfm_segment, row.campaign_priority) for row in rows
    } == expected


def test_second_purchase_nudges_target_only_single_order_customers(run):
    lines = [
        make_order_line(user, user, days_ago(days))
        for user, days in enumerate((29, 30, 60, 61), 1)
    ]
    lines += [
        make_order_line(5, 5, days_ago(40)),
        make_order_line(5, 50, days_ago(5), "Returned"),
    ]
    lines += [
        make_order_line(6, 6, days_ago(40)),
        make_order_line(6, 60, days_ago(5), "Cancelled"),
    ]
    lines += [make_order_line(7, 7, days_ago(45), "Returned")]
    columns = "user_id, days_since_first_order, first_order_value"
    actual = run(
        "second_purchase_nudges", columns, shop_users=make_users(7), order_items=lines
    )
    assert actual == [(2, 30, 10), (3, 60, 10), (6, 40, 10), (7, 45, 0)]


def test_attribution_includes_touches_through_end_of_first_purchase_day(run):
    touch_times = {
        "Email": "2026-01-01 08:00",
        "Organic": "2026-01-03 08:00",
        "Adwords": "2026-01-05 23:59:59",
        "YouTube": "2026-01-06 00:00",
    }
    actual = run(
        "attribution_by_customer",
        "first_touch_channel, last_touch_channel, signup_channel, sessions_before_purchase",
        shop_users=make_users(1, traffic_source="Facebook"),
        order_items=[
            make_order_line(1, 1, "2026-01-02", "Cancelled"),
            make_order_line(1, 2, "2026-01-05 09:00"),
        ],
        web_events=[
            view(source, ts, user=1, traffic_source=source)
            for source, ts in touch_times.items()
        ],
    )
    assert actual == [("Email", "Paid Search", "Paid Social", 3)]


def test_retention_and_value_curve_for_single_cohort(run):
    lines = [
        make_order_line(1, 1, "2026-06-30 23:59:59"),
        make_order_line(2, 2, "2026-06-01", price=30),
    ]
    lines += [
        make_order_line(1, 3, "2026-08-31", price=20),
        make_order_line(2, 4, "2026-07-01", "Returned"),
    ]
    lines += [make_order_line(2, 5, "2026-09-01")]
    tables = {"order_items": lines, "products": [{"cost": 5}]}
    columns = (
        "months_since_first_purchase, retention_pct, cumulative_revenue_per_customer"
    )
    assert run("cohort_retention", columns, **tables) == [(0, 100, 20), (2, 50, 30)]
    columns = (
        "months_since_first_purchase, median_cumulative_margin, max_affordable_cac"
    )
    # The two buyers' cumulative margins are 5 and 25 initially, then 20 and 25 from the third month.
    expected = [(0, 5, 0.7 * 15), (1, 5, 0.7 * 15), (2, 20, 0.7 * 22.5)]
    assert run("value_curve_summary", columns, **tables) == expected


def test_scorecard_and_quarterly_review_use_complete_weeks(run):
    days = (
        "2026-03-29 23:59:59",
        "2026-03-30",
        "2026-06-22",
        "2026-09-13 23:59:59",
        "2026-09-14",
    )
    buyers = (1, 2, 1, 3, 4)
    prices = (1000, 20, 30, 10, 1000)
    lines = [
        make_order_line(*row[:3], price=row[3])
        for row in zip(buyers, count(), days, prices)
    ]
    tables = {"order_items": lines, "products": [{"cost": 4}]}
    assert run("kpi_scorecard", "metric, current_value, previous_value", **tables) == [
        ("margin_pct", 80, 80),
        ("net_revenue", 40, 20),
        ("orders", 2, 1),
        ("returning_share_pct", 75, 0),
    ]
    assert run("quarterly_review", "quarter_start, net_revenue", **tables) == [
        (date(2026, 1, 1), 1020),
        (date(2026, 4, 1), 30),
        (date(2026, 7, 1), 10),
    ]


def test_clearance_list_recommends_each_action(run):
    def make_unit(product, cost, age_days, **overrides):
        foreign_keys = {"product_id": product, "product_distribution_center_id": 1}
        return {
            **foreign_keys,
            "cost": cost,
            "created_at": days_ago(age_days),
            **overrides,
        }

    sold = [
        make_unit(product, 1, 900, sold_at=days_ago(89)) for product in (2, 3, 4, 5)
    ]
    on_hand = [make_unit(1, 40, 10), make_unit(2, 30, 731), make_unit(3, 21, 730)]
    on_hand += [make_unit(4, 3, 10)] * 3 + [make_unit(5, 99, 10)] * 2
    lines = [
        make_order_line(
            1, product, days_ago(days), product=product, inventory_item_id=product - 1
        )
        for product, days in ((3, 90), (4, 89), (5, 89))
    ]
    columns = (
        "clearance_rank, product_id, cumulative_pct_of_trapped_cash, recommended_action"
    )
    tables = {
        "products": [{}] * 5,
        "inventory_items": sold + on_hand,
        "order_items": lines,
    }
    assert run("clearance_list", columns, **tables) == [
        (1, 1, 40, "Write off"),
        (2, 2, 70, "Deep clearance"),
        (3, 3, 91, "Markdown"),
        (4, 4, 100, "Slow markdown"),
    ]


def test_support_confidence_and_lift_for_category_pair(run):
    baskets = [(1, 1, 2), (1,), (3,), (3,)]
    lines = [
        make_order_line(1, order, LONG_AGO, product=product)
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    pairs = run(
        "basket_pairs",
        "category_a, category_b, support_pct, confidence_a_to_b_pct, lift",
        products=[{"category": name} for name in ("Hats", "Shoes", "Ties")],
        order_items=[*lines, make_order_line(1, 1, LONG_AGO, "Returned", product=3)],
    )
    assert pairs == [("Hats", "Shoes", 25, 50, 2)]


def test_return_and_cancellation_metrics(run):
    orders = [
        ["Cancelled"] * 3,
        ["Cancelled", "Complete"],
        ["Returned", "Complete"],
        ["Shipped"],
    ]
    lines = [
        make_order_line(1, order, LONG_AGO, status)
        for order, statuses in enumerate(orders)
        for status in statuses
    ]
    tables = {"order_items": lines, "products": [{"cost": 4}]}
    columns = "return_rate_pct, margin_lost_to_return, revenue_lost_to_cancellation"
    assert run("returns_by_product", columns, **tables) == [(25, 6, 40)]
    assert run("cancellation_scope", "revenue_lost, orders", **tables) == [
        (0, 2),
        (10, 1),
        (30, 1),
    ]
    columns = "cut, value, cancellation_rate_pct, points_vs_average"
    breakdowns = run("cancellation_cuts", columns, **tables)
    by_position = [row[1:] for row in breakdowns if row[0] == "order_position"]
    assert by_position == [("1", 100, 50), ("2", 50, 0), ("3+", 0, -50)]


def test_delivery_time_percentiles_by_region(run):
    shipped_at = parse_utc("2026-01-01")
    lines = [
        make_order_line(
            1,
            hours,
            shipped_at,
            shipped_at=shipped_at,
            delivered_at=shipped_at + timedelta(hours=hours + 0.9),
        )
        for hours in (-5, *range(1, 11))
    ]
    columns = (
        "region, items_sold, median_hours_ship_to_delivery, p90_hours_ship_to_delivery"
    )
    tables = {"shop_users": make_users(1, country="Japan"), "order_items": lines}
    assert run("fulfillment_by_region", columns, **tables) == [
        ("Asia Pacific", 11, 5, 9)
    ]


def test_each_timestamp_check_counts_only_its_own_violations(run):
    first_day, second_day = "2026-01-01", "2026-01-02"
    invalid_lines = {
        "shipped_before_ordered": make_order_line(
            1, 1, second_day, shipped_at=first_day
        ),
        "delivered_before_shipped": make_order_line(
            1, 1, first_day, shipped_at=second_day, delivered_at=first_day
        ),
        "returned_without_date": make_order_line(1, 1, first_day, "Returned"),
        "return_date_without_status": make_order_line(
            1, 1, first_day, returned_at=second_day
        ),
        "cancelled_but_shipped": make_order_line(
            1, 1, first_day, "Cancelled", shipped_at=first_day
        ),
        "future_items": make_order_line(1, 1, "2026-09-17 23:59:59.000001"),
    }
    expected = dict(zip(invalid_lines, count(1)))
    lines = [row for name, row in invalid_lines.items() for _ in range(expected[name])]
    tables = {"order_items": lines, "order_headers": [{}]}
    checks = run("dq_timestamps", "check_name, failing_rows", **tables)
    assert {
        name: failure_count for name, failure_count in checks if failure_count
    } == expected


def test_cart_is_attributed_to_last_viewed_product(run):
    pages = [
        ("a", "cart", None),
        ("a", "product", "/product/1?from=home"),
        ("a", "cart", None),
        ("a", "cart", None),
        ("b", "product", "/product/1"),
        ("b", "product", "/product/02"),
        ("b", "cart", None),
        (None, "product", "/product/2"),
        (None, "cart", None),
    ]
    events = [view(session, LONG_AGO, page, uri=uri) for session, page, uri in pages]
    columns = "product_id, views, viewing_sessions, carting_sessions, cart_rate_pct"
    actual = run("product_interest", columns, products=[{}] * 3, web_events=events)
    assert actual == [(1, 2, 2, 1, 50), (2, 1, 0, 0, None), (3, 0, 0, 0, None)]


def test_abandoned_cart_is_matched_to_next_sale(run):
    cart_times = {
        "a": "2026-01-01 08:30",
        "b": "2026-01-02 10:00",
        "c": "2026-01-02 10:00:01",
    }
    events = [view(session, ts, "cart", user=1) for session, ts in cart_times.items()]
    events += [
        view("a", "2026-01-01 07:00", "cart"),
        view("nobody's", LONG_AGO, "cart"),
    ]
    events += [view("bought", LONG_AGO, page, user=1) for page in ("cart", "purchase")]
    lines = [make_order_line(1, 7, "2026-01-01 09:00", "Returned")]
    lines += [make_order_line(1, order, cart_times["b"]) for order in (9, 8)]
    columns = "session_id, bought_later, next_order_id, hours_to_next_order"
    actual = run("cart_recovery", columns, web_events=events, order_items=lines)
    assert actual == [("a", True, 9, 25), ("b", True, 9, 0), ("c", False, None, None)]


def test_channel_payback_compares_cac_to_ceilings_and_finds_payback_month(run):
    # Each buyer generates a margin of 10 in month 0 and 10 in month 2, so the CAC ceilings are 7 and 14.
    spend_by_month = {1: 7, 2: 14, 3: 21}
    lines = [
        make_order_line(month, month + offset, f"2024-0{month + offset}-15")
        for month in spend_by_month
        for offset in (0, 2)
    ]
    charges = [
        {"charged_at": f"2024-0{month}-01", "traffic_source": source, "amount": amount}
        for month, spend in {**spend_by_month, 4: 3}.items()
        for source, amount in (("Search", spend + 1), ("Adwords", -1))
    ]
    actual = run(
        "channel_payback",
        "cohort_month, channel, cost_per_customer, cost_per_customer_to_date, verdict, "
        "payback_month",
        shop_users=make_users(3, traffic_source="Search"),
        products=[{"cost": 0}],
        order_items=lines,
        web_events=[view(str(user), LONG_AGO, user=user) for user in spend_by_month],
        marketing_spend=charges,
    )
    assert [row[1:] for row in actual] == [
        ("Paid Search", 7, 7, "First order", 0),
        ("Paid Search", 14, 10.5, "Twelve months", 2),
        ("Paid Search", 21, 14, "Over ceiling", None),
        ("Paid Search", None, 15, None, None),
    ]
