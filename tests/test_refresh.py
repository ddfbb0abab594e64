"""Test that incremental merges match a full rebuild, even when interrupted or rerun."""

import random
from datetime import date

import pytest

from tallyhouse import AnalysisConfig, Warehouse
from tallyhouse.jobs import build
from tallyhouse.plain_sql import load_statement
from tallyhouse.plans.warehouse import LAYERS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    stopped_at,
    write_export,
)


def read_stored_table(spark, source, target, table):
    return Warehouse(spark, source, target=target).table(table).read()


def test_merging_updated_order_items_matches_full_rebuild(
    spark, awkward_export, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    rng = random.Random(2)
    revisions = [
        {"status": "Cancelled"},
        {"user_id": 2},
        {"order_id": None},
        {"created_at": "2020-02-02"},
        {"sale_price": "7.77"},
    ]
    items_by_id = {row["id"]: row for row in tables["order_items"]}
    before = {
        key: {**row, **rng.choice(revisions + [{}] * 30)}
        for key, row in items_by_id.items()
        if rng.random() < 0.9
    }
    initial_export = write_export(
        tmp_path / "export", **{**tables, "order_items": list(before.values())}
    )
    target = str(tmp_path / "built")
    build.fact_order_items(spark, initial_export, target=target)
    rebuilt = run_sql(awkward_export, load_statement("fact_order_items"))

    def get_expected_action(key):
        if key not in before:
            return "inserted"
        return "unchanged" if before[key] == items_by_id[key] else "updated"

    with stopped_at("fact_order_items"):
        build.fact_order_items_merge(spark, awkward_export, target)
    merged = build.fact_order_items_merge(spark, awkward_export, target)
    expected = {
        row["order_item_id"]: get_expected_action(row["order_item_id"])
        for row in rebuilt
    }
    assert collect_by_key(merged, "order_item_id", "merge_action") == expected

    rerun = build.fact_order_items_merge(spark, awkward_export, target)
    assert {row["merge_action"] for row in collect_rows(rerun)} == {"unchanged"}
    assert_same_rows(
        collect_rows(
            read_stored_table(spark, initial_export, target, "fact_order_items")
        ),
        rebuilt,
    )


def test_late_inventory_and_price_updates_propagate_to_unchanged_order_items(
    spark, tmp_path
):
    sale = {"id": 1, "product_id": 1, "inventory_item_id": 1, "status": "Complete"}
    initial_export = write_export(
        tmp_path / "first",
        order_items=[{**sale, "sale_price": 10, "created_at": "2026-03-01"}],
        products=[{"id": 1, "cost": 4, "retail_price": 10}],
    )
    late_export = write_export(
        tmp_path / "later",
        inventory_items=[{"id": 1, "cost": 9, "created_at": "2026-02-01"}],
        products=[{"id": 1, "cost": 4, "retail_price": 12}],
    )
    target = str(tmp_path / "built")
    assert (
        build.fact_order_items(spark, initial_export, target=target)
        .first()
        .gross_margin
        == 6
    )
    (merged,) = collect_rows(build.fact_order_items_merge(spark, late_export, target))
    assert (merged["gross_margin"], merged["merge_action"]) == (1, "unchanged")
    assert (
        read_stored_table(spark, late_export, target, "fact_order_items")
        .first()
        .discount_amount
        == 2
    )


def test_warehouse_refresh_matches_full_rebuild(spark, awkward_export, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["inventory_items"] = [
        item for item in tables["inventory_items"] if item["id"] % 5
    ]
    tables["products"] = [
        {**product, "retail_price": 77} for product in tables["products"]
    ]
    initial_export = write_export(tmp_path / "export", **tables)
    target = str(tmp_path / "built")
    build.warehouse_build(
        spark, initial_export, config=AnalysisConfig(date(2026, 6, 30)), target=target
    )
    margins = collect_by_key(
        Warehouse(spark, target).fact_order_items, "order_item_id", "gross_margin"
    )

    with stopped_at("marts_tests"):
        build.warehouse_refresh(spark, awkward_export, target)
    items = collect_rows(build.warehouse_refresh(spark, awkward_export, target))
    assert all(
        row["earlier_gross_margin"] == margins.get(row["order_item_id"])
        for row in items
    )
    assert any(
        row["earlier_gross_margin"] not in (None, row["gross_margin"]) for row in items
    )
    assert min(row["recency_days"] or 0 for row in items) == 0

    warehouse = Warehouse(spark, target)
    assert len(items) == warehouse.fact_order_items.count()
    for name in (
        *LAYERS["marts"][1:],
        "marts_tests",
        "rfm_segments",
        "weekly_business_review",
    ):
        assert_same_rows(
            collect_rows(getattr(warehouse, name)),
            run_sql(awkward_export, load_statement(name)),
        )


def test_late_order_resequences_customer_orders_and_skips_unaffected_partitions(
    spark, tmp_path
):
    def make_order_item(key, user, day):
        return {
            "id": key,
            "order_id": key,
            "user_id": user,
            "created_at": day,
            "status": "Shipped",
        }

    initial_items = [
        make_order_item(1, 1, "2026-03-01"),
        make_order_item(2, 2, "2026-04-01"),
    ]
    initial_export = write_export(tmp_path / "first", order_items=initial_items)
    late_export = write_export(
        tmp_path / "late", order_items=[make_order_item(3, 1, "2026-01-01")]
    )
    target = str(tmp_path / "built")
    files_before = set(
        build.fact_order_items(spark, initial_export, target=target).inputFiles()
    )

    merged = build.fact_order_items_merge(spark, late_export, target)
    assert collect_by_key(merged, "order_item_id", "customer_type") == {
        1: "Returning",
        2: "New",
        3: "New",
    }
    (unchanged_file,) = files_before & set(
        read_stored_table(spark, late_export, target, "fact_order_items").inputFiles()
    )
    assert "order_month=2026-04-01" in unchanged_file


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_customer_merge_reports_action_for_each_version(
    spark, request, export, tmp_path
):
    source = request.getfixturevalue(export)
    target = str(tmp_path)
    june_warehouse = Warehouse(spark, source, AnalysisConfig(date(2026, 6, 30)), target)
    versions = collect_rows(june_warehouse.store("dim_customers"))
    before = {(row["user_id"], row["valid_from"]): row for row in versions}

    def get_expected_action(version):
        old = before.get((version["user_id"], version["valid_from"]))
        if old is None:
            return "inserted"
        compared_columns = (
            "segment",
            "valid_to",
            "orders_to_date",
            "net_revenue_to_date",
        )
        return (
            "unchanged"
            if all(old[name] == version[name] for name in compared_columns)
            else "updated"
        )

    refreshed = build.dim_customers_merge(spark, source, target)
    expected = [
        {
            name: version.get(name, get_expected_action(version))
            for name in refreshed.columns
        }
        for version in run_sql(source, load_statement("dim_customers"))
    ]
    assert_same_rows(collect_rows(refreshed), expected)


def test_interrupted_customer_merge_recovers_and_deletes_stale_versions(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=1)

    def add_customer(user, signup_date, *monthly_spend):
        tables["shop_users"].append({"id": user, "created_at": signup_date})
        for month, price in enumerate(monthly_spend, 1):
            key, day = 10 * user + month, f"2020-0{month}-15"
            order = {
                "order_id": key,
                "user_id": user,
                "status": "Complete",
                "sale_price": price,
            }
            tables["order_items"].append({"id": key, "created_at": day, **order})

    # This customer's VIP version is removed once the higher spenders in those months sign up.
    add_customer(5000, "2020-01-01", 1, 1, 5000)
    for user in range(5001, 5021):
        add_customer(user, "2026-08-01", 9000)
    source = write_export(tmp_path / "export", **tables)
    target = str(tmp_path / "built")

    initial_config = AnalysisConfig(date(2025, 2, 14))
    before = collect_rows(
        build.dim_customers(spark, source, config=initial_config, target=target)
    )
    with stopped_at("dim_customers"):
        build.dim_customers_merge(spark, source, target=target)
    build.dim_customers_merge(spark, source, target=target)
    rerun = build.dim_customers_merge(spark, source, target=target)
    assert {row["merge_action"] for row in collect_rows(rerun)} == {"unchanged"}

    after = collect_rows(read_stored_table(spark, source, target, "dim_customers"))
    assert_same_rows(after, run_sql(source, load_statement("dim_customers")))
    assert {row["customer_sk"] for row in before} - {
        row["customer_sk"] for row in after
    }
