"""Test downstream outputs: catalog tables and views, hashed marts and planning scenarios."""

import csv
import hashlib
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import BusinessSettings, Warehouse
from tallyhouse.jobs import sharing, trading
from tallyhouse.plain_sql import load_statement
from tallyhouse.plans.catalog import publish_to_catalog
from tallyhouse.plans.sharing import shared_table
from tallyhouse.plans.warehouse import LAYERS, VIEWS
from tests.support import assert_same_rows, collect_rows, run_sql, write_export


@pytest.fixture(scope="module")
def publication(spark, awkward_export, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("published"))
    return collect_rows(
        sharing.warehouse_publish(spark, awkward_export, "shop", target=target)
    )


@pytest.mark.parametrize("name", [*LAYERS["marts"][1:], *VIEWS])
def test_published_object_is_queryable_from_new_session(
    spark, awkward_export, publication, name
):
    new_session = spark.newSession()
    expected = run_sql(awkward_export, load_statement(name))
    df = new_session.sql(f"SELECT * FROM shop.{name}")
    # Catalog tables list the partition column last, so reorder before comparing.
    assert_same_rows(
        collect_rows(df if name in VIEWS else df.select(*expected[0])), expected
    )

    object_type = "view" if name in VIEWS else "table"
    assert (new_session.catalog.getTable(f"shop.{name}").tableType == "VIEW") == (
        object_type == "view"
    )
    expected_stats = {}
    for column in expected[0]:
        values = [row[column] for row in expected if row[column] is not None]
        total = sum(values) if values and isinstance(values[0], Decimal) else None
        expected_stats[column] = (
            object_type,
            len(expected),
            len(expected) - len(values),
            total,
        )
    actual_stats = [
        tuple(row.values()) for row in publication if row["object_name"] == name
    ]
    assert {row[1]: row[2:] for row in actual_stats} == expected_stats


def test_republishing_leaves_only_new_rows_at_table_location(spark, tmp_path):
    for version, ids in enumerate([(1, 2), (3,)]):
        source = write_export(
            tmp_path / str(version), products=[{"id": key} for key in ids]
        )
        publish_to_catalog(
            Warehouse(spark, source, target=str(tmp_path / "shop")), "twice"
        )
    details = spark.sql("DESCRIBE EXTENDED twice.dim_products").filter(
        "col_name = 'Location'"
    )
    for df in (
        spark.read.parquet(details.first()[1]),
        spark.table("twice.dim_products"),
    ):
        assert [row.product_id for row in df.collect()] == [3]


def test_publish_does_not_drop_managed_table_with_same_name(spark, empty_export):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.dim_date")
    with pytest.raises(ValueError, match="not an external table"):
        sharing.warehouse_publish(spark, empty_export, "taken")
    assert spark.table("taken.dim_date").count() == 3


def test_hashed_marts_exclude_user_ids_and_salt(spark, tmp_path):
    # The salt is a dummy value for this test.
    salt = "it's a secret"
    date_fields = {"created_at": "2026-01-05"}
    source = write_export(
        tmp_path / "export",
        shop_users=[{"id": 7, **date_fields}],
        order_items=[
            {
                "id": key,
                "order_id": key,
                "user_id": user,
                "status": "Complete",
                **date_fields,
            }
            for key, user in enumerate((7, 8, None))
        ],
        web_events=[{"id": 1, "user_id": 7, "session_id": "s", **date_fields}],
    )
    target = str(tmp_path / "built")
    rows = collect_rows(
        sharing.marts_hashed_customers(spark, source, salt, target=target)
    )
    known_hash, unknown_hash = (
        hashlib.sha256(f"{salt}:{user}".encode()).hexdigest() for user in (7, 8)
    )
    actual = {
        row["customer_hash"]: (row["segment"], row["items"], row["sessions"])
        for row in rows
    }
    assert actual == {
        known_hash: ("At risk", 1, 1),
        unknown_hash: (None, 1, 0),
        None: (None, 1, 0),
    }

    output_files = [file for file in Path(target).rglob("*") if file.is_file()]
    assert not any(salt.encode() in file.read_bytes() for file in output_files)
    schemas = [
        pq.read_schema(file) for file in output_files if file.suffix == ".parquet"
    ]
    assert schemas and not any("user_id" in schema.names for schema in schemas)
    versions = shared_table(
        Warehouse(spark, source, target=target), "dim_customers"
    ).read()
    assert all(
        row.customer_sk == f"{known_hash}:{row.valid_from}"
        for row in versions.collect()
    )


def test_settings_affect_reports_only_in_their_own_scenario(spark, tmp_path):
    def make_order_item(key, day, **overrides):
        defaults = {
            "order_id": key,
            "user_id": 1,
            "product_id": 1,
            "status": "Complete",
        }
        return {"id": key, "created_at": day, "sale_price": 30, **defaults, **overrides}

    source = write_export(
        tmp_path / "export",
        shop_users=[{"id": 1, "country": "Germany", "created_at": "2025-01-01"}],
        products=[{"id": key, "category": "Hats", "cost": 10} for key in (1, 2)],
        inventory_items=[
            {"id": key, "product_id": key, "cost": cost, "created_at": "2025-01-01"}
            for key, cost in ((1, 75), (2, 25))
        ],
        order_items=[
            make_order_item(1, "2025-03-01 12:00", shipped_at="2025-03-01 11:30"),
            *(make_order_item(key, "2026-03-01") for key in range(2, 6)),
        ],
    )
    lean_settings = BusinessSettings(
        holding_rate=0.1, acquisition_share=0.5, region="Europe"
    )
    lean_settings = replace(
        lean_settings, clearance_lines=1, calendar_offsets=True, strict_timing=True
    )
    scenarios = {"as is": BusinessSettings(), "lean": lean_settings}
    result = trading.planning_scenarios(spark, source, scenarios, target=str(tmp_path))
    values = {tuple(row.values())[:3]: row["value"] for row in collect_rows(result)}

    expected = {
        ("stock_by_category", "Hats"): (25, 10),
        ("value_curve_summary", "0"): (14, 10),
        ("regional_dc_case", "Asia Pacific"): (0, None),
        ("regional_dc_case", "Europe"): (None, 1),
        ("clearance_list", "1"): (75, 75),
        ("clearance_list", "2"): (100, None),
        ("category_performance", str(date(2026, 3, 1))): (0, 30),
        ("ship_timing_investigation", "all"): (0, 1),
    }
    assert {
        key: tuple(values.get((scenario, *key)) for scenario in scenarios)
        for key in expected
    } == expected
    assert len(list(tmp_path.glob("reports/scenarios/lean/*/*/*.csv"))) == 7
    (file,) = tmp_path.glob("reports/scenarios/lean/settings/*/*.csv")
    (settings,) = csv.DictReader(file.read_text().splitlines())
    assert (settings["holding_rate"], settings["region"]) == ("0.1", "Europe")
