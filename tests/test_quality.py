"""Test that the data quality checks detect invalid data as well as pass on valid data."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import Warehouse
from tallyhouse.jobs import quality
from tallyhouse.plain_sql import load_statement
from tallyhouse.quality.marts import check_history, check_marts
from tallyhouse.sources import footers
from tallyhouse.sources.export import SCHEMAS
from tests.support import (
    add_file,
    assert_same_rows,
    collect_by_key,
    create_df,
    collect_rows,
    run_sql,
    write_export,
)


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_report_ranks_and_exports_every_check(spark, request, tmp_path, export):
    source = request.getfixturevalue(export)
    report = quality.data_quality_report(spark, source, target=str(tmp_path))
    expected = run_sql(source, load_statement("ranked_quality_checks"))
    assert_same_rows(collect_rows(report.drop("note")), expected)

    (file,) = tmp_path.glob("reports/data_quality_report/*/*.csv")
    exported = list(csv.DictReader(file.read_text().splitlines()))
    assert [int(row["report_position"]) for row in exported] == list(range(1, 37))
    assert all(row["note"] for row in exported)


def test_declared_schemas_match_sample_export(spark, sample_export):
    report = collect_rows(quality.raw_schema_verify(spark, sample_export))
    assert [
        (row["table_name"], row["column_name"], row["data_type"]) for row in report
    ] == [
        (table, *column)
        for table, columns in SCHEMAS.items()
        for column in columns.items()
    ]
    assert all(row["matches_declared"] and row["is_nullable"] for row in report)


def test_reports_schema_drift(spark, tmp_path, caplog):
    source = write_export(tmp_path / "an export")
    drifted = [
        pa.field("id", pa.int64(), False),
        ("latitude", pa.string()),
        ("zone", pa.int32()),
    ]
    file = f"{source}/distribution_centers.parquet/0000.parquet"
    pq.write_table(pa.schema(drifted).empty_table(), file)

    report = quality.raw_schema_verify(spark, source).filter(
        "table_name = 'distribution_centers'"
    )
    summary = "id:bigint, latitude:string, zone:int"
    assert [tuple(row.values())[1:] for row in collect_rows(report)] == [
        (1, "id", "bigint", False, True, summary),
        (2, "latitude", "string", True, False, summary),
        (3, "zone", "int", True, False, summary),
    ]
    assert "distribution_centers lacks declared columns: longitude, name" in caplog.text


@pytest.mark.parametrize(
    ("odd_file", "arrow_can_open"), [(0, True), (1, False), (2, True)]
)
def test_detects_schema_drift_in_any_file(
    spark, tmp_path, monkeypatch, odd_file, arrow_can_open
):
    monkeypatch.setattr(footers, "_arrow_can_open", lambda _: arrow_can_open)
    source = write_export(tmp_path / "an export")
    for _ in range(2):
        add_file(source, "order_items", [])
    file = f"{source}/order_items.parquet/000{odd_file}.parquet"
    original = pq.read_table(file)
    drifted = original.rename_columns({"sale_price": "price"})
    drifted = drifted.set_column(2, "user_id", original["status"])
    pq.write_table(
        drifted, file, use_deprecated_int96_timestamps=True, store_schema=False
    )

    warehouse = Warehouse(spark, source)
    drift = collect_rows(warehouse.schema_drift.orderBy("column_name"))
    assert [(row["column_name"], row["problem"], row["files"]) for row in drift] == [
        ("price", "undeclared", 1),
        ("sale_price", "missing", 1),
        ("user_id", "retyped", 1),
    ]
    assert all(row["example_file"].endswith(f"000{odd_file}.parquet") for row in drift)
    mismatches = warehouse.export_schemas.filter("NOT matches_declared")
    assert collect_by_key(mismatches, "ordinal_position", "column_name") == {
        12: "user_id",
        13: "price",
    }


@pytest.fixture
def damaged_customers(spark):
    versions = [
        (10, 1, "2026-01-01", "2026-02-28", False),
        (10, 1, "2026-02-01", "9999-12-31", True),
        (20, 2, "2026-01-01", "2026-01-31", True),
        (21, 2, "2026-03-01", "9999-12-31", True),
        (30, 3, "2026-01-01", "2026-01-31", False),
    ]
    return create_df(
        spark, "customer_sk, user_id, opens, closes, is_current", versions
    ).selectExpr("*", "date(opens) AS valid_from", "date(closes) AS valid_to")


def test_each_mart_check_reports_its_violations(spark, damaged_customers):
    sales = [
        (1, 1, 1, 10),
        (1, 1, 1, 10),
        (2, None, 3, 5),
        (3, 9, None, None),
        (4, 1, 8, 0),
    ]
    results = check_marts(
        staged_lines=create_df(spark, "net_revenue", [(10,), (5,)]),
        sales=create_df(
            spark, "order_item_id, product_id, user_id, net_revenue", sales
        ),
        sessions=create_df(spark, "session_id", [("a",)] * 3),
        products=create_df(spark, "product_id", [(1,)] * 4),
        customers=damaged_customers,
    )
    assert collect_by_key(results.filter("NOT passed"), "test_name", "value") == {
        "duplicate_order_item_id": 1,
        "duplicate_session_id": 2,
        "duplicate_product_id": 3,
        "duplicate_customer_sk": 1,
        "multiple_current_rows": 1,
        "overlapping_spells": 1,
        "gaps_between_spells": 2,
        "net_revenue_difference": 10,
        "item_count_difference": 3,
        "items_without_product": 2,
        "items_without_customer": 3,
    }


def test_detects_customer_without_current_version(damaged_customers):
    results = check_history(damaged_customers, require_current=True)
    assert collect_by_key(results, "test_name", "value")["no_current_row"] == 1
