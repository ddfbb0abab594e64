"""Tests for the warehouse build: stored tables, failure recovery and report consistency."""

import csv
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import AnalysisConfig, Warehouse
from tallyhouse.jobs import all_jobs, build, quality, trading
from tallyhouse.plain_sql import load_statement
from tallyhouse.plans.build import INPUTS
from tallyhouse.plans.warehouse import LAYERS, TABLES, VIEWS
from tallyhouse.sources.tables import Table
from tests.support import (
    add_file,
    assert_same_rows,
    collect_rows,
    run_sql,
    stopped_at,
    write_export,
)

PII_COLUMNS = {"first_name", "last_name", "email", "street_address", "ip_address"}


@pytest.fixture(scope="module")
def built(spark, awkward_export, tmp_path_factory):
    """Build a warehouse, resuming after two injected failures between a table's write and commit."""
    target = str(tmp_path_factory.mktemp("warehouse"))
    for table in ("stg_events", "fact_sessions"):
        with stopped_at(table):
            build.warehouse_build(spark, awkward_export, target=target)
    build.warehouse_build(spark, awkward_export, target=target)
    return target


def list_commits(warehouse_dir):
    return sorted(Path(warehouse_dir).glob("*/*/_commits/*.json"))


def test_resumed_or_repeated_build_commits_each_table_once(
    spark, awkward_export, built
):
    counts = build.warehouse_build(spark, awkward_export, target=built)
    assert len(list_commits(built)) == len(TABLES)
    assert_same_rows(
        collect_rows(counts),
        run_sql(awkward_export, load_statement("warehouse_row_counts")),
    )


@pytest.mark.parametrize("table", LAYERS["raw"])
def test_raw_layer_matches_source(spark, awkward_export, built, table):
    stored_df, source_df = (
        getattr(Warehouse(spark, path), table) for path in (built, awkward_export)
    )
    assert_same_rows(collect_rows(stored_df), collect_rows(source_df))


@pytest.mark.parametrize(
    "name", [*LAYERS["staging"], *LAYERS["marts"][1:], "marts_tests", *VIEWS]
)
def test_stored_tables_and_views_match_reference_sql(
    spark, awkward_export, built, name
):
    Warehouse(spark, built).publish(name)
    assert_same_rows(
        collect_rows(spark.table(name)), run_sql(awkward_export, load_statement(name))
    )


@pytest.mark.parametrize(
    "name", ["ordered_funnel", "sales_by_segment_as_of", "marts_summary"]
)
def test_jobs_run_on_built_warehouse(spark, awkward_export, built, name):
    result = all_jobs()[name](spark, built)
    assert_same_rows(
        collect_rows(result), run_sql(awkward_export, load_statement(name))
    )


@pytest.mark.parametrize("name", ["kpi_scorecard", "margin_drains", "regional_dc_case"])
def test_recent_sales_reports_prune_old_partitions(spark, built, capsys, name):
    all_jobs()[name](spark, built).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*order_month#\d+ >= 202[56]", capsys.readouterr().out
    )


def test_rejects_single_table_merge_into_built_warehouse(spark, awkward_export, built):
    for merge in (build.fact_order_items_merge, build.dim_customers_merge):
        with pytest.raises(ValueError, match="use warehouse_refresh"):
            merge(spark, awkward_export, built)


def test_staging_and_marts_exclude_pii_columns(built):
    files = [
        file
        for layer in ("staging", "marts")
        for file in Path(built, layer).rglob("part-*")
    ]
    assert files
    assert not PII_COLUMNS & {
        name for file in files for name in pq.read_schema(file).names
    }


@pytest.mark.parametrize(
    ("table", "partition", "clustering"),
    [
        ("fact_order_items", "order_month", ["product_id", "user_id"]),
        ("fact_sessions", "session_month", ["channel"]),
    ],
)
def test_facts_are_partitioned_and_clustered(built, table, partition, clustering):
    files = list(Path(built, "marts", table).glob(f"*/{partition}=*/*.parquet"))
    assert len(files) > 50
    for file in files:
        rows = pq.ParquetFile(file).read(clustering).to_pylist()
        keys = [[(value is not None, value) for value in row.values()] for row in rows]
        assert keys == sorted(keys)


def test_warehouse_rejects_mismatched_analysis_date(spark, built):
    with pytest.raises(ValueError, match="was built for"):
        Warehouse(spark, built, AnalysisConfig(date(2025, 1, 1)))


def test_new_analysis_date_rebuilds_tables(spark, tmp_path):
    users = [
        {"id": 1, "created_at": "2024-01-01"},
        {"id": 2, "created_at": "2026-01-01"},
    ]
    source = write_export(tmp_path / "export", shop_users=users)
    target = str(tmp_path / "built")

    def build_as_of(as_of):
        build.warehouse_build(
            spark, source, config=AnalysisConfig(as_of), target=target
        )
        warehouse = Warehouse(spark, target)
        return warehouse.config.as_of, warehouse.dim_customers.count()

    earlier = date(2025, 1, 1)
    later = date(2026, 1, 1)
    assert build_as_of(earlier) == (earlier, 1)
    with stopped_at("dim_customers"):
        build_as_of(later)
    partially_rebuilt = Warehouse(spark, target)
    assert (partially_rebuilt.config.as_of, partially_rebuilt.stg_users.count()) == (
        earlier,
        1,
    )
    assert partially_rebuilt.table("stg_users").read().count() == 2
    assert build_as_of(later) == (later, 2)


def test_new_source_file_rebuilds_only_downstream_tables(spark, tmp_path):
    source = write_export(tmp_path / "export")
    target = str(tmp_path / "built")
    build.warehouse_build(spark, source, target=target)
    initial_commits = set(list_commits(target))
    add_file(source, "shop_users", [{"id": 1, "created_at": "2026-01-01"}])
    build.warehouse_build(spark, source, target=target)
    rebuilt_tables = {
        commit.parents[1].name for commit in set(list_commits(target)) - initial_commits
    }
    assert rebuilt_tables == {
        "shop_users",
        "stg_users",
        "dim_customers",
        *LAYERS["audit"],
    }
    assert Warehouse(spark, target).dim_customers.count() == 1


@pytest.mark.parametrize("name", [name for name in INPUTS if name not in LAYERS["raw"]])
def test_table_reads_exactly_its_declared_inputs(spark, built, monkeypatch, name):
    warehouse = Warehouse(spark, built)
    tables_read = set()
    get_table = warehouse.table
    monkeypatch.setattr(warehouse, "is_stored", lambda table: table != name)
    monkeypatch.setattr(
        warehouse, "table", lambda table: tables_read.add(table) or get_table(table)
    )
    getattr(warehouse, name)
    assert tables_read == set(INPUTS[name])


def test_csv_export_preserves_edge_case_text(spark, awkward_export, tmp_path):
    profile = collect_rows(
        quality.raw_profile(spark, awkward_export, target=str(tmp_path))
    )
    (csv_path,) = tmp_path.glob("reports/raw_profile/*/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        exported = [(row["item"], row["label"]) for row in csv.DictReader(csv_file)]
    assert exported == [(row["item"] or "", row["label"] or "") for row in profile]


def test_dashboard_publish_is_idempotent(spark, built, awkward_export, tmp_path):
    first, second = (
        collect_rows(trading.dashboard_publish(spark, built, target=str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(second, first)
    assert len(list(tmp_path.glob("dashboard/*"))) == 7
    for table in ("kpi_scorecard", "retention_triangle", "new_vs_returning_by_quarter"):
        stored_df = Table(spark, str(tmp_path / "dashboard" / table)).read()
        assert_same_rows(
            collect_rows(stored_df), run_sql(awkward_export, load_statement(table))
        )


def test_recent_weeks_review_starts_with_latest_complete_week(spark, built):
    trading.weekly_business_review(spark, built)
    weeks = [row.week_start for row in spark.table("one_page_review").collect()]
    assert weeks == sorted(weeks, reverse=True)
    assert (weeks[0], weeks[-1]) == (date(2026, 9, 7), date(2026, 6, 22))
