"""Test the query plan properties that let the jobs scale to large, skewed data."""

import re
from datetime import timedelta

import pytest

from tallyhouse import Warehouse, session
from tallyhouse.jobs import trading
from tallyhouse.operators import joins
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n_per_group
from tests.support import (
    assert_same_rows,
    parse_utc,
    collect_rows,
    settings,
    workload,
    write_export,
)

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return run_and_explain


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, final_plan, hot_key):
    facts = spark.range(150_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "xxhash64(id) AS amount"
    )
    rates = (
        spark.range(1000).selectExpr("id AS key", "id AS rate").dropDuplicates(["key"])
    )
    joined = lookup_join(facts, rates, "key").selectExpr(
        "key", "amount ^ rate AS value"
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert "skew=true" in final_plan(
            joined.groupBy("key").max("value").groupBy().max()
        )


def test_top_n_limits_groups_before_shuffle(spark, final_plan):
    df = spark.range(1000).selectExpr("id % 2 AS owner", "id")
    assert re.search(
        r"row_number\(\), 5, Partial", final_plan(top_n_per_group(df, "owner", "id", 5))
    )


def test_report_scans_only_required_tables_and_columns(spark, tiny_export, final_plan):
    plan = final_plan(Warehouse(spark, tiny_export).cohort_retention)
    assert "Join" not in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "id:bigint,user_id:bigint,status:string,created_at:timestamp,sale_price:decimal(12,2)"
    }
    assert (
        "LessThanOrEqual(created_at" in plan
        and "Not(EqualTo(status,Cancelled))" in plan
    )


def test_fact_sessions_prunes_uri_and_ip_address_columns(
    spark, tiny_export, final_plan
):
    plan = final_plan(Warehouse(spark, tiny_export).fact_sessions)
    (read_schema,) = set(re.findall("ReadSchema.*", plan))
    assert "uri" not in read_schema and "ip_address" not in read_schema


def test_lookback_filters_are_pushed_down(spark, tiny_export, final_plan):
    reports_by_start_date = {
        "2026-03-30": trading.kpi_scorecard(spark, tiny_export),
        "2025-09-18": trading.margin_drains(spark, tiny_export),
        "2026-06-20": Warehouse(spark, tiny_export).fact_inventory_snapshot,
    }
    with settings(spark, {"spark.sql.datetime.java8API.enabled": "true"}):
        for start_date, report in reports_by_start_date.items():
            assert f"GreaterThanOrEqual(created_at,{start_date}T00:00" in final_plan(
                report
            )


def test_inventory_snapshot_prunes_old_staging_partitions(
    spark, tiny_export, final_plan
):
    warehouse = Warehouse(spark, tiny_export)
    warehouse.store("stg_order_items")
    plan = final_plan(warehouse.fact_inventory_snapshot)
    assert re.search(r"PartitionFilters: .*order_month#\d+ >= 2026-06-01", plan)


def test_staged_events_allow_predicate_pushdown_and_column_pruning(
    spark, tiny_export, final_plan
):
    purchases = Warehouse(spark, tiny_export).stg_events.filter(
        "event_type = 'purchase'"
    )
    plan = final_plan(purchases.select("event_id"))
    (read_schema,) = set(re.findall("ReadSchema.*", plan))
    assert "EqualTo(event_type,purchase)" in plan and "uri" not in read_schema


def test_month_filter_prunes_stored_fact_partitions(spark, tiny_export, final_plan):
    fact = Warehouse(spark, tiny_export).store("fact_order_items")
    plan = final_plan(fact.filter("order_month = DATE '2025-12-01'"))
    assert re.search(r"PartitionFilters: .*order_month#\d+ = 2025-12-01", plan)


def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "rows").write_bytes(bytes(5000))
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    with settings(spark, {session.SHUFFLE_PARTITIONS: "3"}):
        session.tune_shuffle_partitions(spark, str(tmp_path))
        assert spark.conf.get(session.SHUFFLE_PARTITIONS) == "3"
        spark.conf.unset(session.SHUFFLE_PARTITIONS)
        session.tune_shuffle_partitions(spark, str(tmp_path))
        assert spark.conf.get(session.SHUFFLE_PARTITIONS) == "500"


def test_market_join_is_eliminated_when_unused(spark, tiny_export, final_plan):
    assert "Join" not in final_plan(
        Warehouse(spark, tiny_export).stg_users.drop("market")
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10, "BroadcastHashJoin"), (9, "skew=true")]
)
def test_materialized_table_is_broadcast_only_within_row_limit(
    spark, final_plan, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    facts = spark.range(50_000, numPartitions=8).selectExpr(
        "id div 49999 AS key", "xxhash64(id)"
    )
    rates = joins.materialize_for_join(
        spark.range(10).selectExpr("id AS key", "id AS rate")
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert strategy in final_plan(lookup_join(facts, rates, "key"))


@pytest.mark.parametrize(
    ("source", "table"),
    [
        ("stg_events", "fact_sessions"),
        ("inventory_items", "stg_inventory_items"),
        ("order_headers", "stg_orders"),
    ],
)
def test_stored_input_reduces_shuffle_without_changing_results(
    spark, tmp_path, source, table
):
    def make_ts(n):
        return parse_utc("2025-01-01") + timedelta(microseconds=n**5 % 10**13)

    ids = [*range(8000), *range(10)]
    export = write_export(
        tmp_path,
        web_events=[
            {"id": n, "session_id": f"s{n // 4}", "created_at": make_ts(n)} for n in ids
        ],
        inventory_items=[
            {"id": n, "created_at": make_ts(n), "sold_at": make_ts(-n)} for n in ids
        ],
        order_headers=[
            {"order_id": n, "created_at": make_ts(n), "shipped_at": make_ts(-n)}
            for n in ids
        ],
    )
    warehouse = Warehouse(spark, export)
    warehouse.store(source)
    with workload(spark) as export_metrics:
        expected = collect_rows(getattr(Warehouse(spark, export), table))
    with workload(spark) as stored_metrics:
        assert_same_rows(collect_rows(getattr(warehouse, table)), expected)
    assert 0 < stored_metrics["bytes_shuffled"] < 0.7 * export_metrics["bytes_shuffled"]
