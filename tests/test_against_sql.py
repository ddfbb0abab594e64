"""Check that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from tallyhouse.jobs import all_jobs
from tallyhouse.plain_sql import load_statement
from tests.support import assert_same_rows, collect_rows, run_sql, settings

# Reference queries whose name differs from the job name.
SQL_STATEMENT_BY_JOB = {
    "warehouse_build": "warehouse_row_counts",
    "staging_build": "staging_smoke_test",
    "dashboard_publish": "dashboard_charts",
    "delivery_quantiles_approx": "delivery_quantiles",
    "stream_fact_sessions": "current_sessions",
    "stream_visits": "visits",
    "stream_weekly_trade": "weekly_trade",
    "stream_quality_monitor": "monthly_line_failures",
    "stream_purchase_tieout": "open_purchase_mismatches",
}
TESTED_ELSEWHERE = {
    "attribution_removal_effect",
    "cancellation_risk_model",
    "category_demand_forecast",
    "channel_reach_approx",
    "complete_the_look_recommendations",
    "data_quality_report",
    "dim_customers_merge",
    "fact_order_items_merge",
    "planning_scenarios",
    "raw_schema_verify",
    "repeat_purchase_model",
    "vip_cutoff_approx",
    "warehouse_publish",
    "warehouse_refresh",
}


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name not in TESTED_ELSEWHERE]
)
def test_job_matches_reference_sql(spark, request, name, export):
    export_dir = request.getfixturevalue(export)
    expected = run_sql(export_dir, load_statement(SQL_STATEMENT_BY_JOB.get(name, name)))
    assert expected
    assert_same_rows(collect_rows(all_jobs()[name](spark, export_dir)), expected)


@pytest.mark.parametrize(
    "name",
    [
        "dim_customers_current",
        "rfm_segments",
        "trapped_cash_concentration",
        "cancellation_items",
        "products_bought_together",
        "stream_fact_sessions",
    ],
)
def test_results_are_independent_of_session_config(spark, awkward_export, name):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    with settings(spark, conf_overrides):
        result = collect_rows(all_jobs()[name](spark, awkward_export))
    assert_same_rows(
        result,
        run_sql(awkward_export, load_statement(SQL_STATEMENT_BY_JOB.get(name, name))),
    )
