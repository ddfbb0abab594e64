"""Test that jobs return empty tables and zero counts, rather than fail, on an empty export."""

import pytest

from tallyhouse.jobs import all_jobs
from tests.support import collect_rows

# Expected row counts for jobs with fixed-size output.
EMPTY_EXPORT_ROW_COUNTS = {
    "warehouse_build": 21,
    "raw_load": 7,
    "raw_schema_verify": 73,
    "raw_profile": 26,
    "staging_build": 21,
    "data_quality_report": 36,
    "dq_referential_integrity": 6,
    "dq_unique_keys": 6,
    "dq_header_vs_lines": 3,
    "dq_timestamps": 10,
    "dq_money": 5,
    "dq_dimension_values": 6,
    "marts_tests": 11,
    "marts_summary": 11,
    "kpi_scorecard": 4,
    "margin_drains": 4,
    "daily_trade": 2817,
    "funnel_reach": 10,
    "regional_dc_case": 1,
    "planning_scenarios": 2,
    "warehouse_publish": 360,
}
# Maps each job that updates existing output to the job that performs the initial load.
OUTPUT_TABLE_BY_JOB = {
    "fact_order_items_merge": "fact_order_items",
    "dim_customers_merge": "dim_customers",
    "warehouse_refresh": "warehouse_build",
}


@pytest.mark.parametrize("name", all_jobs())
def test_job_runs_on_empty_tables(spark, empty_export, tmp_path, name):
    if name in OUTPUT_TABLE_BY_JOB:
        all_jobs()[OUTPUT_TABLE_BY_JOB[name]](spark, empty_export, target=str(tmp_path))
    result_df = all_jobs()[name](spark, empty_export, target=str(tmp_path))
    assert len(collect_rows(result_df)) == EMPTY_EXPORT_ROW_COUNTS.get(name, 0)
