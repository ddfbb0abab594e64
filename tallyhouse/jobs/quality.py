"""Data quality jobs that profile the raw tables and validate each layer."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.build import store_tables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import checks
from tallyhouse.quality.marts import check_marts, summarise_marts
from tallyhouse.quality.profile import profile
from tallyhouse.quality.schema import warn_of_drift

_TESTED_TABLES = (
    "stg_order_items",
    "fact_order_items",
    "fact_sessions",
    "dim_products",
    "dim_customers",
)


def raw_schema_verify(spark: SparkSession, folder: str, **options) -> DataFrame:
    """List the columns in all source files and report drift from the declared schemas."""
    wh = Warehouse(spark, folder, **options)
    drift = wh.export_report(
        "schema_drift", wh.schema_drift, "table_name", "column_name"
    )
    warn_of_drift(drift)
    return wh.export_schemas


def raw_profile(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Export the raw tables' sizes, date ranges, categorical values and catalogue statistics."""
    wh = Warehouse(spark, folder, **options)
    return wh.export_report(
        "raw_profile", profile(wh.raw, wh.config), "section", "item"
    )


def data_quality_report(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Run all data quality checks on the raw tables and export the graded report."""
    wh = Warehouse(spark, folder, **options)
    return wh.export_report(
        "data_quality_report", wh.data_quality_report, "report_position"
    )


def dq_referential_integrity(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Count raw rows with orphaned foreign keys."""
    wh = Warehouse(spark, folder, **options)
    return checks.run_checks(checks.REFERENTIAL_INTEGRITY_CHECKS, wh.raw, wh.config)


def dq_unique_keys(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Count duplicate keys and inventory items sold more than once."""
    wh = Warehouse(spark, folder, **options)
    return checks.run_checks(checks.UNIQUENESS_CHECKS, wh.raw, wh.config)


def dq_header_vs_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Count mismatches between order lines and their headers or tracked purchases."""
    wh = Warehouse(spark, folder, **options)
    return checks.run_checks(checks.HEADER_RECONCILIATION_CHECKS, wh.raw, wh.config)


def dq_timestamps(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Count invalid timestamp sequences and future-dated rows."""
    wh = Warehouse(spark, folder, **options)
    return checks.run_checks(checks.TIMESTAMP_CHECKS, wh.raw, wh.config)


def dq_money(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Count implausible prices and costs."""
    wh = Warehouse(spark, folder, **options)
    return checks.run_checks(checks.AMOUNT_CHECKS, wh.raw, wh.config)


def dq_dimension_values(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Count missing, misspelled and drifted values in dimension columns."""
    wh = Warehouse(spark, folder, **options)
    return checks.run_checks(checks.DIMENSION_VALUE_CHECKS, wh.raw, wh.config)


def ship_timing_investigation(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Export where, when and by how much ship timestamps precede order timestamps."""
    wh = Warehouse(spark, folder, **options)
    report = wh.ship_timing_investigation
    return wh.export_report("ship_timing_investigation", report, "section", "item")


def marts_tests(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Test the marts, materialising them first if needed, and export the results."""
    wh = Warehouse(spark, folder, **options)
    store_tables(wh, [name for name in _TESTED_TABLES if not wh.is_stored(name)])
    results = check_marts(*(getattr(wh, name) for name in _TESTED_TABLES))
    return wh.export_report("marts_tests", results, "test_name")


def marts_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Export key customer, discount, funnel and inventory metrics from the marts."""
    wh = Warehouse(spark, folder, **options)
    report = summarise_marts(
        wh.lines_by_customer_type,
        wh.sessions(counted=True),
        wh.dim_customers,
        wh.fact_inventory_snapshot,
    )
    return wh.export_report("marts_summary", report, "section", "item")
