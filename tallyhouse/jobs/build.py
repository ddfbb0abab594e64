"""Jobs that load, stage and write the warehouse tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts import refresh
from tallyhouse.plans.build import build, compare_refreshed_lines, store_tables
from tallyhouse.plans.warehouse import LAYERS, Warehouse, get_last_build_commits
from tallyhouse.quality.marts import check_history
from tallyhouse.quality.profile import summarise_load
from tallyhouse.quality.smoke import SMOKE_TEST_TABLES, smoke_test

log = logging.getLogger(__name__)


def warehouse_build(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Build and test all layers from an export, or resume a build, and return row counts."""
    return build(Warehouse(spark, folder, **options))


def warehouse_refresh(
    spark: SparkSession, folder: str, target: str, **options
) -> DataFrame:
    """Refresh all tables in the target warehouse together from a newer export and analysis date."""
    if not get_last_build_commits(spark, target):
        raise ValueError(f"There is no built warehouse under {target} to refresh")
    previous_warehouse = Warehouse(spark, target)
    build(Warehouse(spark, folder, target=target, **options))
    return compare_refreshed_lines(previous_warehouse, Warehouse(spark, target))


def raw_load(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Load the export unchanged into the raw layer and report each table's size and date range."""
    warehouse = Warehouse(spark, folder, **options)
    store_tables(warehouse, LAYERS["raw"])
    return summarise_load(warehouse.raw)


def staging_build(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Write the staging layer and its settings, then export a smoke test report."""
    warehouse = Warehouse(spark, folder, **options)
    store_tables(warehouse, [*LAYERS["settings"], *LAYERS["staging"]])
    report = smoke_test({name: getattr(warehouse, name) for name in SMOKE_TEST_TABLES})
    return warehouse.export_report("staging_smoke_test", report, "section", "item")


def stg_users(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return customers with cleaned country, market, region and channel, excluding PII."""
    return Warehouse(spark, folder, **options).stg_users


def stg_products(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return products with cleaned labels, list margins and data quality flags."""
    return Warehouse(spark, folder, **options).stg_products


def stg_orders(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return all order header versions up to the analysis date."""
    return Warehouse(spark, folder, **options).stg_orders


def stg_inventory_items(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return inventory items with their cost, age and on-hand status."""
    return Warehouse(spark, folder, **options).stg_inventory_items


def stg_order_items(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return order lines with the standard revenue, margin and fulfilment time measures."""
    return Warehouse(spark, folder, **options).stg_order_items


def stg_events(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return page views with their funnel step and channel, excluding IP addresses."""
    return Warehouse(spark, folder, **options).stg_events


def dim_products(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Write the product dimension, with price bands and assigned distribution centers."""
    return Warehouse(spark, folder, **options).store("dim_products")


def dim_distribution_centers(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Write the distribution center dimension, with each center's stock on hand."""
    return Warehouse(spark, folder, **options).store("dim_distribution_centers")


def dim_customers(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Write the SCD Type 2 customer dimension, with one row per lifecycle segment interval."""
    return Warehouse(spark, folder, **options).store("dim_customers")


def dim_customers_current(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish each customer's current segment and value, for lookups that do not need history."""
    return Warehouse(spark, folder, **options).publish("dim_customers_current")


def fact_order_items(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Write the sales fact table, partitioned by month and clustered by product and customer."""
    return Warehouse(spark, folder, **options).store("fact_order_items")


def fact_sessions(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Write the session fact table, partitioned by month and clustered by channel."""
    return Warehouse(spark, folder, **options).store("fact_sessions")


def fact_inventory_snapshot(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Write a snapshot of inventory and recent demand by product and distribution center."""
    return Warehouse(spark, folder, **options).store("fact_inventory_snapshot")


def fact_order_items_merge(
    spark: SparkSession, folder: str, target: str, **options
) -> DataFrame:
    """Merge an export's order lines into a standalone sales fact table in the target folder."""
    warehouse = _single_table_warehouse(spark, folder, target, **options)
    merged = refresh.merge_order_lines(
        warehouse.table("fact_order_items"),
        warehouse.order_items,
        warehouse.stg_inventory_items,
        warehouse.stg_products,
        warehouse.config,
    )
    return merged.select(
        "order_item_id",
        "order_id",
        "user_id",
        "order_date",
        "item_status",
        "customer_order_seq",
        "customer_type",
        "net_revenue",
        "gross_margin",
        "revenue_lost_to_return",
        "shipped_at",
        "delivered_at",
        "returned_at",
        "hours_ship_to_delivery",
        "merge_action",
    )


def dim_customers_merge(
    spark: SparkSession, folder: str, target: str, **options
) -> DataFrame:
    """Update a standalone customer dimension in the target folder to the analysis date."""
    warehouse = _single_table_warehouse(spark, folder, target, **options)
    dimension = warehouse.table("dim_customers")
    merged = refresh.merge_customer_dimension(dimension, warehouse.dim_customers)
    for test in (
        check_history(dimension.read(), require_current=True)
        .filter("NOT passed")
        .collect()
    ):
        log.error(
            "The refreshed customer dimension fails %s: %s", test.test_name, test.value
        )
    return merged.select(
        "user_id",
        "segment",
        "valid_from",
        "valid_to",
        "is_current",
        "market",
        "orders_to_date",
        "net_revenue_to_date",
        "last_order_date",
        "merge_action",
    )


def _single_table_warehouse(
    spark: SparkSession, folder: str, target: str, **options
) -> Warehouse:
    if get_last_build_commits(spark, target):
        raise ValueError(
            f"The tables under {target} have to move together; use warehouse_refresh"
        )
    return Warehouse(spark, folder, target=target, **options)
