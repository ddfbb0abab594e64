"""Pseudonymized marts for sharing: customer ids are hashed but still work as join keys."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import named, total
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.warehouse import LAYERS, LAYOUTS, Warehouse
from tallyhouse.session import side_by_side
from tallyhouse.sources import files
from tallyhouse.sources.tables import Layout, Table

# Cluster by the hash, since ordering rows by the original ids would leak them.
_CLUSTERING = {
    "dim_customers": ("customer_hash", "valid_from"),
    "fact_order_items": ("product_id", "customer_hash", "order_item_id"),
}


def shared_table(warehouse: Warehouse, mart: str) -> Table:
    """Return the table for a mart's pseudonymized copy, which may not exist yet."""
    layout = LAYOUTS.get(mart, Layout())
    layout = replace(layout, cluster_by=_CLUSTERING.get(mart, layout.cluster_by))
    return Table(warehouse.spark, files.join(warehouse.target, "shared", mart), layout)


def share_marts(warehouse: Warehouse, salt: str) -> DataFrame:
    """Write all marts with hashed customer ids, and return a per-customer summary of the output."""

    def write_mart(mart: str) -> None:
        shared_table(warehouse, mart).replace(
            with_hashed_customers(getattr(warehouse, mart), salt)
        )

    warehouse.compute_once("stg_order_items")
    with side_by_side(warehouse.spark, len(LAYERS["marts"])) as submit:
        for mart in LAYERS["marts"]:
            submit(write_mart, mart)

    columns_by_mart = {
        "dim_customers": ("segment", "is_current"),
        "fact_order_items": ("order_item_id", "net_revenue"),
        "fact_sessions": ("session_id",),
    }
    shared_df = union_all(
        shared_table(warehouse, mart).read().select("customer_hash", *columns)
        for mart, columns in columns_by_mart.items()
    )
    return shared_df.groupBy("customer_hash").agg(
        *named(
            spells="count(is_current)",
            segment="max(segment) FILTER (WHERE is_current)",
            items="count(order_item_id)",
            net_revenue=total("net_revenue"),
            sessions="count(session_id)",
        )
    )


def with_hashed_customers(df: DataFrame, salt: str) -> DataFrame:
    """Replace `user_id` with `customer_hash`, the SHA-256 of "salt:id".

    The customer dimension's surrogate key also contains the id, so it is rebuilt from the hash.
    """
    if "user_id" not in df.columns:
        return df
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("user_id").cast("string")), 256)
    df = df.withColumn("user_id", digest).withColumnRenamed("user_id", "customer_hash")
    if "customer_sk" in df.columns:
        df = df.withColumn(
            "customer_sk", F.concat_ws(":", "customer_hash", "valid_from")
        )
    return df
