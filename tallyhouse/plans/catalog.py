"""Publish the marts and the named views to the catalog for SQL-only consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tallyhouse.functions import literal, named
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.view_definitions import view_definitions
from tallyhouse.plans.warehouse import LAYERS, LAYOUTS, VIEWS, Warehouse
from tallyhouse.session import side_by_side
from tallyhouse.sources import files
from tallyhouse.sources.tables import Layout


def publish_to_catalog(warehouse: Warehouse, database: str) -> None:
    """Register the marts as external tables in a database, and define the views over them.

    Each publication writes plain Parquet to a new folder, so a table's location contains only its
    current rows. The catalog is updated only after all marts have been written. Earlier versions
    are left in place for a retention job to expire.
    """
    spark, marts = warehouse.spark, LAYERS["marts"]
    if not database.isidentifier():
        raise ValueError(f"{database!r} is not a plain database name")
    for name in (f"{database}.{mart}" for mart in marts):
        # Dropping a managed table would delete its files.
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} exists and is not an external table; choose another database"
            )

    publish_root = files.join(warehouse.target, "published")
    version_path = files.join(publish_root, files.generate_unique_name())

    def write_mart(mart: str) -> str:
        layout = _publication_layout(mart)
        df = layout.arrange(getattr(warehouse, mart))
        location = files.join(version_path, mart)
        df.write.parquet(location, partitionBy=layout.partition_by)
        schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        partition_clause = (
            f"PARTITIONED BY ({layout.partition_by})" if layout.partition_by else ""
        )
        location = literal(files.Folder(spark, location).full_path())
        return f"({schema_ddl}) USING parquet {partition_clause} LOCATION {location}"

    warehouse.compute_once("stg_order_items")
    with side_by_side(spark, len(marts)) as submit:
        ddl_futures = {mart: submit(write_mart, mart) for mart in marts}

    location = literal(files.Folder(spark, publish_root).full_path())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    for mart, ddl_future in ddl_futures.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{mart}")
        spark.sql(f"CREATE TABLE {database}.{mart} {ddl_future.result()}")
        if _publication_layout(mart).partition_by:
            spark.catalog.recoverPartitions(f"{database}.{mart}")
    for view, query in view_definitions(
        database, warehouse.config, warehouse.settings
    ).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query}")


def describe_publication(spark: SparkSession, database: str) -> DataFrame:
    """Profile every published column via the catalog: row count, null count and monetary total."""
    object_types = dict.fromkeys(LAYERS["marts"], "table") | dict.fromkeys(
        VIEWS, "view"
    )
    return union_all(
        _describe(spark.table(f"{database}.{name}"), name, object_type)
        for name, object_type in object_types.items()
    )


def _describe(df: DataFrame, name: str, object_type: str) -> DataFrame:
    stats_exprs = []
    for column in df.schema:
        is_money = isinstance(column.dataType, DecimalType)
        total_expr = f"coalesce(sum({column.name}), 0)" if is_money else "NULL"
        stats_exprs.append(
            f"struct({literal(column.name)} AS column_name, {literal(object_type)} AS object_type,"
            f" count(*) AS row_count, count(*) - count({column.name}) AS null_count,"
            f" CAST({total_expr} AS DECIMAL(38, 2)) AS amount_total)"
        )
    stats_df = df.agg(*named(figures=f"array({', '.join(stats_exprs)})"))
    return stats_df.selectExpr(f"{literal(name)} AS object_name", "inline(figures)")


def _publication_layout(mart: str) -> Layout:
    """Return the mart's layout, or the default if it would expose a derived partition column."""
    layout = LAYOUTS.get(mart, Layout())
    return Layout() if layout.derived_as else layout
