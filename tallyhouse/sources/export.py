"""Schemas and readers for the seven tables in the shop's export.

An export is a folder with one Parquet file or folder per table, named `<table>.parquet`. The first
column of each table is its non-null key. Rows with the same key are exact duplicates, except in
`order_headers`, where they can be different versions of an order. No other constraints are assumed.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files

RawTables = Mapping[str, DataFrame]

PRICE = "decimal(12,2)"

SCHEMAS = {
    "shop_users": {
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "age": "bigint",
        "gender": "string",
        "state": "string",
        "street_address": "string",
        "postal_code": "string",
        "city": "string",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
        "traffic_source": "string",
        "created_at": "timestamp",
    },
    "order_headers": {
        "order_id": "bigint",
        "user_id": "bigint",
        "status": "string",
        "gender": "string",
        "created_at": "timestamp",
        "shipped_at": "timestamp",
        "delivered_at": "timestamp",
        "returned_at": "timestamp",
        "num_of_item": "bigint",
    },
    "order_items": {
        "id": "bigint",
        "order_id": "bigint",
        "user_id": "bigint",
        "product_id": "bigint",
        "inventory_item_id": "bigint",
        "status": "string",
        "created_at": "timestamp",
        "shipped_at": "timestamp",
        "delivered_at": "timestamp",
        "returned_at": "timestamp",
        "sale_price": PRICE,
    },
    "products": {
        "id": "bigint",
        "cost": PRICE,
        "category": "string",
        "name": "string",
        "brand": "string",
        "retail_price": PRICE,
        "department": "string",
        "sku": "string",
        "distribution_center_id": "bigint",
    },
    "inventory_items": {
        "id": "bigint",
        "product_id": "bigint",
        "created_at": "timestamp",
        "sold_at": "timestamp",
        "cost": PRICE,
        "product_category": "string",
        "product_name": "string",
        "product_brand": "string",
        "product_retail_price": PRICE,
        "product_department": "string",
        "product_sku": "string",
        "product_distribution_center_id": "bigint",
    },
    "distribution_centers": {
        "id": "bigint",
        "name": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "web_events": {
        "id": "bigint",
        "user_id": "bigint",
        "sequence_number": "bigint",
        "session_id": "string",
        "created_at": "timestamp",
        "ip_address": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "browser": "string",
        "traffic_source": "string",
        "uri": "string",
        "event_type": "string",
    },
}

# Accounting's marketing spend shares the export's location and conventions, but is not part of it.
ALL_SCHEMAS = SCHEMAS | {
    "marketing_spend": {
        "id": "bigint",
        "charged_at": "timestamp",
        "traffic_source": "string",
        "campaign": "string",
        "amount": PRICE,
    }
}


def table_path(folder: str, table: str) -> str:
    return files.join(folder, f"{table}.parquet")


def declared_schema(table: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in ALL_SCHEMAS[table].items()
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(declared_schema(table)).parquet(table_path(folder, table))


def stream_table(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # A streaming source cannot be a single file path, but a glob matches either a file or a folder.
    pattern = files.join(folder, f"{{{table}}}.parquet")
    return stream_files(spark, pattern, declared_schema(table), max_files_per_batch)


def stream_files(
    spark: SparkSession,
    pattern: str,
    schema: str | StructType,
    max_files_per_batch: int,
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        # The default would skip files that arrive more than a week after they were written.
        .option("maxFileAge", "36500d")
        .parquet(pattern)
    )


def fingerprint_tables(
    spark: SparkSession, folder: str, tables: Iterable[str] = SCHEMAS
) -> dict[str, str]:
    """Fingerprint each table from its file metadata, without reading any rows.

    The fingerprint changes when a file is added, removed or rewritten.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    digest = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
    return {
        table: reader.load(table_path(folder, table)).selectExpr(digest).first()[0]
        for table in tables
    }
