"""Jobs that publish the warehouse for downstream consumers who do not use this library."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.catalog import describe_publication, publish_to_catalog
from tallyhouse.plans.sharing import share_marts
from tallyhouse.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_PUBLIC_SALT = "shared-marts"


def warehouse_publish(
    spark: SparkSession, folder: str, database: str = "tallyhouse", **options
) -> DataFrame:
    """Register the marts and named views in the catalog and describe them from a new session."""
    publish_to_catalog(Warehouse(spark, folder, **options), database)
    return describe_publication(spark.newSession(), database)


def marts_hashed_customers(
    spark: SparkSession, folder: str, salt: str = DEFAULT_PUBLIC_SALT, **options
) -> DataFrame:
    """Write the marts with salted hashes as customer IDs and show that they still join."""
    if salt == DEFAULT_PUBLIC_SALT:
        log.warning(
            "Anyone can match hashes to ids under the default salt; give a secret one"
        )
    return share_marts(Warehouse(spark, folder, **options), salt)
