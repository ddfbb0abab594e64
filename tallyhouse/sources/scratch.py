"""Checkpointing and caching for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_folder()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder, for jobs with no output path configured."""
    return files.join(
        shared_folder(spark), f"tallyhouse-{files.generate_unique_name()}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so multiple consumers can reuse the result."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist on exit.

    This gives Spark accurate size statistics for join planning. Partitions lost with an executor
    are recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")
