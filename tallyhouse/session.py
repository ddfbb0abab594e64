"""Spark session setup with the recommended settings for these jobs.

Results do not depend on these settings, nor on the session's time zone or ANSI mode.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tallyhouse.sources.files import Folder

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Allow one sketch per month and channel without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has the statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs share their staging steps, so most generated code can be compiled once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INPUT_BYTES_PER_PARTITION = 256 * 2**20
# Beyond this, shuffle blocks get so small that fetching them costs more than spilling would.
MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Leave `master` unset under spark-submit."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, folder: str) -> None:
    """Set the shuffle partition count from the size of `folder`, unless already configured.

    Adaptive query execution coalesces small partitions, but never adds any to an aggregation.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        num_partitions = min(
            Folder(spark, folder).size() // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


@contextmanager
def side_by_side(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield `submit(func, *args)` to run Spark jobs concurrently, so small jobs use idle cores.

    On exit, wait for all jobs and raise the first failure in submission order.
    """
    futures = []
    with ThreadPoolExecutor(threads) as pool:

        def submit(func: Callable, *args) -> Future:
            # Wrap each call separately so it gets a copy of the caller's job group and scheduler pool.
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
