"""Shared source, sink and query setup for streaming jobs."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import AnalysisConfig
from tallyhouse.sources import export, files
from tallyhouse.sources.tables import Layout, Table
from tallyhouse.staging.settings import filter_to_cutoff
from tallyhouse.streaming.gate import FutureRowBuffer
from tallyhouse.streaming.index import INDEX_LAYOUT, PartitionIndex
from tallyhouse.streaming.repeats import SeenIds, build_id_mask_summary
from tallyhouse.streaming.sinks import LiveTable, Summary

BatchWriter = Callable[[DataFrame, int], None]
DatedBatchWriter = Callable[[DataFrame, int, AnalysisConfig], None]

# How often a running stream polls for buffered rows that are due for release.
_RELEASE_SECONDS = 60


@dataclass(frozen=True)
class StreamRun:
    """Runs streaming queries from the export directory `source` into tables under `target`.

    By default, a query processes the available files and stops; rerun it with the same target to
    process new files. With a trigger `interval` such as "5 minutes", it keeps running and uses
    the current UTC date as its analysis date, unless `config` pins one.
    """

    spark: SparkSession
    source: str
    target: str
    config: AnalysisConfig | None = None
    max_files_per_batch: int = 1000
    batches_per_merge: int = 50
    interval: str | None = None

    def dates(self) -> AnalysisConfig:
        """Return the analysis dates currently in effect."""
        if self.config is None and self.interval:
            return AnalysisConfig(datetime.now(timezone.utc).date())
        return self.config or AnalysisConfig()

    def read(self, table: str, unused: Collection[str] = ()) -> DataFrame:
        """Stream a source table, nulling out `unused` columns so they are never read or stored."""
        stream = export.stream_table(
            self.spark, self.source, table, self.max_files_per_batch
        )
        return stream.withColumns(
            {name: F.lit(None).cast(stream.schema[name].dataType) for name in unused}
        )

    def table(self, name: str, layout: Layout = Layout()) -> Table:
        return Table(self.spark, files.join(self.target, "streams", name), layout)

    def live_table(self, summary: Summary) -> LiveTable:
        merged = self.table(summary.name, summary.layout)
        backlog = self.table(f"{summary.name}_backlog")
        index = None
        if key := summary.indexed_by:
            index = PartitionIndex(
                merged, key, self.table(f"{summary.name}_index", INDEX_LAYOUT)
            )
        return LiveTable(summary, merged, backlog, self.batches_per_merge, index)

    def seen_ids(self, name: str, id_column: str, day_column: str) -> SeenIds:
        return SeenIds(
            self.live_table(build_id_mask_summary(f"{name}_seen")),
            id_column,
            day_column,
        )

    def process_to_date(
        self, name: str, stream: DataFrame, write_batch: DatedBatchWriter
    ) -> None:
        """Run `process` on rows created by the analysis date, buffering later rows until due.

        `write_batch` also receives the batch's analysis config and must handle duplicate rows.
        """
        released_dir = files.join(self.target, "streams", f"{name}_released")
        buffer = FutureRowBuffer(self.table(f"{name}_waiting"), released_dir)
        released_stream = export.stream_files(
            self.spark,
            files.join(released_dir, "*"),
            stream.schema,
            self.max_files_per_batch,
        )

        def write_due_rows(batch: DataFrame, batch_id: int) -> None:
            config = buffer.admit(batch, batch_id, self.dates())
            write_batch(filter_to_cutoff(batch, config), batch_id, config)

        def release_due_rows() -> None:
            buffer.release(self.dates())

        release_due_rows()
        self.process(
            name,
            stream.union(released_stream),
            write_due_rows,
            meanwhile=release_due_rows,
        )

    def process(
        self,
        name: str,
        stream: DataFrame,
        write_batch: BatchWriter,
        meanwhile: Callable[[], None] = lambda: None,
    ) -> None:
        """Call `write_batch` with each batch and its id. A restart may replay the last batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(write_batch)
            .option(
                "checkpointLocation",
                files.join(self.target, "stream_checkpoints", name),
            )
            .trigger(**trigger)
            .start()
        )
        try:
            while not query.awaitTermination(_RELEASE_SECONDS):
                meanwhile()
        finally:
            query.stop()

    def empty_batch(self, stream: DataFrame) -> DataFrame:
        """Return an empty batch with the stream's schema, to build results before files arrive."""
        return self.spark.createDataFrame([], stream.schema)
