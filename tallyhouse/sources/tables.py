"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job leaves a partial table.
Here each write goes to a new folder and becomes visible once a small commit file lists it:

    fact_order_items/load=<id>/order_month=2026-08-01/part-....parquet
    fact_order_items/_commits/0000000003.json

A table supports one writer at a time and any number of readers.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files

LOAD_PREFIX = "load="
# Parquet v2 pages delta-encode ids and timestamps, which greatly reduces their size.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_GROUP_OF_APPENDS = 16


@dataclass(frozen=True)
class Layout:
    """A table's on-disk partitioning and clustering.

    `partition_by` names a non-null date or integer column, such as a month. If `derived_as` is
    set, the column is computed from that expression and hidden from readers. `cluster_by` sorts
    rows within a partition. It should end with the table's key, so that a skewed value can still
    be split across tasks. Without it, `rebalance` only redistributes each partition's rows into
    well-sized files, which avoids the sampling pass of range partitioning. A low `page_rows`
    limit suits tables used for point lookups.
    """

    partition_by: str | None = None
    derived_as: str | None = None
    cluster_by: tuple[str, ...] = ()
    rebalance: bool = False
    page_rows: int | None = None

    @property
    def partition_value(self) -> str | None:
        return self.derived_as or self.partition_by

    def arrange(self, df: DataFrame) -> DataFrame:
        if self.derived_as:
            df = df.selectExpr("*", f"{self.derived_as} AS {self.partition_by}")
        if not self.cluster_by:
            return df.hint("rebalance", self.partition_by) if self.rebalance else df
        columns = [column for column in (self.partition_by, *self.cluster_by) if column]
        return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Its `tag` identifies the work that produced it, so a rerun can skip it."""

    number: int
    tag: str | None
    schema: dict
    folders: list[str]


class Table:
    """A stored table at `path`, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._data = files.RunFolder(spark, path)
        self._commits = files.RunFolder(spark, files.join(path, "_commits"))
        self._just_superseded: set[str] = set()

    def latest(self) -> Commit | None:
        name = self._commits.last_name("*.json")
        return self.commit(int(name.removesuffix(".json"))) if name else None

    def commit(self, version: int) -> Commit:
        return Commit(**json.loads(self._commits.read_text(_commit_name(version))))

    def exists(self) -> bool:
        return self.latest() is not None

    def is_tagged(self, tag: str | None) -> bool:
        """Return whether the latest commit has this tag."""
        latest = self.latest()
        return tag is not None and latest is not None and latest.tag == tag

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return set(map(_partition_value, self._current().folders))

    def read(
        self, partitions: Collection[str] | None = None, commit: Commit | None = None
    ) -> DataFrame:
        """Read the table or the given partitions as of `commit`, which defaults to the latest."""
        commit = commit or self._current()
        schema = StructType.fromJson(commit.schema)
        paths = [
            files.join(self.path, folder)
            for folder in commit.folders
            if partitions is None or _partition_value(folder) in partitions
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*schema.names)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._write(df, tag, stays=lambda folder: False)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], tag: str | None = None
    ) -> None:
        """Overwrite the given partitions with `df`, leaving other partitions' files untouched."""
        self._write(
            df, tag, stays=lambda folder: _partition_value(folder) not in partitions
        )

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append `df`, rebalancing it to avoid small files.

        Unpartitioned tables use tiered compaction: every 16th write merges in the previous 15,
        every 256th also merges in the 15 compacted groups before those, and so on. Both the folder
        count and write amplification therefore grow logarithmically with the number of writes.
        """
        previous, to_compact = self.latest(), []
        if previous and not self.layout.partition_by:
            to_compact = previous.folders[::-1][
                : _count_writes_to_compact(previous.number + 1)
            ]
        if to_compact:
            df = df.unionByName(self.read(commit=replace(previous, folders=to_compact)))
        self._write(
            df.hint("rebalance"), tag, stays=lambda folder: folder not in to_compact
        )

    def clear(self, tag: str | None = None) -> None:
        previous = self._current()
        self._commit(previous, tag, previous.schema, folders=[])

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the latest commit, for the platform's retention job.

        A writer cleans up its own files, but never deletes those from another run. Do not call this
        while a write or build is running or left incomplete: the result would include uncommitted
        writes and folders that readers of the previous build still use.
        """
        live_folders = set(self._current().folders)
        live_loads = {folder.split("/")[0] for folder in live_folders}
        loads = [name for name in self._data.names() if name.startswith(LOAD_PREFIX)]
        unused = [load for load in loads if load not in live_loads]
        for load in sorted(live_loads - live_folders):
            unused += [
                folder
                for folder in self._partition_folders(load)
                if folder not in live_folders
            ]
        return [files.join(self.path, folder) for folder in unused]

    def _current(self) -> Commit:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return latest

    def _partition_folders(self, load: str) -> list[str]:
        return [files.join(load, name) for name in self._data.names(load)]

    def _write(
        self, df: DataFrame, tag: str | None, stays: Callable[[str], bool]
    ) -> None:
        previous = self.latest() or Commit(0, None, {}, [])
        retained_folders = list(filter(stays, previous.folders))
        self._commit(
            previous,
            tag,
            df.schema.jsonValue(),
            retained_folders + self._write_files(df),
        )

    def _commit(
        self, previous: Commit, tag: str | None, schema: dict, folders: list[str]
    ) -> None:
        commit = Commit(previous.number + 1, tag, schema, folders)
        self._commits.create_text(
            _commit_name(commit.number), json.dumps(asdict(commit))
        )

        # Retain superseded files for one more commit so that in-flight readers can finish.
        self._commits.discard(_commit_name(previous.number - 1))
        for folder in self._just_superseded:
            self._data.discard(folder)
        self._just_superseded = set(previous.folders) - set(folders)

    def _write_files(self, df: DataFrame) -> list[str]:
        load = self._data.new_subfolder(LOAD_PREFIX)
        partition_by = self.layout.partition_by
        writer = self.layout.arrange(df).write.options(**PARQUET_OPTIONS)
        if self.layout.page_rows:
            writer = writer.option(
                "parquet.page.row.count.limit", self.layout.page_rows
            )
        writer.parquet(files.join(self.path, load), partitionBy=partition_by)
        return self._partition_folders(load) if partition_by else [load]


def _count_writes_to_compact(version: int) -> int:
    groups, remainder = divmod(version, _GROUP_OF_APPENDS)
    return 0 if remainder else _GROUP_OF_APPENDS - 1 + _count_writes_to_compact(groups)


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
