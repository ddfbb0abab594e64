"""Idempotent streaming sinks that skip replayed batches."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.operators.joins import null_safe_filter_join
from tallyhouse.operators.merge import get_affected_partitions
from tallyhouse.sources.tables import Commit, Layout, Table
from tallyhouse.streaming.index import PartitionIndex

_TAG_PREFIX = "batch "


@dataclass(frozen=True)
class Summary:
    """Defines how partial aggregates, such as session fragments, are merged into complete rows.

    `combine` merges any mix of partial and complete rows, placing each result in the partition of
    one of its inputs. `match(rows, partials, how)` is a "semi" or "anti" join that identifies the
    stored rows the partials can affect. With `fixed_partition`, those rows are always in the same
    partitions as the partials, so a merge can skip all others. `earliest_partition` is a SQL
    expression for the earliest partition to search for a given partial. If matches can be in any
    partition, `indexed_by` names the key used to look them up.
    """

    name: str
    layout: Layout
    combine: Callable[[DataFrame], DataFrame]
    match: Callable[[DataFrame, DataFrame, str], DataFrame]
    fixed_partition: bool = False
    earliest_partition: str | None = None
    indexed_by: str | None = None

    def revise(self, rows: DataFrame, partials: DataFrame) -> DataFrame:
        updated_rows = self.combine(
            self.match(rows, partials, "semi").unionByName(partials)
        )
        return self.match(rows, partials, "anti").unionByName(updated_rows)


def match_on_keys(*keys: str) -> Callable[[DataFrame, DataFrame, str], DataFrame]:
    """Build the `match` function for a summary with one row per key."""
    return lambda rows, partials, how: null_safe_filter_join(rows, partials, keys, how)


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read summary table whose write cost is proportional to the batch size.

    Nearly every batch has a few late rows, so merging each one would repeatedly rewrite several
    months of data. Instead, partial aggregates are appended to `backlog` and periodically upserted
    into `merged`. Reads combine both tables, so results are always up to date.
    """

    summary: Summary
    merged: Table
    backlog: Table
    batches_per_merge: int
    index: PartitionIndex | None = None

    def exists(self) -> bool:
        return self.merged.exists()

    def read(self) -> DataFrame:
        rows, pending = self._rows_and_pending()
        return rows if pending is None else self.summary.revise(rows, pending)

    def read_changed_by(self, partials: DataFrame) -> DataFrame:
        """Return complete rows for already-added `partials`, reading only their `fixed_partition`."""
        rows, pending = self._rows_and_pending(
            get_affected_partitions(self.merged, partials)
        )
        stored_rows = rows if pending is None else rows.unionByName(pending)
        return self.summary.combine(self.summary.match(stored_rows, partials, "semi"))

    def read_parts(self) -> DataFrame:
        """Return merged rows and pending partial aggregates without the cost of combining them."""
        rows, pending = self._rows_and_pending()
        return rows if pending is None else rows.unionByName(pending)

    def add(self, partials: DataFrame, batch_id: int) -> None:
        """Write one batch's partial aggregates, periodically merging the backlog."""
        if not self.exists():
            self.merged.replace(partials, _format_batch_tag(batch_id))
            if self.index:
                self.index.catch_up()
        elif not _is_batch_committed(self.merged, batch_id):
            append_batch(
                self.backlog,
                partials.selectExpr("*", f"{batch_id}L AS _batch"),
                batch_id,
            )
        if batch_id % self.batches_per_merge == 0:
            self.merge()

    def merge(self) -> None:
        """Upsert the backlog into the merged table, rewriting only the affected partitions."""
        last_batch_id = _get_last_batch_id(self.backlog.latest())
        if last_batch_id <= _get_last_batch_id(self.merged.latest()):
            return
        _, pending = self._rows_and_pending(partitions=())
        affected_dfs = [pending]
        if not self.summary.fixed_partition:
            rows = self.merged.read(self._partitions_reached_by(pending))
            affected_dfs.append(self.summary.match(rows, pending, "semi"))
        affected_partitions = get_affected_partitions(self.merged, *affected_dfs)
        updated_rows = self.summary.revise(
            self.merged.read(affected_partitions), pending
        )
        self.merged.replace_partitions(
            updated_rows, affected_partitions, _format_batch_tag(last_batch_id)
        )
        if self.index:
            self.index.add(
                self.summary.match(
                    self.merged.read(affected_partitions), pending, "semi"
                )
            )
        self.backlog.clear(_format_batch_tag(last_batch_id))

    def _partitions_reached_by(self, partials: DataFrame) -> set[str]:
        """Return the partitions that may contain merged rows affected by `partials`."""
        if self.index:
            return self.index.partitions_for(partials)
        if earliest_expr := self.summary.earliest_partition:
            lower_bound = partials.selectExpr(f"string(min({earliest_expr}))").first()[
                0
            ]
            return {
                value
                for value in self.merged.partitions()
                if lower_bound and value >= lower_bound
            }
        return self.merged.partitions()

    def _rows_and_pending(
        self, partitions: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the merged rows and the partial aggregates of any unmerged batches.

        The backlog snapshot is pinned first, and the merged table's tag identifies the batches it
        includes. A concurrent or interrupted merge therefore cannot drop or double-count partials.
        """
        backlog_commit = self.backlog.latest()
        merged_commit = self.merged.latest()
        rows = self.merged.read(partitions, merged_commit)
        if _get_last_batch_id(backlog_commit) <= _get_last_batch_id(merged_commit):
            return rows, None
        pending = self.backlog.read(commit=backlog_commit).filter(
            f"_batch > {_get_last_batch_id(merged_commit)}"
        )
        return rows, pending.drop("_batch")


def append_batch(table: Table, batch: DataFrame, batch_id: int) -> None:
    """Append a batch to a table unless it has already been committed."""
    if not _is_batch_committed(table, batch_id):
        table.append(batch, _format_batch_tag(batch_id))


def add_to_totals(
    table: Table, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's increments to a small table of running totals."""
    if _is_batch_committed(table, batch_id):
        return
    sum_exprs = {
        column: f"CAST(coalesce(sum({column}), 0) AS {dtype})"
        for column, dtype in increments.dtypes
        if column not in keys
    }
    partials = table.read().unionByName(increments) if table.exists() else increments
    table.replace(
        partials.groupBy(*keys).agg(*named(**sum_exprs)), _format_batch_tag(batch_id)
    )


def _is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed. Spark only ever replays the last batch."""
    last_batch_id = _get_last_batch_id(table.latest())
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.path} holds batch {last_batch_id}, but its stream is back at batch {batch_id}."
            " Restore the stream's checkpoint, or start again with a new target."
        )
    return batch_id == last_batch_id


def _format_batch_tag(batch_id: int) -> str:
    return f"{_TAG_PREFIX}{batch_id}"


def _get_last_batch_id(commit: Commit | None) -> int:
    return -1 if commit is None else int(commit.tag.removeprefix(_TAG_PREFIX))
