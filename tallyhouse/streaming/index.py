"""Look up the partitions that contain given keys without a full table scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions import is_in
from tallyhouse.sources.tables import Layout, Table

INDEX_LAYOUT = Layout(cluster_by=("key_hash",), page_rows=1024)
# Above this many keys, lookups fall back to a join that scans the whole index.
MAX_IN_LIST_KEYS = 256


@dataclass(frozen=True)
class PartitionIndex:
    """Maps each `key` in `table` to its partition, stored in `entries` sorted by key hash.

    The index is append-only. Stale entries and hash collisions cost an extra partition read but
    do not affect results. `entries` is tagged with the table's latest commit tag, so an index
    that is missing or out of date after an interruption can be detected.
    """

    table: Table
    key: str
    entries: Table

    def catch_up(self) -> None:
        """Rebuild the index from the full table if it is missing or out of date."""
        if not self.entries.is_tagged(tag := self.table.latest().tag):
            self.entries.replace(self._entries_of(self.table.read()), tag)

    def add(self, df: DataFrame) -> None:
        """Index the rows inserted or updated by the table's latest commit."""
        self.entries.append(self._entries_of(df), self.table.latest().tag)

    def partitions_for(self, df: DataFrame) -> set[str]:
        """Return every table partition that may contain a key from `df`."""
        self.catch_up()
        lookup_hashes = self._entries_of(df).select("key_hash").distinct()
        hash_values = [
            key_hash for (key_hash,) in lookup_hashes.take(MAX_IN_LIST_KEYS + 1)
        ]
        if not hash_values:
            return set()
        if len(hash_values) > MAX_IN_LIST_KEYS:
            matches = self.entries.read().join(lookup_hashes, "key_hash", "semi")
        else:
            # IN is faster per row, but Parquet only skips pages by the list's min and max.
            or_predicate = " OR ".join(
                f"key_hash = {key_hash}L" for key_hash in hash_values
            )
            matches = self.entries.read().filter(
                f"{is_in('key_hash', hash_values)} AND ({or_predicate})"
            )
        return {value for (value,) in matches.select("lies_in").distinct().collect()}

    def _entries_of(self, df: DataFrame) -> DataFrame:
        partition_expr = f"string({self.table.layout.partition_value})"
        return df.selectExpr(
            f"xxhash64({self.key}) AS key_hash", f"{partition_expr} AS lies_in"
        )
