"""Deduplicate a wide table, shuffling only the rows that may be duplicates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import id_bit, id_block, named
from tallyhouse.operators.joins import BROADCAST_ROWS

Deduplicator = Callable[[DataFrame, Sequence[str]], DataFrame]


def shuffle_out_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key in a single pass. Suitable for reports that read only a few columns."""
    return rows.dropDuplicates(list(keys))


def drop_copies(
    rows: DataFrame, keys: Sequence[str], masks: int = BROADCAST_ROWS
) -> DataFrame:
    """Deduplicate like `dropDuplicates(keys)`, preserving the partition and order of most rows.

    Key hashes are counted first, and each repeated hash sets one bit in a bitmap of at most `masks`
    64-bit masks. Rows whose bit is unset are unique. The rest are shuffled and compared by their
    actual keys, so hash or bit collisions add work but never cause data loss.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _digest"
    bit_position = (
        f"pmod({id_block('_digest')}, {masks}) AS _block",
        f"{id_bit('_digest')} AS _bit",
    )
    hashed = rows.selectExpr("*", key_hash)
    duplicate_bitmap = (
        hashed.groupBy("_digest")
        .count()
        .filter("count > 1")
        .selectExpr(*bit_position)
        .groupBy("_block")
        .agg(*named(_mask="bit_or(_bit)"))
    )
    flagged = hashed.selectExpr("*", *bit_position).join(
        F.broadcast(duplicate_bitmap), "_block", "left"
    )
    unique_rows, possible_duplicates = (
        flagged.filter(f"(coalesce(_mask, 0) & _bit) {comparison}").select(rows.columns)
        for comparison in ("= 0", "<> 0")
    )
    return unique_rows.union(shuffle_out_copies(possible_duplicates, keys))
