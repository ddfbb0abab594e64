"""Deduplicate rows across batches, with no limit on how late a duplicate can arrive."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import id_bit, id_block, is_in, named, week_start
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import Layout
from tallyhouse.streaming.sinks import LiveTable, Summary, match_on_keys

_MASK_KEY = ["quarter", "week", "block"]


def build_id_mask_summary(name: str) -> Summary:
    """Build a summary that stores each week's seen `ids` as one bitmask per id `block`."""
    layout = Layout("quarter", rebalance=True)
    return Summary(
        name, layout, _combine_masks, match_on_keys(*_MASK_KEY), fixed_partition=True
    )


@dataclass(frozen=True)
class SeenIds:
    """Tracks the `id_column` values seen in each week of `day_column`.

    A batch's bitmasks are compared with the stored ones for only the quarters it covers, so its
    rows are not shuffled unless the set of duplicates is too large to broadcast.
    """

    masks: LiveTable
    id_column: str
    day_column: str

    @contextmanager
    def unseen(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the rows not seen in earlier batches. Duplicates within the batch are retained.

        Ids are marked as seen only after the `with` block succeeds, so a batch interrupted before
        it is written yields the same rows on replay.
        """
        batch_masks = self._masks_of(batch)
        with ExitStack() as stack:
            if self.masks.exists():
                batch_masks = stack.enter_context(cached(batch_masks))
                batch = self._without(
                    batch, stack.enter_context(cached(self._repeats(batch_masks)))
                )
            yield batch
            self.masks.add(batch_masks, batch_id)

    def _masks_of(self, df: DataFrame) -> DataFrame:
        mask_columns = named(
            quarter=f"trunc({week_start(self.day_column)}, 'quarter')",
            week=week_start(self.day_column),
            block=id_block(self.id_column),
            ids=id_bit(self.id_column),
        )
        return _combine_masks(df.select(*mask_columns))

    def _repeats(self, batch_masks: DataFrame) -> DataFrame:
        quarters = [
            quarter for (quarter,) in batch_masks.select("quarter").distinct().collect()
        ]
        stored_masks = self.masks.read_parts().filter(is_in("quarter", quarters))
        return (
            stored_masks.join(
                batch_masks.withColumnRenamed("ids", "arrived_ids"), _MASK_KEY
            )
            .selectExpr(
                "week AS _week", "block AS _block", "ids & arrived_ids AS _repeated"
            )
            .filter("_repeated <> 0")
            .distinct()
        )

    def _without(self, batch: DataFrame, duplicate_masks: DataFrame) -> DataFrame:
        is_duplicate = (
            f"_week = {week_start(self.day_column)} AND _block = {id_block(self.id_column)}"
            f" AND _repeated & {id_bit(self.id_column)} <> 0"
        )
        return batch.join(duplicate_masks, F.expr(is_duplicate), "anti")


def _combine_masks(masks: DataFrame) -> DataFrame:
    return masks.groupBy(_MASK_KEY).agg(*named(ids="bit_or(ids)"))
