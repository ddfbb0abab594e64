"""Distributed key counting and lookup for corpora whose key tables do not fit on one machine.

Each document has hundreds of shingles or thousands of byte contexts, too many to shuffle as one row
each. Texts are therefore processed in *shards* of a few megabytes. Each shard pre-aggregates its
keys and emits one packed block per key *bucket*. This avoids skew, since even a hot key shuffles at
most one entry per shard, and keeps shard and bucket sizes constant as the data grows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    concat_ranges,
    run_start_mask,
    sum_by_key,
    combine_chunks,
)
from tallyhouse.llm.texts import TextBytes

# Extracts 64-bit keys from a batch of rows, in chunks.
KeyExtractor = Callable[[pa.Table | pa.RecordBatch], Iterable[np.ndarray]]

_BLOCK_SCHEMA = "shard long, bucket long, keys binary, numbers binary"
_MIN_SHARD_BYTES = 2**19
_EMPTY_KEYS = np.empty(0, np.int64)


class Layout(NamedTuple):
    """Shard and bucket counts. They control partitioning and never affect results."""

    shards: int
    buckets: int

    @classmethod
    def fitting(
        cls, spark: SparkSession, text_bytes: int, shard_bytes: int
    ) -> "Layout":
        target_parallelism = min(
            2 * spark.sparkContext.defaultParallelism, text_bytes // _MIN_SHARD_BYTES
        )
        num_shards = max(math.ceil(text_bytes / shard_bytes), target_parallelism, 1)
        # Use an odd bucket count so that every byte of a key affects its bucket.
        return cls(num_shards, 2 * num_shards + 1)

    def shard_of(self, *columns: str | Column) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(self.shards))

    def blocks_by_batch(self, df: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
        """Count keys per batch without a shuffle. The blocks support `totals` but not `answers`."""

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._counted(0, extract_keys(batch)).to_batches()

        return df.mapInArrow(count_keys, _BLOCK_SCHEMA)

    def blocks_by_shard(self, df: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
        """Group rows by `shard` and count the keys in each group."""

        def count_keys(shard: pa.Table) -> pa.Table:
            return self._counted(shard["shard"][0].as_py(), extract_keys(shard))

        return df.groupBy("shard").applyInArrow(count_keys, _BLOCK_SCHEMA)

    def answers(self, blocks: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Look up each block's keys in `lookup_df` (`key`, `value`) and return blocks of matches."""

        def lookup_bucket(requests: pa.Table, entries: pa.Table) -> pa.Table:
            keys, offsets = _byte_unshuffle(requests["keys"], np.int64)
            indices = pd.Index(entries["key"].to_numpy()).get_indexer(keys)
            matched = np.flatnonzero(indices >= 0)
            values = entries["value"].to_numpy()[indices[matched]]
            offsets = np.searchsorted(matched, offsets)
            return _encode_blocks(
                requests["shard"], requests["bucket"], keys[matched], values, offsets
            )

        lookup_df = lookup_df.selectExpr(
            f"pmod(key, {self.buckets}) AS bucket", "key", "double(value)"
        )
        by_bucket = blocks.groupBy("bucket").cogroup(lookup_df.groupBy("bucket"))
        return by_bucket.applyInArrow(lookup_bucket, _BLOCK_SCHEMA)

    def _counted(self, shard: int, key_chunks: Iterable[np.ndarray]) -> pa.Table:
        partial_counts = [
            np.unique(chunk, return_counts=True)
            for chunk in chain([_EMPTY_KEYS], key_chunks)
        ]
        keys, counts = map(np.concatenate, zip(*partial_counts))
        partial_counts.clear()
        keys, counts = sum_by_key(keys, counts)
        buckets = (keys % self.buckets).astype(np.min_scalar_type(self.buckets))
        order = np.argsort(buckets, kind="stable")
        keys = keys[order]
        counts = counts[order]
        buckets = buckets[order]
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        shards = np.full(len(bucket_starts), shard)
        buckets = buckets[bucket_starts].astype(np.int64)
        return _encode_blocks(
            shards, buckets, keys, counts, np.append(bucket_starts, len(keys))
        )


def totals(blocks: DataFrame, at_least: int = 1) -> DataFrame:
    """Sum `count` by `key` across all blocks, keeping keys with a total of `at_least` or more."""

    def sum_counts(bucket: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(*_decode_blocks(bucket, np.int64))
        return pa.table(
            {"key": keys[counts >= at_least], "count": counts[counts >= at_least]}
        )

    return blocks.groupBy("bucket").applyInArrow(sum_counts, "key long, count long")


class ShardLookup:
    """In-memory index of the lookup table entries requested by one shard."""

    def __init__(self, blocks: pa.Table):
        keys, values = _decode_blocks(blocks, np.float64)
        self._index = pd.Index(keys)
        self._values = np.append(values, 0.0)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 for missing keys."""
        return self._values[self._index.get_indexer(keys)]


def _encode_blocks(
    shards: Sequence,
    buckets: Sequence,
    keys: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    columns = [
        shards,
        buckets,
        _byte_shuffle(keys, offsets),
        _byte_shuffle(values, offsets),
    ]
    return pa.table(columns, ["shard", "bucket", "keys", "numbers"])


def _decode_blocks(blocks: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    return (
        _byte_unshuffle(blocks["keys"], np.int64)[0],
        _byte_unshuffle(blocks["numbers"], dtype)[0],
    )


def _byte_shuffle(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Group each block's bytes by their index within a value, which compresses much better."""
    data = np.empty(8 * len(values), np.uint8)
    for byte_index, positions in enumerate(_shuffled_byte_positions(offsets)):
        data[positions] = values.view(np.uint8)[byte_index::8]
    return TextBytes(data, 8 * offsets).to_arrow().cast(pa.binary())


def _byte_unshuffle(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = TextBytes.of(combine_chunks(column))
    value_bytes = np.empty(len(data), np.uint8)
    for byte_index, positions in enumerate(_shuffled_byte_positions(offsets // 8)):
        value_bytes[byte_index::8] = data.take(positions)
    return value_bytes.view(dtype), offsets // 8


def _shuffled_byte_positions(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the shuffled positions of every value's first byte, then its second byte, and so on."""
    lengths = np.diff(offsets)
    positions = concat_ranges(8 * offsets[:-1], lengths)
    strides = np.repeat(lengths.astype(np.int32), lengths)
    for _ in range(8):
        yield positions
        positions += strides
