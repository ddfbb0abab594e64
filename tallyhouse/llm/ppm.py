"""Prediction by partial matching (Cleary and Witten, 1984), with escape method C and exclusion.

A byte is predicted from the longest context it followed in training. The model backs off from each
longer context with an *escape*, weighted by the number of distinct candidate bytes in that context.
Those bytes are then excluded from shorter contexts. After escaping the empty context, all remaining
bytes are equally likely.

Contexts form a trie keyed by the most recent byte first. Its top two levels have at most 65,536
counts and are broadcast. Each subtree below them is scored independently and has at most
`256 ** (order - 1)` leaves, regardless of corpus size.

An event is a context and its next byte, packed into an integer with the oldest byte in the least
significant position.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    sum_by_key,
)
from tallyhouse.llm.language_models import LanguageModel, count_events
from tallyhouse.llm.tallies import Layout
from tallyhouse.llm.texts import TextBytes

DEFAULT_ORDER = 4
_SUPPORTED_ORDERS = range(2, 7)
_EVENTS_PER_TASK = 50_000


def count_contexts(
    docs: DataFrame,
    order: int = DEFAULT_ORDER,
    text_col: str = "text",
    layout: Layout | None = None,
) -> DataFrame:
    """Train by counting each byte and end-of-text marker in its context of `order` preceding bytes.

    Returns a plain (`key`, `count`) table that can be persisted. The union of two such tables is
    the model for the combined corpora.
    """
    return count_events(
        docs, partial(_extract_events, order=_validate_order(order)), text_col, layout
    )


def ppm_model(counts: DataFrame, order: int = DEFAULT_ORDER) -> LanguageModel:
    """Build a model for `score_texts` from counts trained with the same `order`.

    The model outputs `score`, the log10 probability of a text, and `bits_per_byte`, its code length
    per byte. Both count the end-of-text marker as a byte. With no counts, each byte costs 8 bits.
    """
    counts = counts.select("key", "count")
    bigrams = counts.groupBy(
        F.shiftright("key", 8 * (_validate_order(order) - 1)).alias("pair")
    ).agg(F.sum("count").alias("count"), F.count("*").alias("events"))
    bigrams = bigrams.toArrow()
    bigram_counts = np.zeros(256 * 256)
    bigram_counts[bigrams["pair"].to_numpy()] = bigrams["count"].to_numpy()
    broadcast_bigrams = counts.sparkSession.sparkContext.broadcast(
        bigram_counts.reshape(256, 256)
    )
    n_tasks = max(bigrams["events"].to_numpy().sum() // _EVENTS_PER_TASK, 256)

    def score_subtrees(subtrees: pa.Table) -> pa.Table:
        keys, event_counts = sum_by_key(
            subtrees["key"].to_numpy(), subtrees["count"].to_numpy()
        )
        return pa.table(
            {
                "key": keys,
                "value": _log_probabilities(
                    keys, event_counts, broadcast_bigrams.value, order
                ),
            }
        )

    def build_lookup_table(query_keys: DataFrame) -> DataFrame:
        subtree_expr = f"shiftright(key, {8 * (order - 2)}) & 65535"
        return (
            counts.union(query_keys.selectExpr("key", "0L AS count"))
            .selectExpr("*", f"pmod(xxhash64({subtree_expr}), {n_tasks}) AS task")
            .groupBy("task")
            .applyInArrow(score_subtrees, "key long, value double")
        )

    extract_events = partial(_extract_events, order=order)
    return LanguageModel(
        extract_events,
        build_lookup_table,
        _code_lengths,
        "score double, bits_per_byte double",
    )


def _validate_order(order: int) -> int:
    if order not in _SUPPORTED_ORDERS:
        raise ValueError(
            f"The order must be from {_SUPPORTED_ORDERS[0]} to {_SUPPORTED_ORDERS[-1]}"
        )
    return order


def _extract_events(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    padded = TextBytes.of(texts).framed(before=order, after=1)
    lengths = np.diff(padded.offsets) - order
    keys = padded.windows()[concat_ranges(padded.offsets[:-1], lengths)]
    keys &= 256 ** (order + 1) - 1
    return keys.view(np.int64), lengths_to_offsets(lengths)


def _code_lengths(
    log_probabilities: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    scores = row_sums(log_probabilities, offsets)
    return {"score": scores, "bits_per_byte": -scores * np.log2(10) / np.diff(offsets)}


def _log_probabilities(
    keys: np.ndarray, counts: np.ndarray, bigram_counts: np.ndarray, order: int
) -> np.ndarray:
    """Compute each event's log10 probability, backing off from the longest context to the root.

    `keys` must be sorted and cover complete subtrees.
    """
    probability = np.ones(len(keys))
    escaping = np.ones(len(keys), bool)
    higher_order = None
    for length in range(order, -1, -1):
        level = _Level(keys >> 8 * (order - length), length, counts, bigram_counts)
        total, n_distinct = level.total, level.kinds
        if higher_order:
            total = total - higher_order.excluded_from(level)
            n_distinct = n_distinct - higher_order.kinds
        # Skip contexts with no bytes left after exclusion, with no escape penalty.
        is_active = escaping & (n_distinct > 0)
        weight = np.where(level.count > 0, level.count, n_distinct)
        probability[is_active] *= weight[is_active] / (total + n_distinct)[is_active]
        escaping &= level.count == 0
        higher_order = level
    probability[escaping] /= 256 - higher_order.kinds[escaping]
    return np.log10(probability)


class _Level:
    """Per-event trie node statistics for contexts of `length` bytes.

    `count` is how often the event's byte followed its context, `total` is how often any byte did,
    and `kinds` is the number of distinct bytes that did. `bigram_counts[byte, previous byte]`
    covers the whole corpus.
    """

    def __init__(
        self,
        keys: np.ndarray,
        length: int,
        counts: np.ndarray,
        bigram_counts: np.ndarray,
    ):
        symbols, self._nodes = np.divmod(keys, 256**length)
        self._table = None
        if length < 2:
            self._table = (
                bigram_counts if length else bigram_counts.sum(axis=1, keepdims=True)
            )
            self.count = self._table[symbols, self._nodes]
            self.total = self._table.sum(axis=0)[self._nodes]
            self.kinds = np.count_nonzero(self._table, axis=0)[self._nodes]
        else:
            self._nodes = np.unique(self._nodes, return_inverse=True)[1]
            is_first = run_start_mask(keys)
            run_ids = np.cumsum(is_first) - 1
            self.count = np.bincount(run_ids, counts)[run_ids]
            self._stands_for_byte = is_first & (self.count > 0)
            self.total, self.kinds = self._per_node(counts), self._per_node(
                self._stands_for_byte
            )

    def excluded_from(self, lower_order: "_Level") -> np.ndarray:
        """Return the total count in the next shorter context of the bytes seen in each context."""
        if self._table is not None:
            return (self._table.sum(axis=1) @ (self._table > 0))[self._nodes]
        return self._per_node(lower_order.count * self._stands_for_byte)

    def _per_node(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._nodes, values)[self._nodes]
