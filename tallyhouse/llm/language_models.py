"""Score texts with count-based language models trained on a full corpus.

A model is a table of counts. It is never pruned, collected or broadcast: each shard of texts looks
up only the entries it needs.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import row_sums
from tallyhouse.llm.columns import text_or_empty, valid_text
from tallyhouse.llm.tallies import ShardLookup, Layout, totals
from tallyhouse.llm.texts import NOT_SPACE, TextBytes, split_batch
from tallyhouse.sources.scratch import checkpoint

SHARD_BYTES = 24 * 2**20
# Maps a batch of texts to the 64-bit keys of the events a model predicts, plus per-text offsets.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_COUNT_BATCH_BYTES = 2**21
# The end-of-text token uses the hash of the empty word.
_END_OF_TEXT = 0


class LanguageModel(NamedTuple):
    """Model definition used by `score_texts`.

    `table` takes the distinct `key`s of all events to be scored and returns (`key`, `value`) rows.
    Missing keys default to 0. `summarise` aggregates a batch's event values and offsets into the
    output `columns`, which are declared as a DDL schema string.
    """

    events: EventExtractor
    table: Callable[[DataFrame], DataFrame]
    summarise: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]
    columns: str


def compute_layout(
    docs: DataFrame, text_col: str = "text", shard_bytes: int = SHARD_BYTES
) -> Layout:
    """Compute the shard layout from the total text size. Used by default when `layout` is omitted."""
    # Add a fixed per-row overhead, since even rows with empty text take up space.
    row_bytes = F.octet_length(text_or_empty(text_col)).cast("long") + 32
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
    return Layout.fitting(docs.sparkSession, total_bytes, shard_bytes)


def count_events(
    docs: DataFrame,
    events: EventExtractor,
    text_col: str = "text",
    layout: Layout | None = None,
) -> DataFrame:
    """Return the `count` of each event `key` across all texts, including duplicate rows."""
    layout = layout or compute_layout(docs, text_col)
    texts = docs.select(valid_text(text_col).alias("text"))
    return checkpoint(
        totals(layout.blocks_by_batch(texts, partial(_iter_event_keys, events)))
    )


def score_texts(
    docs: DataFrame,
    models: Sequence[LanguageModel],
    id_col: str = "doc_id",
    text_col: str = "text",
    layout: Layout | None = None,
) -> DataFrame:
    """Score each row, returning its integer id as `doc_id` and every model's output columns.

    Texts are shuffled once regardless of the number of models. A null text is scored as an empty
    one, which contains only the end-of-text token. Ids may be null or duplicated; each input row
    produces one output row.
    """
    layout = layout or compute_layout(docs, text_col)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), valid_text(text_col).alias("text")
    ).withColumn("shard", layout.shard_of("doc_id", "text"))

    all_entries = None
    for model_index, model in enumerate(models):
        blocks = layout.blocks_by_shard(texts, partial(_iter_event_keys, model.events))
        entries = layout.answers(blocks, model.table(totals(blocks).select("key")))
        entries = entries.withColumn("model", F.lit(model_index))
        all_entries = entries if all_entries is None else all_entries.union(entries)
    scorers = [(model.events, model.summarise) for model in models]

    def score_shard(shard: pa.Table, blocks: pa.Table) -> pa.Table:
        columns = {"doc_id": shard["doc_id"]}
        for model_index, (events, summarise) in enumerate(scorers):
            lookup = ShardLookup(blocks.filter(pc.equal(blocks["model"], model_index)))
            results = [
                summarise(lookup[keys], offsets)
                for keys, offsets in map(events, split_batch(shard["text"]))
            ]
            columns |= {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
        return pa.table(columns)

    schema = ", ".join(["doc_id long", *(model.columns for model in models)])
    return (
        texts.groupBy("shard")
        .cogroup(all_entries.groupBy("shard"))
        .applyInArrow(score_shard, schema)
    )


def count_words(
    docs: DataFrame, text_col: str = "text", layout: Layout | None = None
) -> DataFrame:
    """Compute word counts for `unigram_model`, keyed by a 64-bit hash of each word."""
    return count_events(docs, _extract_word_events, text_col, layout)


def unigram_model(counts: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Build a baseline unigram model with additive smoothing.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. All
    out-of-vocabulary words share one vocabulary entry. The model outputs `n_tokens`, `n_known`
    (tokens seen in training), `train_tokens` and `base_score` (the text's log10 probability).
    """
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    smoothed_total = total_tokens + smoothing * (vocab_size + 1)

    def summarise(
        token_counts: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(token_counts > 0, offsets).astype(np.int64),
            "train_tokens": np.full(len(offsets) - 1, total_tokens),
            "base_score": row_sums(
                np.log10((token_counts + smoothing) / smoothed_total), offsets
            ),
        }

    return LanguageModel(
        _extract_word_events,
        lambda _: counts.selectExpr("key", "count AS value"),
        summarise,
        "n_tokens long, n_known long, train_tokens long, base_score double",
    )


def _extract_word_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowered = TextBytes.of(pc.ascii_lower(texts))
    words = lowered.words(NOT_SPACE)
    keys = np.insert(
        lowered.hashes(words).view(np.int64), words.offsets[1:], _END_OF_TEXT
    )
    return keys, words.offsets + np.arange(len(words.offsets))


def _iter_event_keys(
    events: EventExtractor, rows: pa.Table | pa.RecordBatch
) -> Iterator[np.ndarray]:
    return (events(texts)[0] for texts in split_batch(rows["text"], _COUNT_BATCH_BYTES))
