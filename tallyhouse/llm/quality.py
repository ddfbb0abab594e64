"""Train and apply a text quality model using ordinal regression on hashed features.

Features are words, word stems, word shapes (case, digits and punctuation), and n-gram repetition
counts. Each feature's value is a root of its relative frequency within its feature group. This
normalizes for text length while still letting a few words contribute to the score of a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import (
    broadcast_model,
    hash_sample_prefilter,
    valid_text,
    with_arrow_columns,
)
from tallyhouse.llm.ordinal import MAX_WEIGHTS, SparseRows, fit_calibrated, logistic
from tallyhouse.llm.texts import (
    ALPHANUMERIC,
    NOT_SPACE,
    TextBytes,
    hash_shingles,
    split_batch,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import checkpoint

# Maps each byte to its word shape symbol. Punctuation and whitespace map to themselves.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[0x80:] = ord("a")
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")

_PHRASE_WORDS = 3
# Short and long stems let the model generalize to a word's inflections and compounds.
_STEM_BYTES = (4, 7)
# (scale, exponent) applied to relative frequencies. A text has far more lexical features than
# structural ones, so lexical features would dominate if both used the same exponent.
_WORDING, _FORM = (4, 0.5), (3, 0.25)
_FOLDS = 3
_SAMPLE_TASKS = 16
_EXAMPLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model over the ascending training `grades`, with thresholds between adjacent ones."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= g) for each text and each grade g."""
        scores = hashed_features(texts, len(self.weights)).times(self.weights)
        return logistic(scores[:, None] - np.append(-np.inf, self.thresholds))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    max_examples: int = 20_000,
    max_bytes: int = 48 * 2**20,
    num_features: int = 2**18,
    max_weights: int = MAX_WEIGHTS,
    ridge: float = 0.1,
    max_steps: int = 80,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to `ratings`, where a higher numeric grade means higher quality.

    Trains on a sample of untruncated rated texts, determined by `seed` and capped at `max_examples`
    texts and `max_bytes` in total. Ratings with no grade or no matching document are ignored. Rows
    are deduplicated, and a document with several distinct grades yields one example per grade.

    Only the `max_weights` most informative of the `num_features` hashed features get a weight.
    Thresholds are calibrated by cross-validation, unless a grade is too rare to be in every fold.
    """
    texts = docs.select(F.col(id_col).alias("id"), valid_text(text_col).alias("text"))
    texts = texts.selectExpr("*", "octet_length(text) AS bytes")
    grades = ratings.select(id_col, F.col(grade_col).cast("double")).toDF("id", "grade")
    rated_df = checkpoint(
        lookup_join(texts.drop("text"), grades.dropna().distinct(), "id", how="inner")
        .filter(f"bytes <= {max_bytes}")
        .distinct()
        .selectExpr("*", f"xxhash64({seed}, id, grade, bytes) AS draw")
    )
    sampled_ratings_df = (
        rated_df.filter(
            hash_sample_prefilter(F.col("draw"), max_examples, rated_df.count())
        )
        .orderBy("draw")
        .limit(max_examples)
        .selectExpr("*", "sum(bytes) OVER (ORDER BY draw) AS bytes_so_far")
        .filter(f"bytes_so_far <= {max_bytes}")
    )

    def extract_features(batch: pa.Array) -> Iterator[tuple]:
        for columns, values, offsets in (
            hashed_features(chunk, num_features) for chunk in split_batch(batch)
        ):
            yield arrays.to_list_array(columns, offsets), arrays.to_list_array(
                values, offsets
            )

    sample_df = (
        texts.join(F.broadcast(sampled_ratings_df), ["id", "bytes"])
        .dropDuplicates(["draw"])
        .repartition(_SAMPLE_TASKS, "draw")
        .sortWithinPartitions("draw")
    )
    sample_df = with_arrow_columns(
        sample_df,
        F.col("text"),
        extract_features,
        "slots array<int>, sizes array<float>",
    )
    examples = sample_df.select("grade", "slots", "sizes").toArrow()

    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(num_features))
    fold_bounds = np.linspace(0, len(examples), _FOLDS + 1, dtype=int)
    folds = [
        _to_sparse_batches(examples[start:end]) for start, end in pairwise(fold_bounds)
    ]
    weights, thresholds = fit_calibrated(
        folds, levels, num_features, ridge, max_steps, max_weights
    )
    return QualityModel(grades, thresholds, weights)


def grade_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `expected_grade`, `median_grade`, `tail_probability` and `kept` to every row.

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true when that is at least
    `min_probability`. Null and empty texts have no features, so only the thresholds determine their
    scores. A model trained on a single grade predicts it for every text. A model trained on no
    examples keeps every row and leaves the other columns null.
    """
    score_cols = ("expected_grade", "median_grade", "tail_probability")
    if not len(model.grades):
        null_scores = dict.fromkeys(score_cols, F.lit(None).cast("double"))
        return docs.withColumns({**null_scores, "kept": F.lit(True)})
    model_broadcast = broadcast_model(docs.sparkSession, model)
    grades = model.grades

    def score_batch(batch: pa.Array) -> Iterator[tuple]:
        for tail_probs in map(
            model_broadcast.value.tail_probabilities, split_batch(batch)
        ):
            yield (
                (tail_probs * np.diff(grades, prepend=0)).sum(axis=1),
                grades[(tail_probs >= 0.5).sum(axis=1) - 1],
                tail_probs[:, grades >= min_grade].max(axis=1, initial=0),
            )

    schema = ", ".join(f"{name} double" for name in score_cols)
    graded_df = with_arrow_columns(docs, valid_text(text_col), score_batch, schema)
    return graded_df.withColumn("kept", F.col("tail_probability") >= min_probability)


def hashed_features(texts: pa.Array, num_features: int) -> SparseRows:
    """Return a sparse feature vector for each text, hashed into `num_features` columns."""
    lowercased = TextBytes.of(pc.utf8_lower(texts))
    spans = lowercased.words(ALPHANUMERIC)
    word_hashes = lowercased.hashes(spans)
    ngram_hashes, ngram_offsets = hash_shingles(
        word_hashes, spans.offsets, _PHRASE_WORDS
    )
    ngram_counts = arrays.row_value_counts(ngram_hashes, ngram_offsets)[1]
    repetition_hashes = np.repeat(arrays.mix64(np.frexp(ngram_counts)[1]), ngram_counts)

    shape_hashes, shape_offsets = _hash_word_shapes(texts)
    stems = map(spans.stems, _STEM_BYTES)
    # Per group: hashes, their offsets, offsets for the frequency denominator, and (scale, exponent).
    feature_groups = (
        (word_hashes, spans.offsets, spans.offsets, _WORDING),
        *(
            (arrays.mix64(lowercased.hashes(s)), s.offsets, spans.offsets, _WORDING)
            for s in stems
        ),
        (shape_hashes, shape_offsets, shape_offsets, _FORM),
        (repetition_hashes, ngram_offsets, ngram_offsets, _FORM),
    )
    flat_indices, values = [], []
    for hashes, offsets, denominator_offsets, (scale, exponent) in feature_groups:
        indices = arrays.offsets_to_row_indices(offsets) * num_features + (
            hashes % num_features
        ).view(np.int64)
        indices, counts = np.unique(indices, return_counts=True)
        flat_indices.append(indices)
        frequencies = (
            counts / np.diff(denominator_offsets)[indices // num_features]
        ).astype(np.float32)
        values.append(scale * frequencies**exponent)
    flat_indices = np.concatenate(flat_indices)
    values = np.concatenate(values)
    order = np.argsort(flat_indices, kind="stable")
    rows, columns = np.divmod(flat_indices[order], num_features)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(columns.astype(np.int32), values[order], offsets)


def _to_sparse_batches(examples: pa.Table) -> list[SparseRows]:
    return [
        SparseRows(
            arrays.from_list_array(batch["slots"])[0],
            *arrays.from_list_array(batch["sizes"]),
        )
        for batch in examples.to_batches(_EXAMPLE_BATCH_SIZE)
    ]


def _hash_word_shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word shape hashes and offsets. Repeated symbols collapse: `Buy!!!` becomes `Aa!`."""
    data, offsets = TextBytes.of(texts)
    symbols = _BYTE_SHAPE_TABLE.take(data)
    is_run_start = np.append(arrays.run_start_mask(symbols), True)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    shapes = TextBytes(symbols[run_starts[:-1]], np.searchsorted(run_starts, offsets))
    tokens = shapes.words(NOT_SPACE)
    # Invert the bits so that the shape "a" does not collide with the word "a".
    return ~shapes.hashes(tokens), tokens.offsets
