"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the distinct byte n-grams, up to a maximum length, that
two texts share. It is normalised so that self-similarity is 1. A one-vs-rest classifier is trained
with kernel ridge regression. The Nyström approximation restricts the solution to kernels against a
small set of landmark passages, so tasks only need to sum small matrices.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    from_list_array,
    matrix_to_list_array,
    offsets_to_row_indices,
    run_start_mask,
)
from tallyhouse.llm.columns import (
    broadcast_model,
    hash_sample_prefilter,
    valid_text,
    with_arrow_columns,
)
from tallyhouse.llm.texts import BOUNDARY, TextBytes, split_batch
from tallyhouse.operators.ranking import with_group_row_number
from tallyhouse.sources.scratch import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_LANDMARK_CHARS = 2000
_TEXT_BATCH_SIZE = 128
_NGRAM_BATCH_SIZE = 4096
_TRAINING_TASKS = 16


class Landmarks:
    """N-gram vocabulary and bit-packed presence matrix for the landmark passages."""

    def __init__(self, passages: Sequence[str], max_ngram_length: int):
        self._longest = max_ngram_length
        self.count = len(passages)
        passage_indices, ngrams = _extract_distinct_ngrams(
            pa.array(passages, pa.string()), max_ngram_length
        )
        vocabulary, ngram_ids = np.unique(ngrams, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        self._bits = np.zeros((len(vocabulary), -(-self.count // 8)), np.uint8)
        np.bitwise_or.at(
            self._bits,
            (ngram_ids, passage_indices // 8),
            (128 >> passage_indices % 8).astype(np.uint8),
        )
        self._norms = _norms(passage_indices, self.count)

    def kernels(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return self.product(texts, self._presence, self.count) / self._norms

    def per_gram(self, coefficients: np.ndarray) -> np.ndarray:
        """Return n-gram weights whose `product` with texts equals `kernels(texts) @ coefficients`."""
        weights = np.empty((len(self._bits), coefficients.shape[1]))
        for start in range(0, len(weights), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            weights[batch] = self._presence(batch) @ (
                coefficients / self._norms[:, None]
            )
        return weights

    def product(self, texts: pa.Array, get_rows: Callable, width: int) -> np.ndarray:
        """Multiply the texts' unit presence vectors by a matrix with one row per known n-gram."""
        text_indices, ngrams = _extract_distinct_ngrams(texts, self._longest)
        ngram_ids = self._vocabulary.get_indexer(ngrams)
        # Out-of-vocabulary n-grams get index -1, which maps to an unused last column.
        occurs = np.zeros(len(self._bits) + 1, bool)
        occurs[ngram_ids] = True
        used_ids = np.flatnonzero(occurs[:-1])
        presence = np.zeros((len(texts), len(used_ids) + 1), bool)
        presence[text_indices, (np.cumsum(occurs) - 1)[ngram_ids]] = True

        result = np.zeros((len(texts), width))
        for start in range(0, len(used_ids), _NGRAM_BATCH_SIZE):
            rows = get_rows(used_ids[start : start + _NGRAM_BATCH_SIZE])
            result += presence[:, start : start + len(rows)].astype(rows.dtype) @ rows
        return result / _norms(text_indices, len(texts))[:, None]

    def _presence(self, ngram_ids: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[ngram_ids], axis=1, count=self.count).astype(
            np.float32
        )


@dataclass(frozen=True)
class LanguageClassifier:
    """Trained classifier with one weight per landmark n-gram and language, regardless of corpus size."""

    languages: tuple[str, ...]
    landmarks: Landmarks
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        outputs = self.landmarks.product(
            texts, self.weights.__getitem__, len(self.languages)
        )
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        clipped = np.maximum(outputs, 0)
        scores = clipped.max(axis=1) / np.maximum(
            clipped.sum(axis=1), np.finfo(float).tiny
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[outputs.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.round(
            scores * has_letter, 6
        )


def train_language_classifier(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_examples: int = 20_000,
    landmarks: int = 256,
    max_ngram_length: int = 4,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageClassifier:
    """Train a classifier on labelled rows whose text contains at least one letter.

    Up to `max_examples` distinct texts are sampled using `seed`, with an equal quota per language.
    Texts are not truncated, and duplicates count once. Each landmark is a passage from a different
    sampled text, with at least one per language. If no rows qualify, the classifier predicts `und`
    for every text.
    """
    if not 1 <= max_ngram_length <= 6:
        raise ValueError("N-grams can be from 1 to 6 bytes long")
    docs = docs.select(F.col(lang_col).cast("string"), valid_text(text_col)).toDF(
        "lang", "text"
    )
    examples = _sample_examples(docs.where("lang IS NOT NULL"), max_examples, seed)
    languages = sorted(
        row.lang for row in examples.where("rank = 1").select("lang").collect()
    )
    if not languages:
        return LanguageClassifier((), Landmarks([], max_ngram_length), np.zeros((0, 0)))

    start = f"1 + int(pmod(draw, greatest(length(text) - {_LANDMARK_CHARS}, 0) + 1))"
    passages = examples.where(
        F.col("rank") <= max(landmarks // len(languages), 1)
    ).selectExpr(f"substring(text, {start}, {_LANDMARK_CHARS})")
    passages = sorted(row[0] for row in passages.collect())
    basis = Landmarks(passages, max_ngram_length)

    gram_matrix, moments = np.hsplit(
        _compute_normal_equations(examples, basis, languages), [basis.count]
    )
    penalty = np.vstack(
        [basis.kernels(batch) for batch in _iter_batches(pa.array(passages))]
    )
    coefficients = np.linalg.lstsq(gram_matrix + ridge * penalty, moments, rcond=1e-12)[
        0
    ]
    return LanguageClassifier(tuple(languages), basis, basis.per_gram(coefficients))


def identify_language(
    docs: DataFrame, classifier: LanguageClassifier, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` columns, based only on each row's full text.

    `score` is the predicted language's share of all positive regression outputs, from 0 to 1. Ties
    go to the language that sorts first. Null texts and texts without letters get `und` and score 0.
    """
    classifier_bc = broadcast_model(docs.sparkSession, classifier)
    return with_arrow_columns(
        docs,
        valid_text(text_col),
        lambda texts: map(classifier_bc.value.predict, _iter_batches(texts)),
        "lang_pred string, score double",
    )


def _sample_examples(labelled: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Return a sample stratified by language, with each text's hash (`draw`) and `rank` by hash."""
    eligible = labelled.where(F.col("text").rlike(r"\p{L}"))
    eligible = eligible.withColumn("draw", F.xxhash64(F.lit(seed), "lang", "text"))
    sizes = (
        eligible.select("lang", "draw")
        .distinct()
        .groupBy("lang")
        .count()
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > min(MAX_LANGUAGES, max_examples):
        raise ValueError("The language column has too many different values")
    quota = max_examples // max(len(sizes), 1)
    size_by_lang = F.create_map(*(F.lit(value) for row in sizes for value in row)).cast(
        "map<string, long>"
    )
    candidates = eligible.where(
        hash_sample_prefilter(F.col("draw"), quota, size_by_lang[F.col("lang")])
    )
    candidates = checkpoint(candidates.dropDuplicates(["lang", "draw"]))
    # Rank only the hashes to avoid shuffling all of a language's texts to a single task.
    ranks = with_group_row_number(candidates.drop("text"), "lang", ["draw"], "rank")
    return candidates.join(
        F.broadcast(ranks.where(f"rank <= {quota}")), ["lang", "draw"]
    )


def _compute_normal_equations(
    examples: DataFrame, basis: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute `K' [K Y]` for the example-landmark kernel matrix `K` and one-hot targets `Y`."""
    basis_bc = broadcast_model(examples.sparkSession, basis)
    shape = (basis.count, basis.count + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            kernels = np.vstack(
                [
                    basis_bc.value.kernels(chunk)
                    for chunk in _iter_batches(batch["text"])
                ]
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages))
            ]
            sums += kernels.T @ np.hstack([kernels, targets])
        yield pa.record_batch({"sums": matrix_to_list_array(sums.reshape(1, -1))})

    partial_sums = examples.repartition(_TRAINING_TASKS).mapInArrow(
        sum_partition, "sums array<double>"
    )
    return (
        from_list_array(partial_sums.toArrow()["sums"])[0]
        .reshape(-1, *shape)
        .sum(axis=0)
    )


def _iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
    return split_batch(texts, max_rows=_TEXT_BATCH_SIZE)


def _norms(text_indices: np.ndarray, n_texts: int) -> np.ndarray:
    return np.sqrt(np.maximum(np.bincount(text_indices, minlength=n_texts), 1))


def _extract_distinct_ngrams(
    texts: pa.Array, max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, n-gram) pairs. A leading sentinel bit encodes the n-gram length.

    A single sort covers all lengths because shorter n-grams are prefixes of the longest ones.
    """
    framed = TextBytes.of(pc.utf8_lower(texts)).framed(
        before=0, after=max_ngram_length - 1
    )
    keys = (framed.windows(">") >> 8 * (8 - max_ngram_length)).view(np.int64)
    keys |= offsets_to_row_indices(framed.offsets) << 8 * max_ngram_length
    keys = np.sort(keys[framed.data != BOUNDARY])
    text_indices, ngrams = [], []
    for length in range(max_ngram_length, 0, -1):
        keys = keys[run_start_mask(keys)]
        complete = keys[keys & 0xFF != BOUNDARY]
        text_indices.append(complete >> 8 * length)
        ngrams.append(complete & (256**length - 1) | 256**length)
        keys = keys >> 8
    return np.concatenate(text_indices), np.concatenate(ngrams)
