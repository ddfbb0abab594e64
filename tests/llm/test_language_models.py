import math
import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.language_models import count_words, score_texts, unigram_model
from tallyhouse.llm.ppm import count_contexts, ppm_model
from tallyhouse.llm.tallies import Layout
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_rows


class ReferencePpm:
    """Byte-by-byte reference implementation of PPM with escape method C and exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for context, byte in (event for text in texts for event in self.events(text)):
            for start in range(order + 1):
                self.seen[context[start:]][byte] += 1

    def events(self, text):
        data = b"\xff" * self.order + (text or "").encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, byte):
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                b: n for b, n in self.seen[context[start:]].items() if b not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if byte in counts:
                return probability * counts[byte] / denominator
            probability *= len(counts) / denominator if counts else 1
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def score(self, text):
        event_counts = Counter(self.events(text)).items()
        return sum(
            count * math.log10(self.probability(*event))
            for event, count in event_counts
        )


def generate_random_texts(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aabbcAé \n", k=rng.randint(0, 50))) for _ in range(count)
    ]


SHARDED_LAYOUT = Layout(shards=5, buckets=11)
TRAINING_TEXTS = [
    *generate_random_texts(1, 60),
    *generate_random_texts(1, 5),
    None,
    generate_text(1, 300),
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[:20],
    *generate_random_texts(2, 30),
    *EDGE_CASE_TEXTS,
    generate_text(2, 400) * 150,
]


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(TRAINING_TEXTS, 3)
    for context in (b"aab", b"\xff\xff\xff", b"zzb", b"###"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_ppm_matches_hand_computed_score(spark):
    # "b" escapes the start context (1/2), skips a fully excluded context, and has probability 1/4
    # once "a" is excluded. The end-of-text marker then follows "b" with probability 1/2.
    model = ppm_model(count_contexts(documents(spark, ["ab"]), order=2), order=2)
    (row,) = collect_rows(score_texts(documents(spark, ["b"]), [model]))
    assert (row["score"], row["bits_per_byte"]) == pytest.approx(
        (math.log10(1 / 16), 2)
    )


@pytest.mark.parametrize("order", [2, 4, 6])
def test_ppm_matches_reference_implementation(spark, order):
    model = ppm_model(count_contexts(documents(spark, TRAINING_TEXTS), order), order)
    docs = add_conflicting_columns(
        documents(spark, SCORING_TEXTS), "shard", "score", "key"
    )
    rows = collect_rows(
        score_texts(docs, [model], layout=SHARDED_LAYOUT).orderBy("doc_id")
    )
    reference = ReferencePpm(TRAINING_TEXTS, order)
    assert [row["score"] for row in rows] == pytest.approx(
        list(map(reference.score, SCORING_TEXTS))
    )


def test_unigram_baseline_matches_reference_counts(spark):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    model = unigram_model(count_words(documents(spark, TRAINING_TEXTS)))
    rows = collect_rows(
        score_texts(documents(spark, SCORING_TEXTS), [model], layout=SHARDED_LAYOUT)
    )
    assert len(rows) == len(SCORING_TEXTS)
    for row in rows:
        train_counts = [
            counts[token] for token in tokenize(SCORING_TEXTS[row["doc_id"]])
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(train_counts),
            len(train_counts) - train_counts.count(0),
        )
        assert row["train_tokens"] == counts.total()
        expected_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in train_counts
        )
        assert row["base_score"] == pytest.approx(expected_score, rel=1e-9)


def test_untrained_models_handle_duplicate_ids_null_ids_and_empty_input(spark):
    empty_docs = documents(spark, [])
    models = [
        unigram_model(count_words(empty_docs)),
        ppm_model(count_contexts(empty_docs)),
    ]
    rows = collect_rows(
        score_texts(table(spark, [(1, "a b"), (1, "a b"), (None, None)]), models)
    )
    assert Counter(row["doc_id"] for row in rows) == {1: 2, None: 1}
    assert [row["bits_per_byte"] for row in rows] == pytest.approx([8] * 3)
    assert {
        (row["n_known"], row["train_tokens"], row["base_score"]) for row in rows
    } == {(0, 0, 0)}
    assert collect_rows(score_texts(empty_docs, models)) == []
