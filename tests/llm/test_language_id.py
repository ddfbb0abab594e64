import math

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language_id import (
    Landmarks,
    identify_language,
    train_language_classifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_rows

# Synthetic languages with partially overlapping alphabets.
ALPHABETS = {"north": "aeiklmnst", "south": "aeobdgrst", "east": "абвгдеиклм"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (generate_text(seed, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(30)
    ]
    rows += [rows[0]] * 50 + [(None, "void"), ("123", "void"), ("no label", None)]
    return add_conflicting_columns(table(spark, rows, LABELLED_SCHEMA), "draw", "rank")


@pytest.fixture(scope="module")
def classifier(examples):
    return train_language_classifier(examples, max_examples=60, landmarks=12)


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        data = text.lower().encode()
        return {data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)}

    def kernel(a, b):
        return len(extract_ngrams(a) & extract_ngrams(b)) / math.sqrt(
            len(extract_ngrams(a)) * len(extract_ngrams(b)) or 1
        )

    passages = [generate_text(seed, 300) for seed in range(9)] + ["Größe", "a"]
    texts = ["", "A", "größer als", "ab" * 999, generate_text(3, 2000), "日本"]
    landmarks = Landmarks(passages, 4)
    expected = [[kernel(t, p) for p in passages] for t in texts]
    assert landmarks.kernels(pa.array(texts)) == pytest.approx(np.array(expected))

    coefficients = np.random.default_rng(0).normal(size=(len(passages), 3))
    product = landmarks.product(
        pa.array(texts), landmarks.per_gram(coefficients).__getitem__, 3
    )
    assert product == pytest.approx(expected @ coefficients)


def test_classifies_unseen_documents_using_full_text(spark, classifier):
    rows = [
        (generate_text(seed, 12, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in range(100, 120)
    ]
    rows.append(("1 " * 200_000 + generate_text(7, 50, ALPHABETS["east"]), "east"))
    predictions = collect_rows(
        identify_language(table(spark, rows, LABELLED_SCHEMA), classifier)
    )
    assert classifier.languages == ("east", "north", "south")
    assert [row["lang_pred"] for row in predictions] == [
        row["lang"] for row in predictions
    ]
    assert min(row["score"] for row in predictions) > 0.5


def test_handles_edge_case_texts_and_conflicting_columns(spark, classifier):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "score", "lang_pred"
    )
    predictions = collect_rows(identify_language(docs, classifier))
    assert (
        len(predictions) == 2 * len(EDGE_CASE_TEXTS)
        and list(predictions[0]) == docs.columns
    )
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ALPHABETS and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_training_does_not_depend_on_partitioning(examples, classifier):
    retrained = train_language_classifier(
        examples.repartition(5), max_examples=60, landmarks=12
    )
    assert retrained.weights == pytest.approx(classifier.weights)


@pytest.mark.parametrize("filler", ["text", "string(id)"], ids=["copies", "no letters"])
def test_duplicate_and_invalid_rows_do_not_displace_training_examples(spark, filler):
    rows = [
        (generate_text(seed, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    filler_df = spark.range(20_000).crossJoin(table(spark, rows[:1], LABELLED_SCHEMA))
    docs = table(spark, rows, LABELLED_SCHEMA).union(
        filler_df.selectExpr(filler, "lang")
    )
    trained = train_language_classifier(docs, max_examples=60, landmarks=60)
    assert (trained.landmarks.count, trained.languages) == (
        60,
        ("east", "north", "south"),
    )


def test_predicts_undetermined_without_training_examples(spark):
    untrained = train_language_classifier(table(spark, [], LABELLED_SCHEMA))
    (row,) = collect_rows(
        identify_language(documents(spark, ["some words"]), untrained)
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert collect_rows(identify_language(documents(spark, []), untrained)) == []
