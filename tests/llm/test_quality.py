import random

import numpy as np
import pytest

from tallyhouse.llm.ordinal import (
    SparseRows,
    fit_calibrated,
    fit_cumulative_link,
    penalised_loss,
)
from tallyhouse.llm.quality import grade_quality, train_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    add_conflicting_columns,
    words,
)
from tests.support import collect_rows

RATING_SCHEMA = "doc_id long, grade int"
GRADES = (1, 3, 4)


def text_of_grade(grade, seed):
    """Generate synthetic text: all caps (grade 1), with a placeholder toxic word (3), or clean."""
    tokens = random.Random(seed).choices(words(0, 400), k=60)
    if grade == 1:
        return " ".join(f"{word.upper()}!!" for word in tokens)
    return " ".join(tokens + ["rudeword"] * 2 * (grade == 3))


def dense_to_sparse_rows(matrix):
    n_rows, n_cols = matrix.shape
    return SparseRows(
        np.tile(np.arange(n_cols), n_rows),
        matrix.ravel(),
        np.arange(n_rows + 1) * n_cols,
    )


@pytest.fixture(scope="module")
def rated(spark):
    grades = [GRADES[i % 3] for i in range(240)]
    docs = documents(spark, [*map(text_of_grade, grades, range(240)), None])
    ratings = [
        *enumerate(grades),
        (0, grades[0]),
        (1, None),
        (None, 4),
        (999, 9),
        (240, 1),
    ]
    return add_conflicting_columns(docs.union(docs), "grade", "bytes", "id"), table(
        spark, ratings, RATING_SCHEMA
    )


@pytest.fixture(scope="module")
def model(rated):
    return train_quality_model(*rated)


@pytest.mark.parametrize(
    "scales", [1.0, np.array([0.3, 1, 4])], ids=["plain", "scaled"]
)
def test_gradient_matches_finite_differences(scales):
    rng = np.random.default_rng(0)
    batches = [dense_to_sparse_rows(rng.normal(size=(n, 3))) for n in (7, 13)]
    loss_args = (batches, np.arange(20) % 4, 3, 0.5, scales)
    params = rng.normal(size=6)
    numerical_gradient = [
        (
            penalised_loss(params + step, *loss_args)[0]
            - penalised_loss(params - step, *loss_args)[0]
        )
        / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert penalised_loss(params, *loss_args)[1] == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(30_000, 3))
    weights = [2, -1, 0]
    thresholds = [-2, 0.5, 1]
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=30_000))
    fitted = fit_cumulative_link(
        [dense_to_sparse_rows(features)], levels, 3, ridge=0.001, max_steps=200
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.07)


def test_max_weights_selects_most_informative_features():
    features = np.random.default_rng(3).random((600, 50)) < 0.3
    levels = 1 + features[:, 7] - features[:, 31]
    row_idx, col_idx = np.nonzero(features)
    rows = SparseRows(
        col_idx, np.ones(len(row_idx)), np.searchsorted(row_idx, np.arange(601))
    )
    weights, _ = fit_cumulative_link(
        [rows], levels, 50, ridge=0.1, max_steps=50, max_weights=2
    )
    assert np.flatnonzero(weights).tolist() == [7, 31] and weights[7] > 0 > weights[31]


def test_calibration_reduces_held_out_loss_of_overfitted_model():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(3300, 200))
    levels = np.searchsorted([-3, -1.5], 2 * features[:, 0] + rng.logistic(size=3300))
    batches = [dense_to_sparse_rows(rows) for rows in np.split(features[:300], 3)]

    def compute_held_out_loss(weights, thresholds):
        params = np.concatenate([weights, thresholds[:1], np.log(np.diff(thresholds))])
        return penalised_loss(
            params, [dense_to_sparse_rows(features[300:])], levels[300:], 200, ridge=0
        )[0]

    fit_args = (levels[:300], 200, 0.01, 200)
    calibrated_loss = compute_held_out_loss(
        *fit_calibrated([[batch] for batch in batches], *fit_args)
    )
    assert (
        calibrated_loss
        < compute_held_out_loss(*fit_cumulative_link(batches, *fit_args)) / 2
    )


def test_calibration_is_skipped_when_level_is_too_rare_for_all_folds():
    batches = [
        dense_to_sparse_rows(np.array(rows))
        for rows in ([[-1.0], [1.0]], [[2.0]], [[3.0]])
    ]
    fit_args = (np.array([0, 1, 1, 1]), 1, 0.1, 50)
    fitted = np.concatenate(fit_calibrated([[batch] for batch in batches], *fit_args))
    assert fitted == pytest.approx(
        np.concatenate(fit_cumulative_link(batches, *fit_args))
    )


def test_trains_with_fewer_ratings_than_folds(spark):
    docs = documents(spark, [text_of_grade(1, 0), text_of_grade(4, 1)])
    trained_model = train_quality_model(
        docs, table(spark, [(0, 1), (1, 4)], RATING_SCHEMA)
    )
    rows = collect_rows(
        grade_quality(docs, trained_model, min_grade=4).orderBy("doc_id")
    )
    assert [row["kept"] for row in rows] == [False, True]


def test_recognises_unseen_word_forms_by_stem(spark):
    # Synthetic data: no two texts share the same form of the placeholder toxic word.
    texts = [
        text_of_grade(3 + n % 2, n).replace("rudeword", f"rudeword{n}")
        for n in range(160)
    ]
    docs = documents(spark, texts)
    ratings = [(n, 3 + n % 2) for n in range(120)]
    trained_model = train_quality_model(docs, table(spark, ratings, RATING_SCHEMA))
    rows = collect_rows(
        grade_quality(docs.filter("doc_id >= 120"), trained_model, 4).orderBy("doc_id")
    )
    assert [row["kept"] for row in rows] == [False, True] * 20


def test_predicts_grades_of_unseen_texts(spark, model):
    grades = [GRADES[i % 3] for i in range(90)]
    docs = documents(spark, map(text_of_grade, grades, range(1000, 1090)))
    rows = collect_rows(grade_quality(docs, model, min_grade=4).orderBy("doc_id"))
    assert (
        model.grades.tolist() == list(GRADES)
        and model.thresholds[0] < model.thresholds[1]
    )
    assert [row["median_grade"] for row in rows] == grades
    assert [row["kept"] for row in rows] == [grade == 4 for grade in grades]
    assert [row["expected_grade"] for row in rows] == pytest.approx(grades, abs=0.3)


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, text_of_grade(4, 1) * 3000]
    docs = add_conflicting_columns(documents(spark, texts), "kept", "expected_grade")
    rows = collect_rows(grade_quality(docs, model, min_grade=3, min_probability=0.9))
    assert len(rows) == len(texts)
    assert all(1 <= row["expected_grade"] <= 4 for row in rows)
    assert all(row["kept"] == (0.9 <= row["tail_probability"] <= 1) for row in rows)


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_bytes": 10}], ids=str)
def test_training_sample_respects_size_limits(spark, rated, bound):
    tiny_model = train_quality_model(*rated, **bound)
    (row,) = collect_rows(
        grade_quality(documents(spark, ["any text"]), tiny_model, min_grade=0)
    )
    assert tiny_model.grades.tolist() == [row["expected_grade"]] and row["kept"]


def test_keeps_all_documents_when_ratings_are_empty(spark, model):
    docs = documents(spark, ["some text"])
    untrained_model = train_quality_model(docs, table(spark, [], RATING_SCHEMA))
    (row,) = collect_rows(grade_quality(docs, untrained_model, min_grade=4))
    assert row["kept"] and row["expected_grade"] is None
    assert collect_rows(grade_quality(documents(spark, []), model, min_grade=4)) == []
