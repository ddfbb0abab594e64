import math

import numpy as np
import pytest

from tallyhouse.llm.top_k import quantize, threshold_search, top_k_inner_products
from tests.llm.support import table, add_conflicting_columns
from tests.support import collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def collect_ranked_rows(df):
    return [tuple(row.values()) for row in collect_rows(df.orderBy("query_id", "rank"))]


@pytest.mark.parametrize("dimensions, largest", [(1, 1), (3, 2), (16, 30), (2, 2**30)])
def test_threshold_search_matches_brute_force(dimensions, largest):
    rng = np.random.default_rng(dimensions)
    queries, candidates = np.split(
        rng.integers(-largest, largest + 1, (740, dimensions)), [40]
    )
    for query_batch in (queries, queries[:1], queries[:1] * 0):
        scores = query_batch @ candidates.T
        top_k = threshold_search(query_batch, candidates, 7)
        assert (top_k.rows == np.argsort(-scores, axis=1, kind="stable")[:, :7]).all()
        assert (top_k.scores == np.take_along_axis(scores, top_k.rows, axis=1)).all()


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(0)
    queries, candidates = (
        (1000 * rng.normal(size=(n, 3))).astype(int) for n in (20, 20_000)
    )
    assert threshold_search(queries, candidates, 5).depth.max() < 1500


def test_block_merge_breaks_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (150, 4))
    vectors[::3] = [3, 3, -3, 2]
    df = add_conflicting_columns(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA),
        "tile",
        "score",
        "rank",
    )
    result = top_k_inner_products(
        df.filter("vec_id % 7 = 0"),
        df.union(df),
        6,
        True,
        query_block=8,
        candidate_block=40,
    )
    expected = []
    for query_id in range(0, 150, 7):
        scores = (vectors @ vectors[query_id]).tolist()
        top_ids = sorted(
            set(range(150)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:6]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert collect_ranked_rows(result) == expected


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [3e38, 1.0],
        [1e9, 1.0],
    ]
    rows = [*enumerate([[0.5, -0.01], [1.0], [], *invalid_vectors]), (None, [1.0, 1.0])]
    df = table(spark, rows, "vec_id long, embedding array<float>")
    df = df.withColumn("embedding", quantize("embedding", 64))
    result = top_k_inner_products(df.filter("vec_id <> 1"), df, 20, exclude_own_id=True)
    assert collect_ranked_rows(result) == [
        (0, 1, 1, 32 * 64),
        (0, 2, 2, 0),
        (2, 1, 0, 0),
        (2, 2, 1, 0),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    assert collect_ranked_rows(top_k_inner_products(empty_df, single_row_df, 3)) == []
    assert collect_ranked_rows(top_k_inner_products(single_row_df, empty_df, 3)) == []
