import math

import numpy as np
import pytest

from tallyhouse.llm.embedding_duplicates import (
    IndexSettings,
    embedding_duplicate_classes,
)
from tallyhouse.llm.multi_index import MultiIndex
from tests.llm.support import find_connected_components, table, add_conflicting_columns
from tests.support import collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def around(centroids, noise, rng):
    return normalize_vectors(centroids) + noise * normalize_vectors(
        rng.normal(size=centroids.shape)
    )


def compute_exact_adjacency(vectors):
    return (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def collect_duplicate_classes(spark, vectors, **settings):
    df = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    return collect_rows(
        embedding_duplicate_classes(df, IndexSettings(**settings)).orderBy("vec_id")
    )


def test_nearest_cells_are_ordered_by_distance():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(300, 9)))
    index = MultiIndex.fit(vectors, codewords=6, seed=0)
    centroids = np.array(
        [[*front, *back] for front in index.front for back in index.back]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for depth in (1, 4, 36):
        assert (
            index.nearest_cells(vectors, depth) == cells_by_distance[:, :depth]
        ).all()


def test_recall_for_pairs_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(2000, 64))
    noise = rng.uniform(0.4, 0.52, (2000, 1))
    vectors = np.vstack([originals, around(originals, noise, rng)])
    expected = compute_exact_adjacency(vectors).sum(axis=1)
    rows = collect_duplicate_classes(spark, vectors, cell_size=8)
    actual = np.array([row["n_links"] for row in rows])
    assert 2000 < expected.sum() < 3800 and (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.98 and rows[0]["recall"] >= 0.99


def test_large_cluster_link_counts_are_exact_across_tiles_and_anchors(spark):
    rng = np.random.default_rng(2)
    tight, loose, duplicates = (
        np.tile(rng.normal(size=16), (n, 1)) for n in (400, 150, 60)
    )
    noise = rng.uniform(0, 0.3, (400, 1))
    unrelated = rng.normal(size=(300, 16))
    vectors = np.vstack(
        [
            around(tight, noise, rng),
            around(loose, 0.4, rng),
            duplicates,
            tight[:9],
            unrelated,
        ]
    )
    adjacency = compute_exact_adjacency(vectors)
    rows = collect_duplicate_classes(
        spark, vectors, block_size=24, target_recall=1, recall_queries=len(vectors)
    )
    assert [row["n_links"] for row in rows] == adjacency.sum(axis=1).tolist()
    expected = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert {row["vec_id"]: row["component_id"] for row in rows} == expected
    assert {row["vec_id"] for row in rows if row["kept"]} == set(expected.values())


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]] * 2
    similar = [[1e300, 2e300], [1e-300, 2e-300], [1.0, 2.0, 0.0], [1.0, 2.0]]
    rows = [
        *enumerate([*invalid, *similar, [-1.0, -2.0]]),
        (15, similar[3]),
        (None, similar[3]),
    ]
    df = add_conflicting_columns(
        table(spark, rows, EMBEDDING_SCHEMA), "vector", "node", "kept", "digest"
    )
    actual = collect_rows(
        embedding_duplicate_classes(df).orderBy("vec_id").drop("recall")
    )
    assert [tuple(row.values()) for row in actual] == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 3, 12, vec_id == 12) for vec_id in range(12, 16)),
        (16, 0, 16, True),
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_handles_empty_and_single_row_input(spark, count):
    assert [
        row["n_links"] for row in collect_duplicate_classes(spark, np.ones((count, 1)))
    ] == [0] * count
