import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyhouse.llm.weighted_minhash import WeightedMinHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)
from tests.support import collect_by_key, collect_rows


def brute_force_classes(texts):
    def count_shingles(text):
        tokens = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
        starts = range(max(len(tokens) - 4, 1)) if tokens else ()
        return Counter(tuple(tokens[start : start + 5]) for start in starts)

    texts = [text or "" for text in texts]
    shingle_counts = {text: count_shingles(text) for text in texts}
    doc_frequency = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    smoothed_size = 1 + len(shingle_counts)
    idf = {
        key: 1 + math.log(smoothed_size / (1 + freq), smoothed_size)
        for key, freq in doc_frequency.items()
    }
    weights = {
        text: {key: (1 + math.log(tf)) * idf[key] for key, tf in counts.items()}
        for text, counts in shingle_counts.items()
    }

    def is_similar(left, right):
        left, right = weights[left], weights[right]
        overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
        return overlap > 0 and overlap >= 0.8 * (
            sum(left.values()) + sum(right.values()) - overlap
        )

    ids = range(len(texts))
    pairs = combinations(enumerate(texts), 2)
    return find_connected_components(
        ids, [(a, b) for (a, x), (b, y) in pairs if x == y or is_similar(x, y)]
    )


def apply_random_edits(base_words, num_edits, rng, replacements):
    edited = list(base_words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = rng.choice(replacements)
    return " ".join(edited)


@pytest.mark.parametrize("shift", [0, 10, 60, 300])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(shift):
    left, right = np.random.default_rng(shift).uniform(0.2, 9, (2, 300 + shift))
    left[300:], right[:shift] = 0, 0
    right[100:250] = left[100:250] * (shift < 100)
    minhash = WeightedMinHash(bands=1000, band_size=5, seed=1)
    signatures = [
        minhash.samples(np.flatnonzero(weights), weights[weights > 0])
        for weights in (left, right)
    ]
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.025
    )


def test_classes_match_brute_force(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Short one!", "short, ONE"]
    for cluster_seed in range(12):
        base_words = words(cluster_seed, rng.choice([30, 150, 600]))
        texts += [
            apply_random_edits(base_words, rng.randint(0, 8), rng, words(99, 500))
            for _ in range(6)
        ]
    # Sliding windows form a transitive chain: neighbours are similar, but the ends do not overlap.
    chain_words = words(50, 500)
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 300, 12)]
    texts += [
        f"{generate_text(60, 80)} {generate_text(seed, 80)}" for seed in range(61, 70)
    ]
    texts += [generate_text(70, 60_000), generate_text(70, 59_000)]

    expected = brute_force_classes(texts)
    assert 30 < len(set(expected.values())) < len(set(texts)) - 30
    docs = add_conflicting_columns(
        documents(spark, texts), "digest", "class_id", "kept", "bytes", "shard"
    )
    rows = collect_rows(
        near_duplicate_classes(docs, MinHashSettings(shard_bytes=100_000))
    )
    assert {row["doc_id"]: row["class_id"] for row in rows} == expected
    assert {row["doc_id"] for row in rows if row["kept"]} == set(expected.values())


def test_splitting_large_buckets_into_tiles_preserves_matches(spark):
    # A long shared prefix puts these in the same LSH buckets, but each has only one near-duplicate.
    prefix = generate_text(0, 300)
    texts = [
        f"{prefix} {generate_text(seed, 60)} {suffix}"
        for seed in range(1, 31)
        for suffix in ("x", "y")
    ]
    rng = random.Random(2)
    texts += [
        apply_random_edits(words(40, 200), 1, rng, words(41, 300)) for _ in range(60)
    ]
    texts += [generate_text(42, 20)] * 60

    expected = brute_force_classes(texts)
    assert len(set(expected.values())) >= 32
    classes = near_duplicate_classes(
        documents(spark, texts), MinHashSettings(tile_load=3000)
    )
    assert collect_by_key(classes, "doc_id", "class_id") == expected


def test_detects_near_duplicates_making_up_one_third_of_corpus(spark):
    rng = random.Random(3)
    near_duplicates = [
        apply_random_edits(words(0, 150), 1, rng, [f"change{i}"]) for i in range(400)
    ]
    docs = documents(
        spark, near_duplicates + [generate_text(seed, 20) for seed in range(1, 801)]
    )
    classes = collect_by_key(near_duplicate_classes(docs), "doc_id", "class_id")
    assert classes == {doc_id: doc_id if doc_id >= 400 else 0 for doc_id in range(1200)}


def test_idf_downweights_boilerplate(spark):
    def count_classes(boilerplate_count):
        texts = [
            f"{generate_text(0, 104)} {generate_text(seed, 11)}"
            for seed in range(1, boilerplate_count + 1)
        ]
        docs = documents(
            spark,
            texts
            + [generate_text(seed, 20) for seed in range(boilerplate_count + 1, 101)],
        )
        return near_duplicate_classes(docs).filter("kept").count()

    # Any two documents with the boilerplate have an unweighted Jaccard similarity of 100/122.
    assert (
        count_classes(boilerplate_count=2),
        count_classes(boilerplate_count=50),
    ) == (99, 100)


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    text = generate_text(1, 100)
    rows = [(5, text), (5, text), (7, f"{text} more"), (8, None), (9, ""), (None, text)]
    docs = add_conflicting_columns(
        table(spark, rows, "id long, body string"), "kept", "doc_id", "text"
    )
    deduplicated = drop_near_duplicates(docs, id_col="id", text_col="body")
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row["id"] for row in collect_rows(deduplicated)) == {
        5: 1,
        8: 1,
        None: 1,
    }


def test_handles_empty_input(spark):
    assert collect_rows(near_duplicate_classes(documents(spark, []))) == []
