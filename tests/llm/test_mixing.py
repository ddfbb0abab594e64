import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import mix_sources, word_count
from tests.llm.support import EDGE_CASE_TEXTS, documents, table, add_conflicting_columns
from tests.support import collect_by_key, collect_rows

SIZED = "doc_id long, source string, size long"
WEIGHTED = "source string, weight double"
SOURCE_SIZES = {"a": 100, "b": 400, "c": 3000, None: 500}
WEIGHTS = {"a": 5.0, "b": 2.0, "c": 7.0, None: 1.3}
# Allocating 6,000 tokens by weight exceeds the cap for "a". Redistributing the excess pushes "b"
# over its cap too, so the other sources split the remainder.
TARGETS = {"a": 200, "b": 800, "c": 5000 * 7 / 8.3, None: 5000 * 1.3 / 8.3}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(1), []
    for source, total in SOURCE_SIZES.items():
        boundaries = [0, *sorted(rng.choices(range(total), k=total // 20)), total]
        rows += [
            (source, end - start) for start, end in zip(boundaries, boundaries[1:])
        ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return add_conflicting_columns(
        table(spark, rows, SIZED), "key", "weight", "start", "target"
    )


def run_mix_sources(docs, **options):
    weights = table(docs.sparkSession, WEIGHTS.items(), WEIGHTED)
    return mix_sources(
        docs, weights, 1.5, max_repeats=2, shards=4, block_size=50, **options
    )


@pytest.fixture(scope="module")
def mix(docs):
    return run_mix_sources(docs)


def test_redistributes_excess_from_capped_sources(mix):
    rows = collect_rows(mix.documents)
    sampled_tokens = Counter()
    assert {row["source"]: row["source_size"] for row in rows} == SOURCE_SIZES
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(TARGETS)
    for row in rows:
        sampled_tokens[row["source"]] += row["taken"]
        assert row["size"] <= row["taken"] <= 2 * row["size"]
    assert sampled_tokens == {"a": 200, "b": 800, "c": 4200, None: 800}
    assert sum(row["taken"] not in (row["size"], 2 * row["size"]) for row in rows) <= 2


def test_quotas_match_sequential_block_allocation(mix):
    allocated, expected = Counter(), Counter()
    for block_index in range(120):
        eligible = [
            source
            for source in TARGETS
            if (allocated[source] + 1) * 50 <= 2 * SOURCE_SIZES[source]
        ]
        selected = min(
            eligible,
            key=lambda source: (
                -TARGETS[source] / (2 * allocated[source] + 1),
                source or "",
            ),
        )
        allocated[selected] += 1
        expected[block_index // 30, selected] += 1
    assert {
        (row["shard"], row["source"]): row["blocks"] for row in collect_rows(mix.quotas)
    } == expected


def test_pieces_fill_quotas_with_whole_blocks_without_overlap(mix):
    block_sizes, token_counts = Counter(), Counter()
    for piece in collect_rows(mix.pieces):
        block_sizes[piece["shard"], piece["source"], piece["block"]] += piece["tokens"]
        span = range(piece["first_token"], piece["first_token"] + piece["tokens"])
        token_counts.update((piece["doc_id"], piece["repeat"], token) for token in span)
    assert set(block_sizes.values()) == {50} and set(token_counts.values()) == {1}
    quotas = {
        (row["shard"], row["source"]): row["blocks"] for row in collect_rows(mix.quotas)
    }
    assert Counter(block_key[:2] for block_key in block_sizes) == quotas


def test_sampling_depends_on_seed_not_partitioning(docs, mix):
    sampled_tokens = collect_by_key(mix.documents, "doc_id", "taken")
    assert (
        collect_by_key(
            run_mix_sources(docs.repartition(7)).documents, "doc_id", "taken"
        )
        == sampled_tokens
    )
    assert (
        collect_by_key(run_mix_sources(docs, seed=1).documents, "doc_id", "taken")
        != sampled_tokens
    )


def test_handles_edge_case_rows_and_budget_exceeding_available_tokens(spark):
    rows = [
        (1, "a", 3),
        (1, "a", 3),
        (None, "a", 2),
        (2, "a", None),
        (3, "b", 9),
        (4, "c", 0),
    ]
    weights = table(
        spark, [("a", 1.0), ("a", 2.0), ("b", None), ("c", 1.0), ("d", 1.0)], WEIGHTED
    )
    mix = mix_sources(table(spark, rows, SIZED), weights, budget_share=9.0)
    actual = collect_rows(mix.documents.orderBy("doc_id"))
    expected = [(None, 8, 2), (1, 8, 3), (1, 8, 3), (2, 8, 0), (3, 0, 0), (4, 0, 0)]
    assert [(row["doc_id"], row["target"], row["taken"]) for row in actual] == expected


def test_sources_smaller_than_block_size_are_fully_sampled_under_skew(spark):
    sizes = {f"small {n}": 1 + 10 * n for n in range(300)}
    rows = [("hot", 100_000)] * 1000 + list(sizes.items())
    docs = table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SIZED)
    weights = table(spark, [(source, 1.0) for source in ["hot", *sizes]], WEIGHTED)
    mix = mix_sources(docs, weights, 1.5, max_repeats=2)
    sampled_tokens = dict(mix.documents.groupBy("source").sum("taken").collect())
    assert mix.block_size == 2048
    assert sum(sampled_tokens[source] for source in sizes) == 2 * sum(sizes.values())
    assert all(sampled_tokens[source] == 2 * size for source, size in sizes.items())
    budget = 1.5 * sum(size for _, size in rows)
    assert sum(sampled_tokens.values()) == pytest.approx(budget, abs=1024)
    shard_sizes = [
        tokens for _, tokens in mix.pieces.groupBy("shard").sum("tokens").collect()
    ]
    assert shard_sizes == pytest.approx(
        [sum(sampled_tokens.values()) / 16] * 16, abs=2048
    )


@pytest.mark.parametrize("size", [10, 30, 46])
def test_meets_targets_requiring_partial_blocks_below_repeat_cap(spark, size):
    docs = table(spark, [(n, f"source {n // 2}", size // 2) for n in range(80)], SIZED)
    weights = docs.selectExpr("source", "1D AS weight")
    mix = mix_sources(docs, weights, 1.5, max_repeats=2, block_size=50)
    sampled_tokens = [
        tokens for _, tokens in mix.documents.groupBy("source").sum("taken").collect()
    ]
    assert Counter(sampled_tokens) == {1.5 * size: 40}


def test_handles_empty_input(spark):
    empty_mix = run_mix_sources(table(spark, [], SIZED))
    assert (
        collect_rows(empty_mix.documents)
        == collect_rows(empty_mix.pieces)
        == collect_rows(empty_mix.quotas)
        == []
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    sized_docs = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "size", word_count("text")
    )
    assert all(
        row["size"] == len((row["text"] or "").encode().split())
        for row in collect_rows(sized_docs)
    )
