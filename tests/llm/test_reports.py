"""Check the reports and pipeline on the sample tables against pure Python reference results."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import recipe, reports
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.license_templates import BASE_PHRASES
from tallyhouse.plain_sql import load_statement
from tests.llm.support import EDGE_CASE_TEXTS, table, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def read(folder, name):
    return pq.read_table(Path(folder, name)).to_pylist()


def index_by_id(rows):
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def fraction_true(values):
    values = list(values)
    return sum(values) / len(values)


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def docs(sample_export):
    return index_by_id(read(sample_export, "documents.parquet"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)
    )


@pytest.fixture
def report(spark, sample_export, docs):
    def run_report(report_fn, native=False):
        result = report_fn(spark, sample_export)
        if native:
            assert not re.search(
                "Python|Arrow|Pandas", result._jdf.queryExecution().toString()
            )
        rows = index_by_id(collect_rows(result))
        assert rows.keys() == docs.keys()
        return [(rows[doc_id], doc) for doc_id, doc in docs.items()]

    return run_report


def test_duplicates_share_class_id_and_most_documents_are_kept(report):
    rows = report(reports.near_duplicate_documents)
    texts = {doc["text"] for _, doc in rows}
    assert len({(doc["text"], row["class_id"]) for row, doc in rows}) == len(texts)
    assert 0.9 * len(texts) < sum(row["kept"] for row, _ in rows) < len(texts)


def test_language_accuracy_on_held_out_documents(report):
    rows = report(reports.document_languages)
    assert all(
        row["held_out"] == (assign_fold(doc["doc_id"], 4) == 2) for row, doc in rows
    )
    assert (
        fraction_true(
            row["lang_pred"] == doc["lang"] for row, doc in rows if row["held_out"]
        )
        > 0.97
    )


def test_base_phrases_are_counted_exactly(report):
    rows = report(reports.license_findings, native=True)
    for row, doc in rows:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", doc["text"].encode().lower())
        matches = {
            start: label
            for label, phrase, _ in BASE_PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.encode().split()
        }
        match_bounds = (min(matches, default=None), max(matches, default=None))
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == match_bounds
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))
        assert ("gpl-3" in row["labels"]) == (
            "General Public License, version 3" in doc["text"]
        )


def test_token_digests_match_reference_tokenizer(report, library):
    for row, doc in report(reports.token_digests):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()


def test_sample_embeddings_have_no_near_duplicates(spark, sample_export):
    rows = collect_rows(reports.near_duplicate_embeddings(spark, sample_export))
    assert len(rows) == len(read(sample_export, "embeddings.parquet"))
    assert all(row["kept"] and row["n_links"] == 0 for row in rows)


def test_keep_rates_by_grade_on_held_out_documents(spark, large_export):
    rows = index_by_id(collect_rows(reports.document_grades(spark, large_export)))
    kept_by_grade = {}
    for label in read(large_export, "labels.parquet"):
        if (row := rows[label["doc_id"]])["held_out"]:
            kept_by_grade.setdefault(
                label["quality"] * (2 - label["toxic"]), []
            ).append(row["kept"])
    assert fraction_true(kept_by_grade[recipe.CLEAN]) > 0.99
    assert fraction_true(kept_by_grade[recipe.ABUSIVE]) < 0.2
    assert fraction_true(kept_by_grade[recipe.JUNK]) < 0.03


def test_likelihood_is_higher_on_training_documents(report):
    rows = report(reports.document_likelihoods)
    assert all(
        row["held_out"] == (assign_fold(doc["doc_id"], 10) == 0) for row, doc in rows
    )
    train_rows = [row for row, _ in rows if not row["held_out"]]
    held_out_rows = [row for row, _ in rows if row["held_out"]]
    assert {row["train_tokens"] for row in held_out_rows} == {
        sum(row["n_tokens"] for row in train_rows)
    }
    assert all(row["n_known"] == row["n_tokens"] for row in train_rows)
    mean_bits = [
        fraction_true(row["bits_per_byte"] for row in split)
        for split in (train_rows, held_out_rows)
    ]
    assert mean_bits[0] < mean_bits[1] < 4


def test_nearest_embeddings_match_reference_sql(spark, sample_export):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_export}/embeddings.parquet").create_view(
            "embeddings"
        )
        result = connection.sql(load_statement("nearest_embeddings"))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(
        collect_rows(reports.nearest_embeddings(spark, sample_export)), expected
    )


def test_report_runs_from_cli(spark, sample_export, docs, tmp_path):
    main(["license_findings", sample_export, str(tmp_path / "found")])
    assert index_by_id(read(tmp_path, "found")).keys() == docs.keys()


def test_source_mix_meets_target_sizes(report):
    rows = [row for row, _ in report(reports.source_mix, native=True)]
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 2 * row["size"]
    sources = [row for _, row in sorted({row["source"]: row for row in rows}.items())]
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    rate = max(row["target"] / weight for row, weight in zip(sources, weights))
    for row, weight in zip(sources, weights):
        assert row["target"] == pytest.approx(
            min(rate * weight, 2 * row["source_size"])
        )
        assert sampled_sizes[row["source"]] == pytest.approx(row["target"], rel=0.002)
    budget = 1.5 * sum(row["size"] for row in rows)
    assert sum(row["target"] for row in sources) == pytest.approx(budget)


def test_shards_are_balanced_and_colocate_identical_texts(report):
    rows = report(reports.document_shards, native=True)
    shard_sizes = Counter()
    group_sizes = Counter()
    for row, doc in rows:
        data = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        shard_sizes[row["shard"]] += row["size"]
        group_sizes[data, row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(16)) and len(group_sizes) == len(
        {data for data, _ in group_sizes}
    )
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        group_sizes.values()
    )


def test_pipeline_applies_every_stage(spark, sample_export, docs, library, tmp_path):
    result = collect_rows(corpus_pipeline.run(spark, sample_export, str(tmp_path)))
    *stage_outputs, _ = (read(tmp_path, name) for name, _ in corpus_pipeline.STAGES)
    assert all(row == docs[row["doc_id"]] for rows in stage_outputs for row in rows)
    graded, identified, deduplicated, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )
    assert (
        docs.keys()
        > graded.keys()
        >= identified.keys()
        > deduplicated.keys()
        > mixed.keys()
    )
    assert set(deduplicated.values()) == {1} and set(mixed.values()) == {1, 2}
    assert len({docs[doc_id]["text"] for doc_id in deduplicated}) == len(deduplicated)

    labels = read(sample_export, "labels.parquet")
    clean_ids = [
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    ]
    assert fraction_true(doc_id in identified for doc_id in clean_ids) > 0.97
    assert (
        fraction_true(
            label["doc_id"] in graded for label in labels if not label["quality"]
        )
        < 0.05
    )
    assert Counter(row["doc_id"] for row in result) == mixed
    assert all(
        library.decode(row["token_ids"]) == docs[row["doc_id"]]["text"]
        for row in result
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tiny_export, name, stage):
    sample_df = recipe.read_table(spark, tiny_export, "documents")
    edge_case_rows = [
        (-1 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    edge_case_rows.append((None, "no id", "en", "src0", 5))
    input_df = sample_df.union(table(spark, edge_case_rows, sample_df.schema))
    input_df = add_conflicting_columns(input_df, "kept", "row", "score", "id")
    result = stage(spark, input_df, tiny_export)
    assert 100 < result.count() and (
        name == "tokens" or result.dtypes == input_df.dtypes
    )
    if name == "language":
        unlabelled_df = stage(
            spark, table(spark, edge_case_rows[:-1], sample_df.schema), tiny_export
        )
        assert unlabelled_df.count() == 12
        assert result.where("text IS NULL OR text LIKE '1234%'").isEmpty()
    assert stage(spark, input_df.where("false"), tiny_export).isEmpty()
