import json
import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tallyhouse.llm.arrays import from_list_array, to_list_array
from tallyhouse.llm.merge_tree import MergeRules
from tallyhouse.llm.recipe import TOKENIZER_FILE, load_default_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'",
    "re",
    "'ll",
    "l",
    "d",
    " ",
    "  ",
    "\n",
    "\t",
    "　",
    "a",
    "É",
    "7",
    "½",
    "!",
]


@pytest.fixture(scope="module")
def ours():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def apply_merges_naively(symbols, rules):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(rules)}
    while True:
        pairs = enumerate(zip(symbols, symbols[1:]))
        if not (
            candidates := [
                (ranks[pair], index) for index, pair in pairs if pair in ranks
            ]
        ):
            return symbols
        rank, index = min(candidates)
        symbols = [*symbols[:index], rules[rank][2], *symbols[index + 2 :]]


@pytest.mark.parametrize("pieces", [12, 1500], ids=["one by one", "in step"])
@pytest.mark.parametrize("seed", range(3))
def test_merges_leftmost_lowest_rank_pair_first(seed, pieces):
    rng = random.Random(seed)
    rules = [
        (rng.randrange(merged_id), rng.randrange(merged_id), merged_id)
        for merged_id in range(2, 14)
    ]
    rules += [(0, 0, 3), (1, 0, 4)]
    rng.shuffle(rules)
    rows = [rng.choices((0, 1), k=rng.randint(0, 40)) for _ in range(pieces)]
    merged = MergeRules(rules).apply(
        *from_list_array(pa.array(rows, pa.list_(pa.int32())))
    )
    assert to_list_array(*merged).to_pylist() == [
        apply_merges_naively(row, rules) for row in rows
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_tokenizers_library(ours, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert ours.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_unicode_pretokenization_matches_tokenizers_library(ours, library):
    code_points = np.r_[0:0xD800, 0xE000:0x34000].tolist()
    texts = [
        "".join(f"{chr(code)}'s\n\n" for code in code_points[offset::64])
        for offset in range(64)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert ours.encode(pa.array(texts)).to_pylist() == expected


def test_round_trip_preserves_edge_case_and_long_texts(spark, ours, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        generate_text(2, 8000).replace(" ", ""),
    ]
    docs = add_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    decoded_rows = collect_rows(bpe.decode(bpe.encode(docs, ours), ours))
    assert decoded_rows == collect_rows(bpe.round_trip(docs, ours)) and len(
        decoded_rows
    ) == len(texts)
    for row in decoded_rows:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_decode_handles_null_empty_and_invalid_token_ids(spark, ours, library):
    truncated_ids = library.encode("日本語").ids[:-1] + [50256]
    rows = [(0, None), (1, []), (2, [None, -1, 64, 10**9]), (3, truncated_ids)]
    decoded = bpe.decode(table(spark, rows, "id int, token_ids array<int>"), ours)
    expected = {
        0: "",
        1: "",
        2: "a",
        3: library.decode(truncated_ids, skip_special_tokens=False),
    }
    assert collect_by_key(decoded, "id", "decoded") == expected


def test_round_trip_handles_empty_dataframe(spark, ours):
    assert collect_rows(bpe.round_trip(documents(spark, []), ours)) == []


def test_load_tokenizer_rejects_options_that_change_token_ids(library, tmp_path):
    config_path = tmp_path / "tokenizer.json"
    config_path.write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(str(config_path))


def test_pickled_tokenizer_runs_without_tallyhouse_or_tokenizers(ours, tmp_path):
    worker_script = """
import pickle, sys, pyarrow
sys.modules.update(tallyhouse=None, tokenizers=None)
print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(["a"])).to_pylist())"""
    payload = cloudpickle.dumps(ours)
    output = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=payload, cwd=tmp_path
    )
    assert output.strip() == b"[[64]]"
