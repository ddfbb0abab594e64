import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import arrays
from tallyhouse.llm.texts import (
    NOT_SPACE,
    TextBytes,
    hash_normalized_words,
    hash_shingles,
    split_batch,
)

TEXTS = st.lists(st.text("abAB é.\n\x00", max_size=40), max_size=6)


def split(values, offsets):
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def assert_one_to_one(hash_rows, value_rows):
    assert list(map(len, hash_rows)) == list(map(len, value_rows))
    pairs = {pair for row in zip(hash_rows, value_rows) for pair in zip(*row)}
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    batch = TextBytes.of(pa.array(["not part of it", *texts], pa.string()).slice(1))
    word_spans = batch.words(NOT_SPACE)
    hash_rows = split(batch.hashes(word_spans), word_spans.offsets)
    assert_one_to_one(hash_rows, [text.encode().split() for text in texts])


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, width):
    expected = []
    for text in texts:
        words = re.findall("[abé]+", text.lower())
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        expected.append([tuple(words[start : start + width]) for start in starts])
    assert_one_to_one(
        split(
            *hash_shingles(*hash_normalized_words(pa.array(texts, pa.string())), width)
        ),
        expected,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=5))
def test_values_are_counted_and_summed_by_row(rows):
    values, offsets = arrays.from_list_array(pa.array(rows, pa.list_(pa.int64())))
    distinct, counts, new_offsets = arrays.row_value_counts(values, offsets)
    value_counts = zip(split(distinct, new_offsets), split(counts, new_offsets))
    assert [dict(zip(*row)) for row in value_counts] == list(map(Counter, rows))
    assert arrays.row_sums(values, offsets).tolist() == list(map(sum, rows))


def test_split_batch_keeps_texts_intact():
    texts = ["aa", "", "bbbbbbbb", "c", "d", "e", "ffff"]
    batches = [
        batch.to_pylist()
        for batch in split_batch(pa.array(texts), max_bytes=4, max_rows=2)
    ]
    assert batches == [["aa", ""], ["bbbbbbbb"], ["c", "d"], ["e"], ["ffff"]]
