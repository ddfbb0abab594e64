import random
import re

import pytest

from tallyhouse.llm.license_templates import NOTICE_TEMPLATES, Template
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)
from tests.support import collect_by_key, collect_rows


def collect_license_spans(spark, texts, *templates, **options):
    spans_by_doc = collect_by_key(
        scan_licenses(documents(spark, texts), *templates, **options), "doc_id", "spans"
    )
    fields = ("label", "first_word", "last_word", "similarity")
    return [
        [tuple(map(span.get, fields)) for span in spans_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_finds_all_exact_matches_including_overlaps(spark):
    phrases = ["a a a", "a b a b", "b a b a b", "k a b"]
    rng = random.Random(1)
    fragments = ["a ", "A-", "b\n", "B. ", "K ", "k ", "a ", "_"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=60)) for _ in range(60)]
    docs = add_conflicting_columns(
        documents(spark, texts), "words", "position", "template", "spans"
    )
    for row in collect_rows(
        scan_licenses(docs, [Template(phrase, phrase) for phrase in phrases])
    ):
        text = (texts[row["doc_id"]] or "").encode().lower()
        tokens = [word.decode() for word in re.findall(rb"[0-9a-z\x80-\xff]+", text)]
        expected_matches = [
            (pos, phrase)
            for pos in range(len(tokens))
            for phrase in phrases
            if tokens[pos : pos + len(phrase.split())] == phrase.split()
        ]
        assert row["n_words"] == len(tokens)
        assert [
            (span["first_word"], span["label"]) for span in row["spans"]
        ] == expected_matches


def test_neighbouring_diagonals_merge_into_one_span(spark):
    notice = words(1, 40)
    texts = [
        notice[:20] + ["one", "more"] + notice[20:],
        notice[:12] + notice[14:25] + ["other"] + notice[26:],
        notice[:20] + words(2, 7) + notice[20:],
        notice[:27],
        notice[20:] + notice[:20],
    ]
    spans = collect_license_spans(
        spark, list(map(" ".join, texts)), [Template("own", " ".join(notice), 0.7)]
    )
    assert spans == [[("own", 0, 41, 40 / 42)], [("own", 0, 37, 37 / 40)], [], [], []]


def test_out_of_order_ngram_matches_fail_verification(spark):
    template = Template("own", "a b c d e f g h i j k l", 0.7)
    assert collect_license_spans(spark, ["d e f a b c j k l g h i"], [template]) == [[]]


def test_finds_standard_notices_at_end_of_long_text(spark):
    mit_notice = next(
        notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit"
    )
    texts = [
        f"{generate_text(1, 50_000)} {mit_notice.replace('any person', 'anyone')}",
        "This work is licensed under the GNU General Public License, version 3.",
        "Under the MIT roof, no license is needed.",
    ]
    (mit_span,), (gpl_span,), false_positives = collect_license_spans(spark, texts)
    assert mit_span[:2] == ("mit", 50_000) and 0.9 < mit_span[3] < 1
    assert gpl_span == ("gpl-3", 6, 11, 1.0) and false_positives == []


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "CC BY-NC"), (1, "CC BY-NC"), (None, "cc by nc"), (None, "nothing")]
    actual = collect_rows(scan_licenses(table(spark, rows)))
    span_counts = [(str(row["doc_id"]), len(row["spans"])) for row in actual]
    assert sorted(span_counts) == [("1", 1), ("None", 0), ("None", 1)]
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [Template("mit", "MIT licence")])
