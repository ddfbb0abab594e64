"""Detect licence text by diagonal voting, using only built-in Spark functions.

Each word k-gram is hashed and joined to the template k-grams on that hash. Each hit votes for a
*diagonal*: its position in the text minus its position in the template. An exact copy puts all its
votes on one diagonal, while insertions and deletions shift later votes to a nearby one. Nearby
diagonals are therefore merged into spans, which are then verified.

Only hits and one row per document are shuffled; texts and words never are.
"""

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.license_templates import DEFAULT_TEMPLATES, Template

# Matches a word once A-Z are lowercased: a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    k: int = 3,
    max_drift: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words` and verified `spans` sorted by position.

    Each span has zero-based `first_word` and `last_word` positions, the `template` index and its
    `label`, and a `similarity`: the number of words matched in order, divided by the length of the
    span or the template, whichever is longer. Only exact matches score 1, and each gets its own
    span even if matches overlap. Otherwise, diagonals up to `max_drift` apart are merged.

    Null or empty texts have no words and no spans. Rows with the same id and text are deduplicated,
    and a null id is treated like any other id.
    """
    template_index = F.broadcast(_build_template_index(docs.sparkSession, templates, k))
    # Keep each document's first k-gram even if unmatched, so the same pass yields its word count.
    hits = (
        _extract_kgrams(docs, k, id_col, text_col)
        .join(template_index, "gram_hash", "left")
        .filter("template IS NOT NULL OR position = 0")
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "template",
            "position - place AS diagonal",
            f"struct(position, place, slice(words, position + 1, {k}) = gram AS genuine) AS vote",
        )
        .repartition(*_DOCUMENT_COLUMNS)
    )
    diagonals = hits.groupBy(*_DOCUMENT_COLUMNS, "template", "diagonal").agg(
        *named(votes="collect_set(vote)")
    )
    span_expr = """struct(
        bigint(chain.first) AS first_word, bigint(chain.first + extent - 1) AS last_word,
        template.number AS template, template.label AS label, similarity)"""
    verified_spans = f"collect_list({span_expr}) FILTER (WHERE similarity >= template.min_similarity)"
    return (
        _with_similarity(_merge_adjacent_diagonals(diagonals, k, max_drift), k)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(*named(spans=f"sort_array({verified_spans})"))
        .drop("text_hash")
    )


def _extract_kgrams(docs: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    hash_args = ", ".join(f"get(words, position + {offset})" for offset in range(k))
    return (
        docs.select(
            F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
        )
        .withColumn("words", F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0))
        .selectExpr(
            "doc_id",
            "xxhash64(text) AS text_hash",
            "bigint(size(words)) AS n_words",
            "words",
        )
        .selectExpr(
            "*", f"explode(sequence(0, greatest(size(words) - {k}, 0))) AS position"
        )
        .selectExpr("*", f"xxhash64({hash_args}) AS gram_hash")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Build a lookup table of all template k-grams. Its size is independent of the corpus."""
    rows = []
    for template_id, (label, text, min_similarity) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text.encode().lower().decode())
        if len(words) < k:
            raise ValueError(f"The template {text!r} has fewer than {k} words")
        template = {
            "number": template_id,
            "label": label,
            "length": len(words),
            "min_similarity": float(min_similarity),
        }
        for start in range(len(words) - k + 1):
            rows.append(
                {"template": template, "place": start, "gram": words[start : start + k]}
            )
    if not rows:
        raise ValueError("There are no templates to look for")
    hash_args = ", ".join(f"gram[{offset}]" for offset in range(k))
    return spark.createDataFrame(pa.Table.from_pylist(rows)).selectExpr(
        "template", "int(place) AS place", "gram", f"xxhash64({hash_args}) AS gram_hash"
    )


def _merge_adjacent_diagonals(
    diagonals: DataFrame, k: int, max_drift: int
) -> DataFrame:
    """Merge votes from nearby diagonals. A diagonal that matches the full template stays separate."""
    window = f"OVER (PARTITION BY {', '.join(_DOCUMENT_COLUMNS)}, template.number ORDER BY diagonal)"
    continues_span = (
        f"diagonal - lag(diagonal) {window} <= {max_drift} "
        f"AND NOT is_full AND NOT lag(is_full) {window}"
    )
    return (
        diagonals.selectExpr("*", f"size(votes) = template.length - {k - 1} AS is_full")
        .selectExpr("*", f"if({continues_span}, 0, 1) AS opens")
        .selectExpr("*", f"sum(opens) {window} AS span")
        .groupBy(*_DOCUMENT_COLUMNS, "template", "span")
        .agg(*named(votes="sort_array(flatten(collect_list(votes)))"))
    )


def _with_similarity(spans: DataFrame, k: int) -> DataFrame:
    """Add `similarity` by chaining hits that advance in both text and template, skipping hash collisions."""
    chain_expr = f"""aggregate(
        filter(votes, vote -> vote.genuine),
        struct(int(NULL) AS first, -{k} AS position, -{k} AS place, 0 AS matched),
        (so_far, vote) -> if(
            vote.position > so_far.position AND vote.place > so_far.place,
            struct(
                coalesce(so_far.first, vote.position) AS first,
                vote.position AS position,
                vote.place AS place,
                so_far.matched
                    + least({k}, vote.position - so_far.position, vote.place - so_far.place)
                    AS matched),
            so_far))"""
    return (
        spans.selectExpr("*", f"{chain_expr} AS chain")
        .selectExpr("*", f"chain.position + {k} - chain.first AS extent")
        .selectExpr(
            "*", "chain.matched / greatest(extent, template.length) AS similarity"
        )
    )
