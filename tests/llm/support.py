"""Synthetic texts and small DataFrames for testing the corpus operators."""

import random
import string

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic edge cases that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "1234 5678 ... !!!",
    "Ärger  ÜBER Kelvin İstanbul Straße",
    "日本語のテキスト 😀😀 é",
    "nul\x00inside and\x1cseparators\x85too here",
    "a" * 5000,
    "echo " * 3000,
]


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from a possibly empty iterable of tuples."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def words(seed, count, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def generate_text(seed, num_words, alphabet=string.ascii_lowercase):
    return " ".join(words(seed, num_words, alphabet))


def add_conflicting_columns(df, *names):
    """Add wrongly typed columns whose names collide with an operator's own columns."""
    return df.selectExpr(
        "*", *(f"array('clash') AS `{name}`" for name in (*names, "odd.name"))
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
