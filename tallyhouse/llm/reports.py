"""Reports that run each operator on a full table with the default settings.

Every report takes a SparkSession and a folder containing the `documents`, `labels` and `embeddings`
tables as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.llm import bpe, recipe
from tallyhouse.llm.columns import text_fingerprint, text_or_empty
from tallyhouse.llm.embedding_duplicates import embedding_duplicate_classes
from tallyhouse.llm.language_id import identify_language, train_language_classifier
from tallyhouse.llm.language_models import (
    count_words,
    compute_layout,
    score_texts,
    unigram_model,
)
from tallyhouse.llm.license_templates import (
    BASE_PHRASES,
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
)
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.near_duplicates import near_duplicate_classes
from tallyhouse.llm.ppm import count_contexts, ppm_model
from tallyhouse.llm.quality import grade_quality, train_quality_model
from tallyhouse.llm.recipe import read_table
from tallyhouse.llm.sharding import assign_balanced_shards
from tallyhouse.llm.top_k import quantize, top_k_inner_products


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _fold_id(4) == 2
    )
    classifier = train_language_classifier(docs.filter("held_out IS NOT TRUE"))
    return identify_language(docs, classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, with exact counts and positions of base phrases.

    `score` is the highest similarity among the document's matched spans, or 0 if there are none.
    """
    docs = read_table(spark, folder, "documents")
    matches_df = scan_licenses(
        docs, BASE_PHRASES + NAME_TEMPLATES + NOTICE_TEMPLATES
    ).selectExpr(
        "*", f"filter(spans, span -> span.template < {len(BASE_PHRASES)}) AS base"
    )
    labels_sql = "array_join(sort_array(array_distinct({}.label)), ',')"
    return matches_df.select(
        "doc_id",
        "n_words",
        *named(
            n_base="bigint(size(base))",
            first_word="array_min(base.first_word)",
            last_word="array_max(base.first_word)",
            base_labels=labels_sql.format("base"),
            labels=labels_sql.format("spans"),
            score="coalesce(array_max(spans.similarity), 0D)",
        ),
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.round_trip(docs, recipe.load_default_tokenizer(tokenizer_dir)).select(
        "doc_id",
        *named(
            n_tokens="bigint(size(token_ids))",
            ids_sha256="sha2(array_join(cast(token_ids AS array<string>), ','), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links (cosine >= 0.9), connected component and whether it is kept."""
    return embedding_duplicate_classes(read_table(spark, folder, "embeddings"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and whether it is kept.

    Labels for 20% of the documents are held out from training.
    """
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _fold_id(5) == 0
    )
    ratings = recipe.labels_to_grades(read_table(spark, folder, "labels"))
    model = train_quality_model(docs.filter("NOT held_out"), ratings)
    return grade_quality(docs, model, recipe.CLEAN).select(
        "doc_id",
        "held_out",
        "expected_grade",
        "median_grade",
        "tail_probability",
        "kept",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a PPM model and a unigram baseline.

    10% of the documents are held out from training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _fold_id(10) == 0
    train_df = docs.filter(~held_out.eqNullSafe(True))
    layout = compute_layout(docs)
    word_counts = count_words(train_df, layout=layout)
    context_counts = count_contexts(train_df, layout=layout)
    scores_df = score_texts(
        docs, [unigram_model(word_counts), ppm_model(context_counts)], layout=layout
    )
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each `vec_id` divisible by 20.

    Self-matches are excluded. Components are scaled by 64 and floored, so scores are exact integers.
    """
    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.select("vec_id", quantize("embedding", 64).alias("embedding"))
    return top_k_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, 20, exclude_own_id=True
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words the default mix takes from each document, with its source's target."""
    return recipe.build_default_mix(
        read_table(spark, folder, "documents")
    ).documents.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, balanced by bytes with identical texts co-located.

    A document's size is its text length in bytes plus one separator byte. Shards are not assigned
    by key, so `grown_shard` (a row's shard after adding one more shard) is always null.
    """
    text = text_or_empty("text")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        text_fingerprint("text").alias("digest"),
    )
    return assign_balanced_shards(docs, recipe.SHARDS, "size", "digest").selectExpr(
        *docs.columns[:3], "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def _fold_id(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id`, so the split is reproducible in any system."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
