"""Turn raw documents into token ids for training: filter, remove near duplicates, mix, encode.

Every stage takes a SparkSession, the previous stage's output, and the source table directory. All
stages except the last pass their input columns through unchanged, regardless of column names.
Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, recipe
from tallyhouse.llm.language_id import (
    UNDETERMINED,
    identify_language,
    train_language_classifier,
)
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import grade_quality, train_quality_model
from tallyhouse.operators.joins import materialize_for_join
from tallyhouse.session import build_session, tune_shuffle_partitions
from tallyhouse.sources import files
from tallyhouse.sources.scratch import scratch_folder

# Minimum score of the predicted language required to keep a document.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labels and drop documents that are likely junk or abusive.

    Scores depend only on the text (null is treated as empty), so duplicate rows get the same result.
    Rows at least 50% likely to be clean are kept. Without usable labels, nothing is dropped.
    """
    ratings = recipe.labels_to_grades(recipe.read_table(spark, sf_dir, "labels"))
    model = train_quality_model(recipe.read_table(spark, sf_dir, "documents"), ratings)
    return (
        grade_quality(_pack_row_with_text(docs), model, recipe.CLEAN)
        .filter("kept")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match a corpus language.

    Null and empty texts are dropped. `lang` is used only as a training label, so it may be null,
    and duplicate rows get the same result. If no row has a language, the classifier cannot be
    trained and only texts without letters are dropped.
    """
    classifier = train_language_classifier(docs)
    if not classifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_language(_pack_row_with_text(docs), classifier)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_confident).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts form one group. Identical rows are deduplicated, but rows with a null id
    are always kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the default mix, emitting each one zero, one or two times.

    Texts are never split, so the copy count of the one partially sampled document per source is
    rounded half up. Texts without words are dropped. A null source is treated as its own source.
    Rows with the same id, including null, each get that id's average copy count.
    """
    copy_counts = (
        recipe.build_default_mix(docs)
        .documents.groupBy(F.col("doc_id").alias("id"))
        .agg(F.expr("int(round(try_divide(sum(taken), sum(size)))) AS copies"))
        .filter("copies > 0")
    )
    return (
        docs.select(F.struct("*").alias("row"))
        .join(materialize_for_join(copy_counts), F.expr("row.doc_id <=> id"))
        .selectExpr("inline(array_repeat(row, copies))")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each input row as token ids, including duplicates. A null text yields no ids."""
    return bpe.encode(docs, recipe.load_default_tokenizer()).selectExpr(
        "doc_id", "lang", "source", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage writes Parquet to a new subdirectory of `target` named after the stage. `target`
    defaults to a new path in the cluster's checkpoint directory.
    """
    target = target or scratch_folder(spark)
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(files.join(target, name))
        docs = spark.read.parquet(files.join(target, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder that holds the documents and their labels"
    )
    parser.add_argument("target", help="folder to write each stage's result under")
    args = parser.parse_args()
    spark = build_session()
    tune_shuffle_partitions(spark, args.folder)
    run(spark, args.folder, args.target)


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Pack all columns into a `row` struct next to `text`, so operators cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"), "text")


if __name__ == "__main__":
    main()
