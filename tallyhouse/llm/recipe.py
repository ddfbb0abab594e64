"""Default corpus preparation settings, shared by the reports and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import first_match
from tallyhouse.llm.bpe import ByteBpe, load_tokenizer
from tallyhouse.llm.mixing import Mix, mix_sources, word_count
from tallyhouse.operators.ranking import with_global_row_number
from tallyhouse.sources import files
from tallyhouse.sources.scratch import checkpoint

# Quality grades: not prose; toxic prose; suitable for training.
JUNK, ABUSIVE, CLEAN = 0, 1, 2
# Weights are assigned round-robin to sources sorted by name, nulls last.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the binary `quality` and `toxic` labels to a `grade`, or null if no rule matches."""
    rules = {
        JUNK: "quality = 0",
        ABUSIVE: "quality = 1 AND toxic = 1",
        CLEAN: "quality = 1 AND toxic = 0",
    }
    return labels.selectExpr("doc_id", f"{first_match(rules)} AS grade")


def build_default_mix(docs: DataFrame) -> Mix:
    """Mix documents by word count, using the default source weights, budget and repeat limit."""
    sizes_df = checkpoint(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sources_df = with_global_row_number(
        sizes_df.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight_sql = (
        f"array{SOURCE_WEIGHTS}[int((number - 1) % {len(SOURCE_WEIGHTS)})] AS weight"
    )
    weights_df = sources_df.selectExpr("source", weight_sql)
    return mix_sources(sizes_df, weights_df, BUDGET_SHARE, MAX_REPEATS, SHARDS)


def load_default_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the default tokenizer from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
