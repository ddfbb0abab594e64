"""Detect schema drift between the raw files and the declared schemas.

Reading with a declared schema silently fills a missing column with nulls, so this is the only
place where a renamed or dropped column is detected, even if it affects just one file of a table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import first_match, literal, named
from tallyhouse.operators.reshape import constant_table, union_all
from tallyhouse.sources.export import SCHEMAS, RawTables
from tallyhouse.sources.footers import read_file_schemas
from tallyhouse.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def schema_variants(raw: RawTables) -> DataFrame:
    """Return each table's distinct file schemas, with a file count and an example file for each."""
    file_schemas = union_all(
        read_file_schemas(df).selectExpr("*", f"{literal(table)} AS table_name")
        for table, df in raw.items()
    )
    return checkpoint(
        file_schemas.groupBy("table_name", "columns").agg(
            *named(files="count(*)", example_file="min(file)")
        )
    )


def list_columns(variants: DataFrame) -> DataFrame:
    """Return one row per table, column name and data type in the output of `schema_variants`.

    Columns from a table's most common schema come first. A column that is missing from some files
    is reported as nullable.
    """
    window = "PARTITION BY table_name ORDER BY place"
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return (
        variants.selectExpr(
            "*", "sum(files) OVER (PARTITION BY table_name) AS all_files"
        )
        .selectExpr("*", "posexplode(columns) AS (position, stored)")
        .groupBy(
            "table_name", *named(column_name="stored.name", data_type="stored.type")
        )
        .agg(
            *named(
                place="min(struct(-files, example_file, position))",
                is_nullable="bool_or(stored.nullable) OR sum(files) < max(all_files)",
            )
        )
        .join(
            _declared_columns(variants.sparkSession),
            ["table_name", "column_name"],
            "left",
        )
        .selectExpr(
            "table_name",
            f"bigint(row_number() OVER ({window})) AS ordinal_position",
            "column_name",
            "data_type",
            "is_nullable",
            "data_type <=> declared_type AS matches_declared",
            f"array_join(collect_list(column_name || ':' || data_type) OVER ({full_window}), ', ')"
            " AS table_columns",
        )
        .orderBy(
            F.array_position(F.lit(list(SCHEMAS)), F.col("table_name")),
            "ordinal_position",
        )
    )


def schema_drift(variants: DataFrame) -> DataFrame:
    """Return missing, retyped and undeclared columns, with a file count and an example file."""
    declared = _declared_columns(variants.sparkSession)
    stored = variants.selectExpr(
        "*", "inline(columns) AS (column_name, stored_type, nullable)"
    )
    missing = variants.join(declared, "table_name").filter(
        "NOT array_contains(columns.name, column_name)"
    )
    drift_conditions = {
        "missing": "stored_type IS NULL",
        "undeclared": "declared_type IS NULL",
    }
    return (
        union_all(
            [stored.join(declared, ["table_name", "column_name"], "left"), missing]
        )
        .filter("stored_type IS DISTINCT FROM declared_type")
        .selectExpr(
            "*", f"{first_match(drift_conditions, otherwise='retyped')} AS problem"
        )
        .groupBy("table_name", "column_name", "problem", "declared_type", "stored_type")
        .agg(*named(files="sum(files)", example_file="min(example_file)"))
    )


def warn_of_drift(drift: DataFrame) -> None:
    """Log each table's missing columns, since every job will read them as nulls."""
    names = "array_join(sort_array(collect_list(column_name)), ', ')"
    missing = (
        drift.filter("problem = 'missing'")
        .groupBy("table_name")
        .agg(*named(names=names))
    )
    for table, columns in missing.collect():
        log.warning("%s lacks declared columns: %s", table, columns)


def _declared_columns(spark: SparkSession) -> DataFrame:
    rows = [
        (table, *column)
        for table, columns in SCHEMAS.items()
        for column in columns.items()
    ]
    return constant_table(spark, ["table_name", "column_name", "declared_type"], rows)
