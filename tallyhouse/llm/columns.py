"""Helpers for reading input columns and adding new columns with Arrow UDFs."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def valid_text(col_name: str) -> Column:
    """Sanitise text for Arrow: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(col_name))


def text_fingerprint(col_name: str) -> Column:
    """Return a 128-bit SHA-256 prefix for finding duplicates without shuffling the full text."""
    return F.unhex(F.substring(F.sha2(text_or_empty(col_name), 256), 1, 32))


def hash_sample_prefilter(hash_col: Column, k: int, population: int | Column) -> Column:
    """Test whether a 64-bit hash is a likely candidate for the `k` smallest in the population.

    About `2 * k` rows pass, so the sample can be selected without sorting the full population.
    """
    return hash_col / 2.0**64 + 0.5 <= (2 * k + 64) / F.greatest(
        F.lit(population), F.lit(1)
    )


def with_arrow_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema`, overwriting existing columns of the same name.

    `compute` receives a batch of `source` and yields the new columns for consecutive chunks of
    that batch. Only `source` leaves the JVM, and no shuffle is needed.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in compute(batch):
                yield pa.record_batch(
                    list(columns), schema=arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    temp_col = f"_{uuid4().hex}"
    return (
        df.withColumn(temp_col, udf(source))
        .withColumns({name: F.col(temp_col)[name] for name in spark_schema.names})
        .drop(temp_col)
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


class _PickledWithCode:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
