"""Helpers for reading embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tallyhouse.llm.arrays import from_list_array

# True if `vector` is non-null and all of its components are non-null and finite.
IS_FINITE = "coalesce(forall(vector, x -> abs(x) < double('inf')), false)"


def select_id_and_vector(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select `vec_id` and `vector`. Float vectors are not cast to double, halving shuffle size."""
    df = df.select(F.col(id_col).cast("long"), vector_col).toDF("vec_id", "vector")
    if getattr(df.schema["vector"].dataType, "elementType", None) == FloatType():
        return df
    return df.withColumn("vector", F.col("vector").cast("array<double>"))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding shorter vectors."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), dimensions or lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
