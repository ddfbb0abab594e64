"""Read each Parquet file's stored schema from its footer, on the executors."""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

_FILE_COLUMNS = (
    "file string, columns array<struct<name: string, type: string, nullable: boolean>>"
)


def read_file_schemas(table: DataFrame) -> DataFrame:
    """Return each Parquet input `file` of a DataFrame with its `columns` (name, type, nullable).

    Only footers are fetched, unless Arrow cannot open the file system. In that case Spark has to
    read whole files to extract them.
    """
    spark = table.sparkSession
    uris = table.inputFiles()
    files_df = spark.createDataFrame(pa.table({"file": pa.array(uris, pa.string())}))
    if uris and not _arrow_can_open(uris[0]):
        files_df = _read_footers(table)

    # Self-contained, so that executors do not need this package installed.
    def extract_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def get_type_name(field: pa.Field, int96_cols: set[str]) -> str:
            try:
                return from_arrow_type(
                    field.type, field.name not in int96_cols
                ).simpleString()
            except TypeError:
                return str(field.type)

        def read_columns(file: str, footer: bytes | None = None) -> list[tuple]:
            schema = pq.read_metadata(
                pa.BufferReader(b"PAR1" + footer) if footer else file
            ).schema
            # Legacy INT96 timestamps have no time zone, but Spark reads them as TIMESTAMP_LTZ.
            int96_cols = {leaf.path for leaf in schema if leaf.physical_type == "INT96"}
            fields = schema.to_arrow_schema()
            return [
                (field.name, get_type_name(field, int96_cols), field.nullable)
                for field in fields
            ]

        col_type = pa.struct(
            {"name": pa.string(), "type": pa.string(), "nullable": pa.bool_()}
        )
        for batch in batches:
            schemas = pa.array(
                [read_columns(**row) for row in batch.to_pylist()], pa.list_(col_type)
            )
            yield pa.record_batch({"file": batch["file"], "columns": schemas})

    return files_df.mapInArrow(extract_schemas, _FILE_COLUMNS)


def _arrow_can_open(uri: str) -> bool:
    try:
        FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_footers(table: DataFrame) -> DataFrame:
    """Extract each input file's footer using Spark's binary file reader.

    A Parquet file ends with its footer, the little-endian footer length and four magic bytes.
    """
    length_hex = ", ".join(
        f"hex(substring(content, {-offset}, 1))" for offset in range(5, 9)
    )
    paths = [unquote(uri) for uri in table.inputFiles()]
    contents = table.sparkSession.read.format("binaryFile").load(paths)
    return contents.selectExpr(
        "path AS file",
        f"substring(content, -8 - int(conv(concat({length_hex}), 16, 10))) AS footer",
    )
