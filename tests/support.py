"""Helpers for writing small exports and comparing results."""

import json
import math
import time
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.export import ALL_SCHEMAS, PRICE
from tallyhouse.sources.tables import Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    PRICE: pa.decimal128(12, 2),
}


def parse_utc(text):
    """Parse a UTC timestamp with no offset into a naive datetime, matching `collect_rows`."""
    return datetime.fromisoformat(text)


def add_file(folder, table_name, rows):
    """Add a file to an export table. Missing columns are null; timestamps and prices may be strings."""

    def coerce_value(value, dtype):
        if dtype == "timestamp" and isinstance(value, str):
            return parse_utc(value)
        return Decimal(str(value)) if dtype == PRICE and value is not None else value

    assert all(row.keys() <= ALL_SCHEMAS[table_name].keys() for row in rows)
    columns = {
        name: pa.array(
            [coerce_value(row.get(name), dtype) for row in rows], ARROW_TYPES[dtype]
        )
        for name, dtype in ALL_SCHEMAS[table_name].items()
    }
    directory = Path(folder, f"{table_name}.parquet")
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns), directory / f"{len(list(directory.iterdir())):04d}.parquet"
    )


def write_export(folder, **tables):
    """Write an export, creating empty tables for any that are omitted."""
    for table_name in ALL_SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def create_df(spark, columns, rows):
    """Create a DataFrame from tuples and a string of column names such as "a, b"."""
    return spark.createDataFrame(pa.table(dict(zip(columns.split(", "), zip(*rows)))))


def collect_rows(df):
    """Collect rows as dicts, with naive UTC timestamps regardless of the system time zone."""
    rows = df.toArrow().to_pylist()
    return [
        {name: _normalize_to_utc(value) for name, value in row.items()} for row in rows
    ]


def collect_by_key(df, key_col, value_col):
    return {row[key_col]: row[value_col] for row in collect_rows(df)}


def run_sql(folder, sql, extra_tables=()):
    """Run a DuckDB query over the export tables and any `extra_tables` in the same folder."""
    with duckdb.connect() as connection:
        for table_name in (*ALL_SCHEMAS, *extra_tables):
            path = Path(folder, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        diffs = {
            key: (row[key], expected_row[key])
            for key in row
            if not _values_match(row[key], expected_row[key])
        }
        assert not diffs, f"(actual, expected): {diffs} in {row}"


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def workload(spark):
    """Yield the block's shuffle and output metrics, populated from the event log on exit."""
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def wait_for_log_offset():
        # Events are logged asynchronously but in order, so a marker job shows when the log has caught up.
        start = event_log.stat().st_size
        marker = uuid.uuid4().hex
        deadline = time.time() + 60
        spark.sparkContext.setJobDescription(marker)
        spark.range(1, numPartitions=1).collect()
        spark.sparkContext.setJobDescription(None)
        while (
            marker_offset := _read_byte_range(event_log, start).find(marker.encode())
        ) < 0:
            assert time.time() < deadline
            time.sleep(0.05)
        return start + marker_offset

    totals, start = Counter(), wait_for_log_offset()
    yield totals
    for line in _read_byte_range(
        event_log, start, wait_for_log_offset() - start
    ).splitlines():
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
            if metrics := json.loads(line).get("Task Metrics"):
                records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
                totals["most_rows_fetched"] = max(
                    totals["most_rows_fetched"], records_read
                )
                totals["rows_shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["bytes_shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals["bytes_written"] += metrics["Output Metrics"]["Bytes Written"]


@contextmanager
def stopped_at(table_name, after_commit=False):
    """Inject and expect a failure once a table's files are written, or committed if `after_commit`."""
    method_name = "_write" if after_commit else "_write_files"
    original_method = getattr(Table, method_name)

    def write_then_fail(table, *args, **kwargs):
        result = original_method(table, *args, **kwargs)
        if Path(table.path).name == table_name:
            raise RuntimeError("stopped by the test")
        return result

    with patch.object(Table, method_name, write_then_fail):
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def _read_byte_range(path, start, length=-1):
    with path.open("rb") as file:
        file.seek(start)
        return file.read(length)


def _normalize_to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row):
    return [str(value) for value in row.values() if not isinstance(value, float)]
