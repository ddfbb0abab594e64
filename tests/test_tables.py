"""Table writes are atomic, and merges rewrite only the affected partitions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.operators.merge import merge_into
from tallyhouse.sources.scratch import checkpoint, scratch_folder
from tallyhouse.sources.tables import Layout, Table
from tests.support import collect_by_key, create_df

MONTHLY_LAYOUT = Layout("month", cluster_by=("id",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "id, month, note", values)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "a table"), MONTHLY_LAYOUT)
    table.replace(rows((1, 1, "a"), (2, 2, "b"), (3, 3, "c"), (None, 3, "no id")))
    return table


def read_notes(table):
    return collect_by_key(table.read(), "id", "note")


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_table_can_be_overwritten_from_itself(table):
    table.replace(table.read().filter("id < 3"))
    assert read_notes(table) == {1: "a", 2: "b"}
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("month", "bigint"),
        ("note", "string"),
    ]


def test_failed_write_leaves_table_unchanged(table):
    original_notes = read_notes(table)
    failing_df = table.read().selectExpr(
        "id", "month", "if(id = 3, raise_error('lost'), '') AS note"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, tag="second")
    assert read_notes(table) == original_notes
    assert not table.is_tagged("second")


def test_writer_deletes_own_superseded_files_one_commit_later(table, rows):
    snapshot_df = table.read()
    table.replace(rows((1, 1, "second")))
    assert snapshot_df.count() == 4
    table.replace(rows((1, 1, "third")))
    assert len(list_data_files(table)) == 2
    assert len(list(Path(table.path).glob("_commits/*.json"))) == 2


def test_superseded_files_from_other_runs_are_listed_but_not_deleted(
    spark, table, rows
):
    original_files = list_data_files(table)
    unrelated_file = Path(table.path, "notes.txt")
    unrelated_file.write_text("not the table's")
    reopened_table = Table(spark, table.path, MONTHLY_LAYOUT)
    for note in ("second", "third", "fourth"):
        reopened_table.replace_partitions(rows((1, 1, note)), {"1"})
    assert original_files <= list_data_files(table) and unrelated_file.exists()

    superseded_folders = reopened_table.superseded_folders()
    superseded_files = {
        file
        for folder in superseded_folders
        for file in Path(folder).rglob("*.parquet")
    }
    assert (
        len(superseded_folders) == 2
        and len(list_data_files(table) - superseded_files) == 3
    )
    assert read_notes(reopened_table) == {1: "fourth", 2: "b", 3: "c", None: "no id"}


def test_merge_inserts_updates_moves_and_deletes(table, rows):
    changes_df = rows(
        (1, 4, "moved"), (3, 3, "gone"), (None, 3, "updated"), (5, 4, "new")
    )
    untouched_files = table.read({"2"}).inputFiles()
    for _ in range(2):
        merge_into(table, changes_df, ["id"], delete_when="note = 'gone'")
        assert read_notes(table) == {1: "moved", 2: "b", None: "updated", 5: "new"}
        assert table.read().count() == 4
    assert table.read({"2"}).inputFiles() == untouched_files


def test_merge_can_delete_all_rows_with_derived_partition_column(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), Layout("half", derived_as="month div 6"))
    df = rows((1, 1, "a"), (2, 9, "b"))
    table.replace(df)
    assert table.read().columns == df.columns
    merge_into(table, df, ["id"], delete_when="true")
    assert read_notes(table) == {}


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(10))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 10
    assert scratch_folder(spark).startswith(checkpoint_dir)


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.tables._GROUP_OF_APPENDS", 3)
    table = Table(spark, str(tmp_path / "landed"))
    folder_counts = []
    for batch in range(20):
        table.append(spark.range(batch, batch + 1, numPartitions=1))
        folder_counts.append(len(table.latest().folders))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3, 4]
    assert sorted(row.id for row in table.read().collect()) == list(range(20))


def test_sequential_ids_and_timestamps_encode_compactly_as_standard_parquet(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    row_count = 100_000
    ids_df = spark.range(row_count, numPartitions=1)
    table.replace(ids_df.selectExpr("id", "timestamp_seconds(id) AS ts"))
    (file,) = list_data_files(table)
    assert file.stat().st_size < row_count
    assert pq.ParquetFile(file).read()["id"].to_pylist() == list(range(row_count))
    assert table.read().filter("unix_seconds(ts) = id").count() == row_count
