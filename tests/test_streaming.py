"""Streaming results must match batch results regardless of arrival order, batching or failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from tallyhouse import AnalysisConfig
from tallyhouse.jobs import streams
from tallyhouse.plain_sql import load_statement
from tallyhouse.sources.export import read_table
from tallyhouse.sources.tables import Layout, Table
from tallyhouse.streaming import index, runner
from tallyhouse.streaming.costs import CostLookupCache
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.streaming.sinks import Summary, match_on_keys
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    parse_utc,
    collect_by_key,
    create_df,
    collect_rows,
    run_sql,
    stopped_at,
    write_export,
)

STREAMED_TABLES = ("order_items", "web_events")
MISMATCHES = "open_purchase_mismatches"
TRADE = "weekly_trade"
FAILURES = "monthly_line_failures"


def around(*tables):
    """Return failure points just before and just after each table's next commit."""
    return [(table, after_commit) for table in tables for after_commit in (False, True)]


def live_table_failure_points(table_name, seen_ids_name):
    """Return failure points around the backlog write, the seen-ID write and the merge commit."""
    return around(f"{table_name}_backlog", f"{seen_ids_name}_seen_backlog", table_name)


@pytest.mark.parametrize(
    ("job", "stops", "expected"),
    [
        (
            streams.stream_fact_sessions,
            live_table_failure_points("fact_sessions", "session_events")
            + around("session_events_seen"),
            "current_sessions",
        ),
        (
            streams.stream_visits,
            live_table_failure_points("visits", "visit_events"),
            "visits",
        ),
        (
            streams.stream_purchase_tieout,
            around("purchase_tieout_waiting", "purchase_balances_backlog", MISMATCHES)
            + around("tieout_lines_seen_backlog", "purchase_balances"),
            MISMATCHES,
        ),
        (
            streams.stream_weekly_trade,
            around("provisional_lines", TRADE, "weekly_orders_seen_backlog"),
            TRADE,
        ),
        (streams.stream_quality_monitor, around(FAILURES), FAILURES),
    ],
)
def test_out_of_order_stream_with_failures_matches_batch_result(
    spark, tmp_path, job, stops, expected
):
    tables = generate_edge_case_tables(seed=3)
    num_batches = 5
    initial_tables = {
        name: rows[::num_batches] if name in STREAMED_TABLES else rows
        for name, rows in tables.items()
    }
    source = write_export(tmp_path / "export", **initial_tables)
    options = {
        "target": str(tmp_path / "built"),
        "max_files_per_batch": 1,
        "batches_per_merge": 2,
    }
    job(spark, source, **options)

    for name, batch in product(STREAMED_TABLES, range(1, num_batches)):
        add_file(source, name, tables[name][batch::num_batches])
    for table, after_commit in stops:
        with stopped_at(table, after_commit):
            job(spark, source, **options)
    assert_same_rows(
        collect_rows(job(spark, source, **options)),
        run_sql(source, load_statement(expected)),
    )


@pytest.mark.parametrize(
    ("job", "stop", "expected"),
    [
        (streams.stream_fact_sessions, "fact_sessions", "current_sessions"),
        (streams.stream_visits, "visits", "visits"),
        (streams.stream_purchase_tieout, MISMATCHES, MISMATCHES),
        (streams.stream_weekly_trade, TRADE, TRADE),
    ],
)
def test_resume_with_later_as_of_date_matches_fresh_run(
    spark, awkward_export, tmp_path, job, stop, expected
):
    earlier_options = {
        "target": str(tmp_path),
        "config": AnalysisConfig(date(2025, 3, 5)),
    }
    with stopped_at(stop, after_commit=True):
        job(spark, awkward_export, **earlier_options)
    resumed_df = job(spark, awkward_export, target=str(tmp_path))
    assert_same_rows(
        collect_rows(resumed_df), run_sql(awkward_export, load_statement(expected))
    )
    with pytest.raises(ValueError, match="cannot go back"):
        job(spark, awkward_export, **earlier_options)


def test_running_stream_updates_after_each_batch_and_date_change(
    spark, tmp_path, monkeypatch
):
    class FakeClock(datetime):
        reading = parse_utc("2031-05-05 12:00")

        @classmethod
        def now(cls, tz=None):
            return cls.reading

    monkeypatch.setattr(runner, "datetime", FakeClock)
    monkeypatch.setattr(runner, "_RELEASE_SECONDS", 1)
    source = tmp_path / "export"
    target = str(tmp_path / "built")
    table = StreamRun(spark, str(source), target).table(MISMATCHES)
    today = FakeClock.reading
    tomorrow = FakeClock.reading + timedelta(days=1)

    def wait_for_differences(expected):
        deadline = time.monotonic() + 180
        while not (
            table.exists()
            and collect_by_key(table.read(), "user_id", "difference") == expected
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.5)

    add_file(source, "web_events", [view(1, today, event_type="purchase")])
    order_times = {1: today, 2: today, 3: tomorrow}
    lines = [
        {"id": user, "user_id": user, "created_at": ts}
        for user, ts in order_times.items()
    ]
    add_file(tmp_path, "order_items", lines)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            streams.stream_purchase_tieout,
            spark,
            str(source),
            target=target,
            interval="1 second",
        )
        try:
            wait_for_differences({1: 1})
            (tmp_path / "order_items.parquet").rename(source / "order_items.parquet")
            wait_for_differences({2: -1})
            FakeClock.reading = tomorrow
            wait_for_differences({2: -1, 3: -1})
        finally:
            for query in spark.streams.active:
                query.stop()


def test_cost_lookup_reuses_cached_table_and_pushes_down_id_ranges(
    spark, tmp_path, capsys
):
    units = [
        {"id": key, "cost": key, "created_at": "2026-01-01"} for key in range(2000)
    ]
    run = StreamRun(
        spark, write_export(tmp_path / "export", inventory_items=units), str(tmp_path)
    )
    lines_df = create_df(
        spark, "inventory_item_id, product_id", [(3, 1), (5, 1), (1900, 1), (2000, 1)]
    )

    def get_costs_and_version():
        costs_df = CostLookupCache(run, run.dates()).for_lines(lines_df)[0]
        costs_df.explain("formatted")
        version = run.table("inventory_items_costs").latest().number
        return sorted(row.unit_cost for row in costs_df.collect()), version

    assert get_costs_and_version() == get_costs_and_version() == ([3, 5, 1900], 1)
    assert "LessThanOrEqual(inventory_item_id,5)" in capsys.readouterr().out
    add_file(run.source, "inventory_items", [{**units[7], "id": 2000}])
    assert get_costs_and_version() == ([3, 5, 7, 1900], 2)


class TestLiveTable:
    @pytest.fixture(params=[None, "id"], ids=["scanned", "indexed"])
    def table(self, spark, tmp_path, request):
        def aggregate_by_id(df):
            totals_df = df.groupBy("id").agg({"month": "min", "units": "sum"})
            return totals_df.select("id", "min(month)", "sum(units)").toDF(*df.columns)

        run = StreamRun(spark, str(tmp_path), str(tmp_path), batches_per_merge=2)
        summary = Summary(
            "stock",
            Layout("month"),
            aggregate_by_id,
            match_on_keys("id"),
            indexed_by=request.param,
        )
        return run.live_table(summary)

    @pytest.fixture
    def add(self, spark, table):
        """Provide a helper that adds a batch and returns units per ID in the live and merged tables."""

        def add_batch(batch_id, *rows):
            table.add(create_df(spark, "id, month, units", rows), batch_id)
            return collect_by_key(table.read(), "id", "units"), collect_by_key(
                table.merged.read(), "id", "units"
            )

        return add_batch

    def test_merges_backlog_only_when_due(self, table, add):
        initial_units = {1: 5, 2: 6, 9: 1}
        assert add(0, (1, 3, 5), (2, 3, 6), (9, 9, 1)) == (initial_units, initial_units)
        untouched_files = table.merged.read({"9"}).inputFiles()
        assert add(1, (2, 2, 1)) == ({1: 5, 2: 7, 9: 1}, initial_units)
        final_units = {1: 5, 2: 9, 3: 4, 9: 1}
        assert add(2, (2, 1, 2), (3, 4, 4)) == (final_units, final_units)
        assert collect_by_key(table.read(), "id", "month") == {1: 3, 2: 1, 3: 4, 9: 9}
        assert table.merged.read({"9"}).inputFiles() == untouched_files
        assert table.backlog.read().isEmpty()

    def test_merged_backlog_is_not_reapplied_after_failure(self, add):
        add(0, (1, 1, 1))
        with stopped_at("stock", after_commit=True):
            add(2, (1, 1, 10))
        assert add(2, (1, 1, 10)) == ({1: 11}, {1: 11})
        assert add(3, (1, 1, 100)) == ({1: 111}, {1: 11})
        assert add(4, (1, 1, 1000)) == ({1: 1111}, {1: 1111})

    def test_finds_row_moved_to_another_partition_by_interrupted_merge(
        self, table, add
    ):
        add(0, (1, 5, 1))
        with stopped_at("stock", after_commit=True):
            add(2, (1, 3, 10), (2, 4, 2))
        assert add(4, (1, 7, 100), (2, 8, 20)) == ({1: 111, 2: 22},) * 2
        assert table.read().count() == 2

    @pytest.mark.parametrize("table", ["id"], indirect=True)
    @pytest.mark.parametrize(
        "new_ids", [index.MAX_IN_LIST_KEYS - 1, index.MAX_IN_LIST_KEYS]
    )
    def test_indexed_merge_prunes_unaffected_partitions(
        self, spark, table, monkeypatch, new_ids
    ):
        def add_batch(batch_id, rows):
            table.add(create_df(spark, "id, month, units", rows), batch_id)

        def spy_read(instance, *args, original_read=Table.read, **kwargs):
            df = original_read(instance, *args, **kwargs)
            input_files.extend(df.inputFiles())
            return df

        add_batch(0, [(month, month, 1) for month in range(3, 9)])
        add_batch(2, [(5, 2, 10)])
        input_files = []
        with monkeypatch.context() as patched:
            patched.setattr(Table, "read", spy_read)
            add_batch(4, [(5, 9, 100), *((100 + key, 9, 1) for key in range(new_ids))])
        partitions = {path.split("/")[-2] for path in input_files if "month=" in path}
        assert partitions == {"month=2", "month=9"}
        assert collect_rows(table.read().filter("id = 5")) == [
            {"id": 5, "month": 2, "units": 111}
        ]

    def test_raises_when_checkpoint_is_lost(self, add):
        add(0, (1, 1, 1))
        add(2, (1, 1, 1))
        with pytest.raises(RuntimeError, match="back at batch 0"):
            add(0, (1, 1, 1))


def test_deduplicates_ids_across_batches_over_full_bigint_range(spark, tmp_path):
    run = StreamRun(spark, str(tmp_path), str(tmp_path), batches_per_merge=2)
    seen_ids = run.seen_ids("lines", "id", "day")
    new_year = date(2026, 1, 1)
    next_week = date(2026, 1, 5)

    def collect_unseen_ids(batch_id, day, *ids):
        batch_df = create_df(
            spark, "id, day", [(row_id, day) for row_id in (*ids, None)]
        ).dropna()
        with seen_ids.unseen(
            batch_df.withColumn("id", batch_df.id.cast("bigint")), batch_id
        ) as unseen_df:
            return sorted(row.id for row in unseen_df.collect())

    assert collect_unseen_ids(0, new_year, -(2**63), -1, 63, 63) == [
        -(2**63),
        -1,
        63,
        63,
    ]
    assert collect_unseen_ids(1, new_year, -(2**63), -1, 0, 63, 64, 2**63 - 1) == [
        0,
        64,
        2**63 - 1,
    ]
    assert collect_unseen_ids(2, new_year) == []
    assert collect_unseen_ids(3, new_year, -64, 0, 64, 127, 2**63 - 1) == [-64, 127]
    assert collect_unseen_ids(4, next_week, 0) == [0]


def test_micro_batches_use_adaptive_query_execution(spark, awkward_export, tmp_path):
    run = StreamRun(spark, awkward_export, str(tmp_path))
    aqe_settings = []

    def record_aqe_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    run.process("lines", run.read("order_items"), record_aqe_setting)
    assert aqe_settings == ["true"]


def test_lands_all_lines_and_quarantines_invalid_lines_exactly_once(
    spark, awkward_export, tmp_path
):
    with stopped_at("order_items_for_review", after_commit=True):
        streams.stream_quality_monitor(spark, awkward_export, target=str(tmp_path))
    failure_counts = collect_rows(
        streams.stream_quality_monitor(spark, awkward_export, target=str(tmp_path))
    )

    run = StreamRun(spark, awkward_export, str(tmp_path))
    landed_df = run.table("landed_order_items").read()
    assert_same_rows(
        collect_rows(landed_df),
        collect_rows(read_table(spark, awkward_export, "order_items")),
    )
    failed_checks = [
        row["failed_checks"]
        for row in collect_rows(run.table("order_items_for_review").read())
    ]
    assert all(failed_checks)
    assert sum(map(len, failed_checks)) == sum(
        row["failing_rows"] for row in failure_counts
    )


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that adds a file of rows to the export, runs a job and returns its rows."""

    def add_file_and_run(job, table, *rows):
        add_file(tmp_path / "export", table, list(rows))
        return collect_rows(
            job(spark, str(tmp_path / "export"), target=str(tmp_path / "built"))
        )

    return add_file_and_run


def view(event_id, created_at, **overrides):
    return {
        "id": event_id,
        "user_id": 1,
        "session_id": "s",
        "created_at": created_at,
        **overrides,
    }


def test_late_event_merges_two_visits_across_month_boundary(arrive):
    initial_events = view(1, "2026-01-31 23:30"), view(2, "2026-02-01 00:30")
    assert len(arrive(streams.stream_visits, "web_events", *initial_events)) == 2
    (visit,) = arrive(
        streams.stream_visits,
        "web_events",
        view(3, "2026-02-01 00:00"),
        *initial_events,
    )
    assert tuple(visit.values()) == (
        "u:1",
        parse_utc("2026-01-31 23:30"),
        parse_utc("2026-02-01 00:30"),
        3,
        0,
    )


def test_late_first_event_updates_session_start_and_channel(arrive):
    second_event = view(2, "2026-02-01", sequence_number=2, traffic_source="Email")
    first_event = view(1, "2026-01-31", sequence_number=1, traffic_source="Organic")
    arrive(streams.stream_fact_sessions, "web_events", second_event)
    (session,) = arrive(streams.stream_fact_sessions, "web_events", first_event)
    assert (session["session_start_ts"], session["channel"]) == (
        parse_utc("2026-01-31"),
        "Organic",
    )


def test_reconciled_mismatch_is_deleted(arrive):
    purchase = view(1, "2026-01-05 10:00", user_id=None, event_type="purchase")
    (mismatch,) = arrive(streams.stream_purchase_tieout, "web_events", purchase)
    assert (mismatch["user_id"], mismatch["difference"]) == (None, 1)
    line = {"id": 1, "created_at": "2026-01-05 23:00"}
    assert arrive(streams.stream_purchase_tieout, "order_items", line) == []


def test_ingests_file_with_old_modification_time(spark, tmp_path, arrive):
    arrive(streams.stream_visits, "web_events", view(1, "2026-01-01"))
    add_file(tmp_path / "export", "web_events", [view(2, "2020-01-01")])
    os.utime(max(tmp_path.glob("export/web_events.parquet/*")), (10**9, 10**9))
    assert len(arrive(streams.stream_visits, "web_events")) == 2


def test_stream_starts_with_empty_source(spark, tmp_path):
    assert collect_rows(streams.stream_visits(spark, str(tmp_path))) == []
