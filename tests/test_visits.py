"""Sessionization keeps task sizes bounded, and page transitions need no additional shuffle."""

from datetime import timedelta

import pytest

from tallyhouse.analyses.visits import page_transitions
from tallyhouse.operators.sessionize import sessionize
from tests.support import collect_by_key, settings, workload


@pytest.mark.parametrize(
    "hot_rows", [0, 7, 100], ids=["all hot", "one hot", "none hot"]
)
def test_next_event_skips_duplicates_and_stays_within_visit(spark, hot_rows):
    values_sql = "(1, 'a', 0), (2, 'a', 0), (3, 'a', 1800), (4, 'a', 3601), (5, 'b', 5), (6, 'b', 6)"
    events_df = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS t(event_id, visitor, instant)"
    ).selectExpr("event_id", "visitor", "timestamp_seconds(instant) AS event_ts")
    result_df = sessionize(
        events_df.union(events_df), timedelta(minutes=30), hot_rows, ahead=["event_id"]
    )
    assert result_df.count() == 6
    next_event_ids = collect_by_key(result_df, "event_id", "next_event_id")
    assert next_event_ids == {1: 2, 2: 3, 3: None, 4: None, 5: 6, 6: None}


def test_page_transitions_bounds_task_size_with_few_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.operators.sessionize.TASK_ROWS", 1000, raising=False
    )
    events_df = spark.range(40_000, numPartitions=4).selectExpr(
        "id AS event_id",
        "id div 40 AS user_id",
        "string(NULL) AS session_id",
        "timestamp_seconds(10 * id) AS event_ts",
        "if(id % 2 = 0, 'product', NULL) AS event_type",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}), workload(
        spark
    ) as metrics:
        transitions = page_transitions(events_df).collect()
    assert {
        (row.from_page, row.to_page): (row.moves, row.median_seconds)
        for row in transitions
    } == {
        ("entry", "product"): (1000, None),
        ("product", "other"): (20_000, 10),
        ("other", "product"): (19_000, 10),
        ("other", "exit"): (1000, None),
    }
    assert 0 < metrics["most_rows_fetched"] < 2000
    assert metrics["rows_shuffled"] < 50_000
