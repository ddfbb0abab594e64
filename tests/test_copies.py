"""Check that deduplication is exact and avoids shuffling rows that have no duplicates."""

import hashlib

import pytest

from tallyhouse import Warehouse
from tallyhouse.operators.copies import drop_copies
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    workload,
    write_export,
)


@pytest.mark.parametrize("masks", [1, 1000], ids=["crowded bits", "sparse bits"])
def test_keeps_one_row_per_key(spark, masks):
    # Hashing skips nulls, so the first three keys have the same hash.
    keys = [
        (7, None),
        (None, 7),
        (None, 7),
        (None, None),
        (None, None),
        *[(-1, 0)] * 300,
    ]
    keys += [(n % 450, 1) for n in range(500)]
    result = drop_copies(
        create_df(spark, "a, b", keys).repartition(5), ["a", "b"], masks
    )
    assert_same_rows(collect_rows(result), [{"a": a, "b": b} for a, b in set(keys)])


def test_unique_page_views_are_stored_without_shuffle(spark, tmp_path):
    # Synthetic URIs, each holding 500 bytes of incompressible data.
    page_views = [
        {
            "id": n,
            "created_at": "2026-01-01",
            "uri": hashlib.shake_128(b"%d" % n).hexdigest(500),
        }
        for n in range(2000)
    ]
    source = write_export(tmp_path, web_events=page_views + page_views[:20])
    with workload(spark) as metrics:
        stored_df = Warehouse(spark, source).store("stg_events")
    assert 0 < metrics["bytes_shuffled"] < 50 * len(page_views)
    expected = [{"event_id": view["id"], "uri": view["uri"]} for view in page_views]
    assert_same_rows(collect_rows(stored_df.select("event_id", "uri")), expected)
