"""Test that approximate aggregations stay within their stated error bounds."""

from collections import defaultdict

import pytest

from tallyhouse.jobs import customers, marketing
from tallyhouse.plain_sql import load_statement
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["large_export", "awkward_export"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_vip_cutoff_rank_error_is_within_one_percent(spark, folder):
    spend_by_month = defaultdict(list)
    exact_sql = f"SELECT month_start, cum_net_revenue FROM ({load_statement('customer_monthly_segments')})"
    for row in run_sql(folder, f"{exact_sql} WHERE cum_net_revenue > 0"):
        spend_by_month[row["month_start"]].append(row["cum_net_revenue"])

    estimates = collect_rows(customers.vip_cutoff_approx(spark, folder))
    assert sorted(row["month_start"] for row in estimates) == sorted(spend_by_month)
    for row in estimates:
        values, cutoff = spend_by_month[row["month_start"]], row["vip_cutoff"]
        assert row["spenders"] == len(values) and cutoff in values
        assert sum(value <= cutoff for value in values) >= 0.89 * len(values)
        assert sum(value < cutoff for value in values) <= 0.91 * len(values)


def test_approx_reach_is_within_five_percent(spark, folder):
    def index_by_group_key(rows):
        return {
            (row["grain"], row["period_start"], row["channel"]): row for row in rows
        }

    exact = index_by_group_key(run_sql(folder, load_statement("channel_reach")))
    estimated = index_by_group_key(
        collect_rows(marketing.channel_reach_approx(spark, folder))
    )
    assert estimated.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimated[key]["events"] == expected["events"]
        for measure in ("sessions", "customers"):
            assert estimated[key][measure] == pytest.approx(expected[measure], rel=0.05)
