"""Customer acquisition cost (CAC) and payback period by channel."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import (
    UNKNOWN,
    first_match,
    literal,
    month_start,
    named,
    ratio,
    total,
    utc_date,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.staging.settings import source_to_channel

_COHORT_KEYS = ["channel", "cohort_month"]
_MAX_CAC_COLUMNS = ("max_cac_month_0", "max_cac_month_12")
# Classify how long a customer's margin takes to cover CAC; the first matching rule applies.
PAYBACK_RULES = {
    None: "cost_per_customer + max_cac_month_0 + max_cac_month_12 IS NULL",
    "First order": "cost_per_customer <= max_cac_month_0",
    "Twelve months": "cost_per_customer <= max_cac_month_12",
    "Over ceiling": "true",
}


def channel_payback(
    charges: DataFrame,
    ltv_curve: DataFrame,
    users: DataFrame,
    cac_limits: DataFrame,
    config: AnalysisConfig,
) -> DataFrame:
    """Compute spend, first-time buyers, CAC and payback per signup channel and complete month."""
    charge_month = month_start(utc_date("charged_at"))
    spend = (
        charges.select("id", "charged_at", "traffic_source", "amount")
        .distinct()
        .groupBy(
            *named(
                channel=source_to_channel("traffic_source"), cohort_month=charge_month
            )
        )
        .agg(*named(spend=total("amount")))
    )
    cohorts = (
        lookup_join(ltv_curve, users.select("user_id", "signup_channel"), "user_id")
        .selectExpr("*", f"coalesce(signup_channel, {literal(UNKNOWN)}) AS channel")
        .groupBy(*_COHORT_KEYS, "month_index", "is_observed")
        .agg(*named(customers="count(*)", margin=total("cumulative_gross_margin")))
        .groupBy(_COHORT_KEYS)
        .agg(
            *named(
                new_customers="max(customers)",
                months="collect_list(struct(month_index, margin)) FILTER (WHERE is_observed)",
            )
        )
    )
    cac_limits = cac_limits.filter("model = 'Signup record'").select(
        "channel", *_MAX_CAC_COLUMNS
    )
    running_window = "OVER (PARTITION BY channel ORDER BY cohort_month)"
    return (
        spend.join(cohorts, _COHORT_KEYS, "full")
        .filter(f"cohort_month <= {literal(config.last_complete_month)}")
        .join(cac_limits, "channel", "left")
        .fillna(0, ["spend", "new_customers"])
        .selectExpr("*", f"{ratio('spend', 'new_customers')} AS cost_per_customer")
        .selectExpr(
            *_COHORT_KEYS,
            "spend",
            "new_customers",
            "cost_per_customer",
            f"{ratio(f'sum(spend) {running_window}', f'sum(new_customers) {running_window}')}"
            " AS cost_per_customer_to_date",
            *_MAX_CAC_COLUMNS,
            f"{first_match(PAYBACK_RULES)} AS verdict",
            "array_min(filter(months, it -> it.margin >= spend).month_index) AS payback_month",
        )
    )
