"""Recency, frequency and monetary value (RFM) segmentation for marketing campaigns."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analyses.metrics import NET_ORDERS
from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import (
    first_match,
    literal,
    mapped,
    mean,
    named,
    percent,
    ratio,
    share_of_total,
    total,
)
from tallyhouse.operators.ranking import with_ntiles, with_global_row_number

SCORE_LEVELS = 5


class Segment(NamedTuple):
    name: str
    campaign_priority: int
    rule: str


# The first matching segment applies. Priority 1 is the campaign to run first.
SEGMENTS = (
    Segment("Champions", 2, "least(r_score, f_score, m_score) >= 4"),
    Segment("Loyal", 4, "least(r_score, f_score, m_score) >= 3"),
    Segment("Promising newcomers", 5, "r_score >= 4 AND f_score <= 2"),
    Segment("Cannot lose them", 1, "r_score <= 2 AND least(f_score, m_score) >= 4"),
    Segment("At risk", 3, "r_score <= 2 AND f_score >= 3"),
    Segment("Needs attention", 6, "r_score = 3"),
    Segment("Hibernating", 7, "r_score <= 2 AND m_score >= 3"),
    Segment("Lost", 8, "true"),
)
# Campaign action for each segment.
SEGMENT_CAMPAIGNS = {
    "Cannot lose them": "Personal win-back offer",
    "Champions": "Early access at full price",
    "At risk": "Reactivation series",
    "Loyal": "Loyalty reward",
    "Promising newcomers": "Prompt for a second purchase",
    "Needs attention": "Re-engagement offer",
    "Hibernating": "One reactivation email",
    "Lost": "Newsletter only",
}

_PRIORITY = mapped(
    "rfm_segment", {segment.name: segment.campaign_priority for segment in SEGMENTS}
)
SCORE_LABELS = {
    "rfm_total": "r_score + f_score + m_score",
    "rfm_cell": "string(100 * r_score + 10 * f_score + m_score)",
    "rfm_segment": first_match({segment.name: segment.rule for segment in SEGMENTS}),
    "campaign_priority": f"bigint({_PRIORITY})",
}
BUYER_RATIOS = {
    "return_rate_pct": percent("items_returned", "items_shipped"),
    "avg_order_value": ratio("monetary_value", "frequency_orders"),
}


def buyer_measures(config: AnalysisConfig) -> dict[str, str]:
    """Return the per-customer aggregate expressions used for RFM scoring."""
    last_order_date = "max(order_date) FILTER (WHERE is_net_sale)"
    return {
        "first_order_date": "min(order_date) FILTER (WHERE is_net_sale)",
        "last_order_date": last_order_date,
        "recency_days": f"bigint(datediff({literal(config.as_of)}, {last_order_date}))",
        "frequency_orders": NET_ORDERS,
        "monetary_value": total("net_revenue"),
        "gross_margin": total("gross_margin"),
        "items_cancelled": "count_if(is_cancelled)",
        "items_returned": "count_if(is_returned)",
        "items_shipped": "count_if(NOT is_cancelled)",
    }


def score_customers(order_lines: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Return one row per buyer with their segment and RFM quintile scores from 1 to 5 (best)."""
    rfm_scores = with_ntiles(
        _aggregate_buyers(order_lines, config),
        SCORE_LEVELS,
        r_score=["-recency_days", "user_id"],
        f_score=["frequency_orders", "-recency_days", "user_id"],
        m_score=["100 * monetary_value", "user_id"],
    )
    return rfm_scores.select("*", *named(**SCORE_LABELS))


def segment_summary(rfm_scores: DataFrame) -> DataFrame:
    """Aggregate customer count, customer value and return rate by RFM segment."""
    return rfm_scores.groupBy("rfm_segment", "campaign_priority").agg(
        *named(
            customers="count(*)",
            pct_of_base=share_of_total("count(*)"),
            lifetime_net_revenue=total("monetary_value"),
            pct_of_revenue=share_of_total("sum(monetary_value)"),
            avg_customer_value=mean("monetary_value"),
            avg_days_since_last_order=mean("recency_days"),
            avg_orders=mean("frequency_orders"),
            return_rate_pct=percent("sum(items_returned)", "sum(items_shipped)"),
            lifetime_gross_margin=total("gross_margin"),
        )
    )


def campaign_list(rfm_scores: DataFrame) -> DataFrame:
    """Assign each buyer a campaign and a contact order, by priority and then descending value."""
    contacts = rfm_scores.selectExpr(
        "user_id",
        "rfm_segment",
        "campaign_priority",
        f"{mapped('rfm_segment', SEGMENT_CAMPAIGNS)} AS campaign_action",
        "monetary_value",
        "last_order_date",
    )
    order_by = ["campaign_priority", F.desc("monetary_value"), "user_id"]
    return with_global_row_number(contacts, order_by, "contact_order")


def _aggregate_buyers(order_lines: DataFrame, config: AnalysisConfig) -> DataFrame:
    return (
        order_lines.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*named(**buyer_measures(config)))
        .filter("frequency_orders > 0")
        .select("*", *named(**BUYER_RATIOS))
    )
