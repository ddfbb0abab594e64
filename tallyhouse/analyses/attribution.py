"""Marketing channel attribution and its sensitivity to the attribution model."""

from pyspark.sql import DataFrame

from tallyhouse.config import BusinessSettings
from tallyhouse.functions import (
    first_match,
    literal,
    mean,
    money,
    named,
    percent,
    percent_change,
    ratio,
    share_of_total,
    total,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import stack_expr

# Maps each attribution model to the column holding its credited channel.
MODELS = {
    "First touch": "first_touch_channel",
    "Last touch": "last_touch_channel",
    "Signup record": "signup_channel",
}
# Last-touch to first-touch revenue ratio thresholds for "Closer" (above) and "Introducer" (below).
CLOSER_RATIO = "1.15"
INTRODUCER_RATIO = "0.85"
PAYBACK_MONTHS = (0, 12)

SESSION_ORDER = ("session_start_ts", "session_id")
IS_TOUCH = "session_date <= first_order_date"

_LIFETIME = ("lifetime_net_revenue", "lifetime_gross_margin", "lifetime_orders")


def aggregate_buyers(lines: DataFrame) -> DataFrame:
    """Return the first order date and lifetime totals for each customer with a net sale."""
    return (
        lines.filter("is_net_sale AND user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *named(
                first_order_date="min(order_date)",
                lifetime_net_revenue=total("net_revenue"),
                lifetime_gross_margin=total("gross_margin"),
                lifetime_orders="count(DISTINCT order_id)",
            )
        )
    )


def get_first_last_touches(
    lines: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each buyer's first and last touch on or before their first order date."""
    touches = lookup_join(
        sessions, aggregate_buyers(lines), "user_id", how="inner"
    ).filter(IS_TOUCH)
    sort_key = f"struct({', '.join(SESSION_ORDER)})"
    journeys = touches.groupBy("user_id").agg(
        *named(
            first_order_date="min(first_order_date)",
            first_touch_channel=f"min_by(channel, {sort_key})",
            last_touch_channel=f"max_by(channel, {sort_key})",
            models_disagree="first_touch_channel <> last_touch_channel",
            sessions_before_purchase="count(*)",
            **{measure: f"min({measure})" for measure in _LIFETIME},
        )
    )
    return journeys.join(users.select("user_id", "signup_channel"), "user_id", "left")


def credit_by_model(touches: DataFrame) -> DataFrame:
    """Attribute the same customers and revenue to channels under each model."""
    return _aggregate_by_model_and_channel(
        touches,
        customers_credited="count(*)",
        revenue_credited=total("lifetime_net_revenue"),
        margin_credited=total("lifetime_gross_margin"),
        pct_of_revenue=share_of_total("sum(lifetime_net_revenue)", within="model"),
        revenue_per_customer=mean("lifetime_net_revenue"),
    )


def credit_shift(touches: DataFrame) -> DataFrame:
    """Compute each channel's revenue change from first-touch to last-touch attribution."""
    touch_rows = [("first_touch_channel", "true"), ("last_touch_channel", "false")]
    channel_totals = (
        touches.selectExpr("*", stack_expr(["channel", "is_first"], touch_rows))
        .groupBy("channel")
        .agg(
            *named(
                opened=total("lifetime_net_revenue", where="is_first"),
                closed=total("lifetime_net_revenue", where="NOT is_first"),
                customers="count_if(is_first)",
                disagreements="count_if(is_first AND models_disagree)",
                sessions="sum(sessions_before_purchase) FILTER (WHERE is_first)",
            )
        )
    )
    # Cross-multiply instead of dividing to keep the revenue ratio comparison exact.
    sign_adjusted_revenue = "closed * int(signum(opened))"
    role_conditions = {
        "Closer": f"{sign_adjusted_revenue} > {CLOSER_RATIO} * abs(opened)",
        "Introducer": f"{sign_adjusted_revenue} < {INTRODUCER_RATIO} * abs(opened)",
    }
    total_customers = "sum(customers) OVER ()"
    return channel_totals.select(
        "channel",
        *named(
            first_touch_revenue="opened",
            last_touch_revenue="closed",
            credit_gained_by_last_touch=money("closed - opened"),
            pct_difference=percent_change("closed", "opened"),
            channel_role=first_match(role_conditions, otherwise="Balanced"),
            pct_of_customers_where_models_disagree=percent(
                "sum(disagreements) OVER ()", total_customers
            ),
            avg_sessions_before_first_purchase=ratio(
                "sum(sessions) OVER ()", total_customers
            ),
        ),
    )


def channel_agreement(touches: DataFrame) -> DataFrame:
    """Cross-tabulate known buyers by signup channel and first-touch channel.

    If both systems record the same acquisition source, most customers have matching channels. If
    `pct_of_signup_channel` stays close to `pct_if_unrelated`, the two channels are independent.
    """
    first_touch_customers = "sum(count(*)) OVER (PARTITION BY first_touch_channel)"
    return (
        touches.filter("signup_channel IS NOT NULL")
        .groupBy("signup_channel", "first_touch_channel")
        .agg(
            *named(
                customers="count(*)",
                net_revenue=total("lifetime_net_revenue"),
                pct_of_signup_channel=share_of_total(
                    "count(*)", within="signup_channel"
                ),
                pct_if_unrelated=percent(
                    first_touch_customers, "sum(count(*)) OVER ()"
                ),
            )
        )
    )


def acquisition_ceilings(
    touches: DataFrame,
    value_curve: DataFrame,
    acquisition_share: float = BusinessSettings.acquisition_share,
) -> DataFrame:
    """Compute maximum acquisition cost (CAC) per channel from first-month and first-year margin."""
    margin_exprs = {
        f"margin_month_{month}": f"max(if(month_index = {month}, cumulative_gross_margin, NULL))"
        for month in PAYBACK_MONTHS
    }
    fully_observed_customers = (
        value_curve.filter(f"is_observed AND month_index IN {PAYBACK_MONTHS}")
        .groupBy("user_id")
        .agg(*named(**margin_exprs))
        .dropna()
    )
    return _aggregate_by_model_and_channel(
        touches.join(fully_observed_customers, "user_id"),
        customers="count(*)",
        **{f"avg_{margin}": mean(margin) for margin in margin_exprs},
        **{
            f"max_cac_month_{month}": f"{acquisition_share} * avg_margin_month_{month}"
            for month in PAYBACK_MONTHS
        },
    )


def _aggregate_by_model_and_channel(touches: DataFrame, **measures: str) -> DataFrame:
    model_rows = ((literal(model), channel) for model, channel in MODELS.items())
    return (
        touches.selectExpr("*", stack_expr(["model", "channel"], model_rows))
        .groupBy("model", "channel")
        .agg(*named(**measures))
    )
