"""Conversion funnel and drop-off analysis.

Steps can be skipped: many sessions reach a product without viewing a department page. Reach is
therefore reported per step, and only product, cart and purchase are presented as a funnel.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions import (
    first_match,
    literal,
    mapped,
    mean,
    named,
    percent,
    share_of_total,
)
from tallyhouse.marts.sessions import PAGE_ORDER, STEP_FLAGS, session_outlines
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import stack_expr, union_all
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.staging.events import FUNNEL_STEPS

LONG_SESSION_SECONDS = 8 * 3600

# Session exit labels, keyed by the deepest step reached.
EXIT_LABELS = {
    1: "1. Left from the landing page",
    2: "2. Left after browsing a department",
    3: "3. Left after viewing a product",
    4: "4. Abandoned at cart",
    5: "5. Purchased",
}
_STEPS_AFTER_LANDING = ("department", "product", "cart", "purchase")
# (step, earlier step) pairs. In a strict funnel, no session would skip the earlier step.
_SKIPPED_STEP_PAIRS = (
    ("product", "department"),
    ("cart", "product"),
    ("purchase", "cart"),
    ("purchase", "department"),
)

_PURCHASES = "count_if(reached_purchase)"
_CONVERSION = percent(_PURCHASES, "count(*)")
_CART_TO_PURCHASE = percent(_PURCHASES, "count_if(reached_cart)")
_CONVERSION_VS_SITE = (
    f"{_CONVERSION} - {percent(f'sum({_PURCHASES}) OVER ()', 'sum(count(*)) OVER ()')}"
)
_DEEPEST_STEP = first_match(
    {FUNNEL_STEPS[step]: STEP_FLAGS[step] for step in reversed(_STEPS_AFTER_LANDING)},
    otherwise=1,
)
SESSION_COLUMNS = (
    "session_id",
    "session_date",
    "session_month",
    "channel",
    "channel_is_paid",
    "browser",
    "is_signed_in",
    "user_id",
    "event_count",
    "session_seconds",
    *STEP_FLAGS.values(),
    "items_purchased",
    f"bigint({_DEEPEST_STEP}) AS deepest_step",
    f"{mapped('deepest_step', EXIT_LABELS)} AS where_they_left",
)


def label_sessions(sessions: DataFrame) -> DataFrame:
    """Label each session with its deepest funnel step and exit point."""
    return sessions.selectExpr(*SESSION_COLUMNS)


def step_reach(sessions: DataFrame) -> DataFrame:
    """Count sessions that reach each step, skip a step, or last too long to be a single visit."""
    conditions = {
        "all_sessions": "true",
        **{step: STEP_FLAGS[step] for step in _STEPS_AFTER_LANDING},
        **{
            f"{step}_without_{skipped}": f"{STEP_FLAGS[step]} AND NOT {STEP_FLAGS[skipped]}"
            for step, skipped in _SKIPPED_STEP_PAIRS
        },
        "longer_than_8_hours": f"session_seconds > {LONG_SESSION_SECONDS}",
    }
    rows = ((literal(name), name, percent(name, "all_sessions")) for name in conditions)
    counts = sessions.agg(
        *named(
            **{name: f"count_if({condition})" for name, condition in conditions.items()}
        )
    )
    return counts.selectExpr(
        stack_expr(["measure", "sessions", "pct_of_all_sessions"], rows)
    )


def by_channel(sessions: DataFrame) -> DataFrame:
    """Summarize traffic, step reach, conversion and engagement by acquisition channel."""
    return sessions.groupBy("channel", "channel_is_paid").agg(
        *named(
            sessions="count(*)",
            pct_of_traffic=share_of_total("count(*)"),
            pct_reaching_product=_percent_where("reached_product"),
            pct_reaching_cart=_percent_where("reached_cart"),
            conversion_pct=_CONVERSION,
            cart_to_purchase_pct=_CART_TO_PURCHASE,
            avg_pages_viewed=mean("event_count"),
            avg_minutes_on_site=f"{mean('session_seconds')} / 60",
            pct_signed_in=_percent_where("is_signed_in"),
            conversion_vs_site_avg_pts=_CONVERSION_VS_SITE,
        )
    )


def by_browser(sessions: DataFrame) -> DataFrame:
    """Summarize conversion and exits by browser. Low conversion may indicate a broken checkout."""
    return sessions.groupBy("browser").agg(
        *named(
            sessions="count(*)",
            pct_of_traffic=share_of_total("count(*)"),
            conversion_pct=_CONVERSION,
            cart_to_purchase_pct=_CART_TO_PURCHASE,
            conversion_vs_site_avg_pts=_CONVERSION_VS_SITE,
            pct_left_at_landing=_percent_where(
                f"{_DEEPEST_STEP} = {FUNNEL_STEPS['home']}"
            ),
            pct_abandoned_at_cart=_percent_where(
                f"{_DEEPEST_STEP} = {FUNNEL_STEPS['cart']}"
            ),
        )
    )


def ordered_funnel(page_views: DataFrame) -> DataFrame:
    """Count sessions in the ordered product, cart, purchase funnel by month and channel.

    A session completes the funnel if any cart event falls between its first product view and its
    last purchase. The first and last cart events are simple aggregates and resolve nearly all
    sessions. Other cart events are looked up only when those two fall on opposite sides of that
    interval.
    """

    def event_position_expr(agg_func: str, step: str) -> str:
        return f"{agg_func}(struct({PAGE_ORDER})) FILTER (WHERE event_type = '{step}')"

    def completes_funnel_expr(cart_column: str) -> str:
        return f"({cart_column} > first_product AND {cart_column} < last_purchase)"

    sessions = session_outlines(
        page_views,
        first_product=event_position_expr("min", "product"),
        first_cart=event_position_expr("min", "cart"),
        last_cart=event_position_expr("max", "cart"),
        last_purchase=event_position_expr("max", "purchase"),
    )
    group_keys = ["session_month", "channel"]
    needs_cart_lookup = "first_cart < first_product AND last_cart > last_purchase"
    unresolved_session = f"if({needs_cart_lookup}, struct(session_id, first_product, last_purchase), NULL)"
    stage_measures = {
        "sessions": "count(*)",
        "viewed": "count(first_product)",
        "carted": "count_if(last_cart > first_product)",
        "purchased": f"count_if({completes_funnel_expr('first_cart')} OR {completes_funnel_expr('last_cart')})",
    }
    stage_counts = checkpoint(
        sessions.groupBy(*group_keys, *named(unsettled=unresolved_session)).agg(
            *named(**stage_measures)
        )
    )

    cart_events = page_views.filter("event_type = 'cart'").selectExpr(
        "session_id", f"struct({PAGE_ORDER}) AS cart"
    )
    intermediate_cart_conversions = (
        lookup_join(
            cart_events,
            stage_counts.select(*group_keys, "unsettled.*"),
            "session_id",
            how="inner",
        )
        .filter(completes_funnel_expr("cart"))
        .groupBy(group_keys)
        .agg(*named(purchased="count(DISTINCT session_id)"))
    )
    totals = named(**{stage: f"sum({stage})" for stage in stage_measures})
    funnel = (
        union_all([stage_counts, intermediate_cart_conversions])
        .groupBy(group_keys)
        .agg(*totals)
    )
    return funnel.selectExpr(
        "*",
        f"{percent('carted', 'viewed')} AS product_to_cart_pct",
        f"{percent('purchased', 'carted')} AS cart_to_purchase_pct",
    )


def _percent_where(condition: str) -> str:
    return percent(f"count_if({condition})", "count(*)")
