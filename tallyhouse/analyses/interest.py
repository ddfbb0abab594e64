"""Product view, add-to-cart and abandoned cart conversion analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import literal, named, percent, whole_units_between
from tallyhouse.marts.dimensions import PRODUCT_RANGE
from tallyhouse.marts.sessions import session_outlines
from tallyhouse.operators.as_of import forward_fill
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import checkpoint

# Product page URI: a decimal product ID without leading zeros, then an optional query string.
PRODUCT_PAGE_PATTERN = r"\A/product/(0|-?[1-9][0-9]*)(?:\?|\z)"


def product_interest(
    page_views: DataFrame, order_lines: DataFrame, units: DataFrame, products: DataFrame
) -> DataFrame:
    """Return view, cart, sales and stock metrics for every product.

    Cart events have no product ID, so each is attributed to its session's last viewed product.
    """
    product_id_expr = (
        f"try_cast(regexp_extract(uri, {literal(PRODUCT_PAGE_PATTERN)}, 1) AS BIGINT)"
    )
    # Wrap the ID in a struct so the forward fill does not skip pages with an unparseable ID.
    events = checkpoint(
        page_views.filter("event_type IN ('product', 'cart')")
        .selectExpr(
            "event_id",
            "session_id",
            "sequence_number",
            "event_date",
            "event_type = 'cart' AS is_cart",
            f"if(is_cart, NULL, struct({product_id_expr} AS product_id)) AS page",
        )
        .distinct()
    )
    event_order = [F.asc_nulls_last("sequence_number"), "event_id"]
    session_events = events.filter("session_id IS NOT NULL").drop("event_date")
    product_sessions = (
        forward_fill(session_events, "session_id", event_order, "page")
        .groupBy("page.product_id", "session_id")
        .agg(*named(carted="bool_or(is_cart)"))
    )
    metric_inputs = [
        events.filter("NOT is_cart").select("page.product_id", "event_date"),
        product_sessions.drop("session_id"),
        order_lines.filter("is_net_sale").select("product_id", "is_net_sale"),
        units.filter("is_on_hand").select("product_id", "is_on_hand"),
    ]
    measures = named(
        views="count(event_date)",
        last_viewed_date="max(event_date)",
        viewing_sessions="count(carted)",
        carting_sessions="count_if(carted)",
        cart_rate_pct=percent("count_if(carted)", "count(carted)"),
        items_sold="count(is_net_sale)",
        units_on_hand="count(is_on_hand)",
    )
    metrics = union_all(metric_inputs).groupBy("product_id").agg(*measures)
    count_columns = [
        name for name, dtype in metrics.drop("product_id").dtypes if dtype == "bigint"
    ]
    catalogue = products.select("product_id", *PRODUCT_RANGE)
    return catalogue.join(metrics, "product_id", "left").fillna(0, count_columns)


def cart_recovery(page_views: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return each signed-in session with an abandoned cart and the customer's next net sale."""
    carts = (
        session_outlines(
            page_views, at="max(event_ts) FILTER (WHERE event_type = 'cart')"
        )
        .filter("user_id IS NOT NULL AND reached_cart AND NOT reached_purchase")
        .select("session_id", "user_id", "channel", "at")
    )
    sales = order_lines.filter("is_net_sale AND user_id IS NOT NULL").selectExpr(
        "user_id",
        "order_ts AS at",
        "order_item_id",
        "struct(order_id, order_ts) AS sale",
    )
    # Forward filling in descending time order matches each cart to the first sale after it.
    newest_first = [F.desc("at"), F.desc_nulls_last("order_item_id")]
    return (
        forward_fill(
            checkpoint(union_all([carts, sales])), "user_id", newest_first, "sale"
        )
        .filter("session_id IS NOT NULL")
        .selectExpr(
            "session_id",
            "user_id",
            "channel",
            "at AS abandoned_ts",
            "sale IS NOT NULL AS bought_later",
            "sale.order_id AS next_order_id",
            "sale.order_ts AS next_order_ts",
            f"{whole_units_between('at', 'sale.order_ts', 'hours')} AS hours_to_next_order",
        )
    )
