"""Customer lifecycle analyses based on the SCD Type 2 customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import UNKNOWN, month_number, named, ratio, total
from tallyhouse.marts.customers import OPEN_END_DATE, VIP

_CUSTOMER_HISTORY_WINDOW = "PARTITION BY user_id ORDER BY valid_from"


def join_customer_as_of(
    df: DataFrame, history: DataFrame, date_expr: str, *attributes: str
) -> DataFrame:
    """Left join attributes of the customer version valid on `date_expr`, or nulls if none."""
    history = history.selectExpr(
        "user_id AS _user_id", "valid_from AS _from", "valid_to AS _to", *attributes
    )
    join_condition = F.expr(f"user_id = _user_id AND {date_expr} BETWEEN _from AND _to")
    return df.join(history, join_condition, "left").drop("_user_id", "_from", "_to")


def sales_by_segment(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly net sales by the buyer's segment that month and at the prior month end."""
    # Customer versions span whole months, so aggregate by customer and month before the join.
    monthly_sales = (
        order_lines.filter("is_net_sale")
        .groupBy("user_id", "order_month")
        .agg(*named(items="count(*)", revenue=total("net_revenue")))
    )
    history = customers.selectExpr(
        "*", f"lag(segment) OVER ({_CUSTOMER_HISTORY_WINDOW}) AS previous"
    )
    prior_segment = "if(valid_from < order_month, segment, previous)"
    return (
        join_customer_as_of(
            monthly_sales, history, "order_month", "segment", "previous", "valid_from"
        )
        .selectExpr("*", f"{prior_segment} AS prior_segment")
        .fillna(UNKNOWN, ["segment", "prior_segment"])
        .groupBy("order_month", "segment", "prior_segment")
        .agg(
            *named(
                items_sold="sum(items)",
                customers="count(user_id)",
                net_revenue=total("revenue"),
            )
        )
    )


def segment_transitions(customers: DataFrame) -> DataFrame:
    """Count segment transitions per year and the customers now back in the segment they left."""
    transition_keys = ["move_year", "from_segment", "to_segment"]
    customer_transitions = (
        customers.selectExpr(
            "user_id",
            "bigint(year(valid_from)) AS move_year",
            f"lag(segment) OVER ({_CUSTOMER_HISTORY_WINDOW}) AS from_segment",
            "segment AS to_segment",
            f"lag(days_in_segment) OVER ({_CUSTOMER_HISTORY_WINDOW}) AS days",
            "max(if(is_current, segment, NULL)) OVER (PARTITION BY user_id) AS segment_now",
        )
        .filter("from_segment IS NOT NULL")
        .groupBy("user_id", *transition_keys)
        .agg(
            *named(
                moves="count(*)",
                days="sum(days)",
                back="bool_or(segment_now = from_segment)",
            )
        )
    )
    return customer_transitions.groupBy(transition_keys).agg(
        *named(
            moves="sum(moves)",
            customers="count(*)",
            avg_days_before_move=ratio("sum(days)", "sum(moves)"),
            customers_back_now="count_if(back)",
        )
    )


def lost_vips(customers: DataFrame) -> DataFrame:
    """Return a win-back list of former VIPs with their current attributes and VIP history."""
    vip_filter = f"FILTER (WHERE segment = '{VIP}')"
    duration_months = f"{month_number('valid_to')} - {month_number('valid_from')} + 1"
    current_columns = ("market", "segment", "net_revenue_to_date", "last_order_date")
    return (
        customers.filter(f"is_current OR segment = '{VIP}'")
        .groupBy("user_id")
        .agg(
            *named(
                **{
                    name: f"max({name}) FILTER (WHERE is_current)"
                    for name in current_columns
                },
                vip_until=f"max(valid_to) {vip_filter}",
                vip_spells=f"count(*) {vip_filter}",
                months_as_vip=f"sum({duration_months}) {vip_filter}",
            )
        )
        .filter(f"vip_until < {OPEN_END_DATE}")
    )
