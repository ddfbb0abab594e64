"""Predict the probability that an order is fully cancelled, from features known at order time."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions import literal, named
from tallyhouse.marts.sales import ORDER_SEQUENCE
from tallyhouse.models.classification import (
    SIGNUP_ATTRIBUTES,
    SIGNUP_FEATURES,
    log_scaled,
    fit_logistic_regression,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import with_group_row_number
from tallyhouse.sources.scratch import checkpoint

FEATURES = (
    *SIGNUP_FEATURES,
    "order_number = 1",
    log_scaled("order_number"),
    log_scaled("datediff(order_date, signup_date)"),
    log_scaled("items"),
    log_scaled("value"),
    "has_discount",
)


def score_orders(lines: DataFrame, users: DataFrame, split_date: date) -> DataFrame:
    """Train on orders placed before `split_date` and score those placed on or after it."""
    orders = checkpoint(_order_features(lines, users))
    is_training = f"order_date < {literal(split_date)}"
    probability = fit_logistic_regression(
        orders.filter(is_training), "was_cancelled", FEATURES
    )
    return orders.filter(f"NOT {is_training}").selectExpr(
        "order_id",
        "order_date",
        "was_cancelled",
        f"{probability} AS cancel_probability",
    )


def _order_features(lines: DataFrame, users: DataFrame) -> DataFrame:
    orders = (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *named(
                user_id="min(user_id)",
                order_date="min(order_date)",
                was_cancelled="bool_and(is_cancelled IS TRUE)",
                items="count(*)",
                value="sum(sale_price)",
                has_discount="bool_or(discount_amount > 0)",
            )
        )
    )
    # The fact's `customer_order_seq` skips cancelled orders, so using it would leak the label.
    orders = with_group_row_number(orders, "user_id", ORDER_SEQUENCE, "order_number")
    return lookup_join(orders, users.select("user_id", *SIGNUP_ATTRIBUTES), "user_id")
