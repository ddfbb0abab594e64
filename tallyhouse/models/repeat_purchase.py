"""Predict repeat purchase within a year from a new buyer's signup and first purchase."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.analyses.retention import has_elapsed
from tallyhouse.config import DAYS_PER_YEAR, AnalysisConfig
from tallyhouse.functions import literal, named
from tallyhouse.models.classification import (
    SIGNUP_ATTRIBUTES,
    SIGNUP_FEATURES,
    log_scaled,
    fit_logistic_regression,
)
from tallyhouse.sources.scratch import checkpoint

FEATURES = (
    *SIGNUP_FEATURES,
    log_scaled("datediff(first_order_date, signup_date)"),
    log_scaled("items"),
    log_scaled("value"),
    "has_discount",
)


def score_buyers(
    lines: DataFrame, users: DataFrame, config: AnalysisConfig
) -> DataFrame:
    """Score buyers whose first purchase was in or after the last complete year.

    The model is trained on buyers who first purchased more than a year before that, so all labels
    are final before the scoring period begins. `came_back` is null until a year has elapsed.
    """
    scoring_start = date(config.last_complete_year, 1, 1)
    training_cutoff = scoring_start.replace(year=scoring_start.year - 1)
    buyers = checkpoint(
        _first_purchases(lines).join(
            users.select("user_id", *SIGNUP_ATTRIBUTES), "user_id"
        )
    )
    training_df = buyers.filter(f"first_order_date < {literal(training_cutoff)}")
    year_elapsed = has_elapsed("first_order_date", DAYS_PER_YEAR, config)
    return buyers.filter(f"first_order_date >= {literal(scoring_start)}").selectExpr(
        "user_id",
        "first_order_date",
        f"if({year_elapsed}, came_back, NULL) AS came_back",
        f"{fit_logistic_regression(training_df, 'came_back', FEATURES)} AS repeat_probability",
    )


def _first_purchases(lines: DataFrame) -> DataFrame:
    basket_aggs = {
        "items": "count(*)",
        "value": "sum(sale_price)",
        "has_discount": "bool_or(discount_amount > 0)",
    }
    days_elapsed = "datediff(order_date, first_order_date)"
    return (
        lines.filter("is_net_sale AND user_id IS NOT NULL")
        .groupBy("user_id", "order_date")
        .agg(*named(**basket_aggs))
        .selectExpr(
            "*", "min(order_date) OVER (PARTITION BY user_id) AS first_order_date"
        )
        .groupBy("user_id", "first_order_date")
        .agg(
            *named(
                came_back=f"bool_or({days_elapsed} BETWEEN 1 AND {DAYS_PER_YEAR})",
                **{
                    name: f"max({name}) FILTER (WHERE {days_elapsed} = 0)"
                    for name in basket_aggs
                },
            )
        )
    )
