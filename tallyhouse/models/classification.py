"""Training, scoring and evaluation of binary classifiers."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import literal, named, ratio
from tallyhouse.staging.settings import CHANNELS
from tallyhouse.staging.users import REGIONS

REGULARISATION = 1e-3
TOLERANCE = 1e-4
SCORE_BINS = 10_000
TYPICAL_AGE = 40

# Customer attributes available at signup.
SIGNUP_ATTRIBUTES = ("age", "gender", "region", "signup_channel", "signup_date")
SIGNUP_FEATURES = (
    f"if(age BETWEEN 10 AND 110, age - {TYPICAL_AGE}, 0)",
    "gender = 'F'",
    *(f"region = {literal(region)}" for region in REGIONS),
    *(f"signup_channel = {literal(channel.name)}" for channel in CHANNELS),
)


def log_scaled(expr: str) -> str:
    """Log-transform a count or amount so that outliers such as bulk buyers do not dominate a fit."""
    return f"log1p(greatest(double({expr}), 0))"


def fit_logistic_regression(df: DataFrame, label: str, features: Sequence[str]) -> str:
    """Fit a logistic regression and return a SQL expression for the predicted probability.

    Features are numeric or boolean expressions, with nulls imputed as 0. Returning an expression
    lets scoring run inside Spark's generated code. If the training data does not contain both
    classes, no model is fitted and every row is scored with the smoothed base rate.
    """
    row_count, positive_count = df.selectExpr("count(*)", f"count_if({label})").first()
    if positive_count in (0, row_count):
        return f"double({(positive_count + 1) / (row_count + 2)})"

    feature_exprs = [f"coalesce(double({feature}), 0)" for feature in features]
    train_df = df.select(
        array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias("features"),
        *named(label=f"double({label})"),
    )
    # With so few features, IRLS converges in a few passes where a gradient solver needs dozens.
    glr = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, tol=TOLERANCE
    )
    model = glr.fit(train_df)
    terms = (
        f"{weight}D * {expr}" for weight, expr in zip(model.coefficients, feature_exprs)
    )
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def evaluate_model(predictions: DataFrame, label: str, probability: str) -> DataFrame:
    """Return one row of ranking and calibration metrics, ignoring rows with a null label.

    ROC AUC is computed from counts of probabilities binned to four decimal places, which bounds
    the number of rows to sort.
    """
    bins = (
        predictions.filter(f"{label} IS NOT NULL")
        .groupBy(*named(bin=f"floor({probability} * {SCORE_BINS})"))
        .agg(
            *named(
                yes=f"count_if({label})",
                no=f"count_if(NOT {label})",
                predicted=f"sum({probability})",
                squared_error=f"sum(pow({probability} - int({label}), 2))",
            )
        )
        .selectExpr("*", "sum(no) OVER (ORDER BY bin) - no / 2 AS outranked")
    )
    row_count = "sum(yes + no)"
    return bins.agg(
        *named(
            known_outcomes=f"coalesce({row_count}, 0)",
            actual_rate=ratio("sum(yes)", row_count),
            mean_probability=ratio("sum(predicted)", row_count),
            area_under_roc=ratio("sum(yes * outranked)", "double(sum(yes)) * sum(no)"),
            brier_score=ratio("sum(squared_error)", row_count),
        )
    )
