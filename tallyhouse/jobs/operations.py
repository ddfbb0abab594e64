"""Operations jobs: returns, cancellations and delivery."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analyses import cancellations, fulfillment, returns
from tallyhouse.models.cancellation_risk import score_orders
from tallyhouse.models.classification import evaluate_model
from tallyhouse.plans.warehouse import Warehouse


def returns_by_product(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish returns and cancellations by product, with lost revenue and margin."""
    return Warehouse(spark, folder, **options).publish("returns_by_product")


def returns_by_category(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Rank categories by margin lost to returns."""
    return returns.by_category(Warehouse(spark, folder, **options).returns_by_product)


def returns_by_brand(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute each brand's return rate by units and by value, ranked by lost margin."""
    wh = Warehouse(spark, folder, **options)
    return returns.by_brand(wh.lines, wh.stg_products)


def first_order_return_effect(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compare repeat purchase rates for customers with and without a first-order return."""
    wh = Warehouse(spark, folder, **options)
    return returns.first_order_effect(wh.lines, wh.config)


def delivery_speed_vs_returns(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compare return rates by delivery speed within each region."""
    wh = Warehouse(spark, folder, **options)
    return returns.by_delivery_speed(wh.lines, wh.stg_users)


def cancellation_items(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish all order lines enriched with potential cancellation drivers."""
    return Warehouse(spark, folder, **options).publish("cancellation_items")


def cancellation_cuts(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Break down the cancellation rate by eleven dimensions, with the spread within each."""
    wh = Warehouse(spark, folder, **options)
    centers = wh.stg_distribution_centers
    return cancellations.rates_by_dimension(
        wh.lines, wh.dim_products, centers, wh.stg_users
    )


def cancellation_scope(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compare full-order and line-level cancellations over time."""
    wh = Warehouse(spark, folder, **options)
    return cancellations.summarize_cancellation_scope(
        wh.lines, wh.stg_products, wh.config
    )


def cancellation_risk_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Predict cancellation probability for orders in the as-of year and export model metrics."""
    wh = Warehouse(spark, folder, **options)
    predictions = score_orders(
        wh.lines, wh.stg_users, wh.config.as_of.replace(month=1, day=1)
    )
    metrics = evaluate_model(predictions, "was_cancelled", "cancel_probability")
    wh.export_report("cancellation_risk_quality", metrics)
    return predictions


def fulfillment_by_market(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish all order lines enriched with customer market and distribution center."""
    return Warehouse(spark, folder, **options).publish("fulfillment_by_market")


def fulfillment_by_region(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Summarise sales value, delivery times and losses by region."""
    return fulfillment.by_region(Warehouse(spark, folder, **options).lines_by_market)


def market_growth(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the fifteen largest markets and their five-year growth."""
    wh = Warehouse(spark, folder, **options)
    return fulfillment.market_growth(
        wh.lines_by_market, wh.config, wh.settings.top_markets
    )


def regional_dc_case(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the demand, inventory and delivery gap for a proposed APAC distribution center."""
    return Warehouse(spark, folder, **options).regional_dc_case


def fulfillment_sla(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Rank distribution centers by delivery time within each region."""
    wh = Warehouse(spark, folder, **options)
    return fulfillment.service_levels(wh.lines_by_market, wh.stg_distribution_centers)


def delivery_quantiles_approx(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Estimate delivery time quantiles for each lane from a distribution center to a market."""
    return fulfillment.delivery_quantiles(
        Warehouse(spark, folder, **options).lines_by_market
    )


def transit_by_distance(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compare delivery times by distance from the distribution center to the customer."""
    wh = Warehouse(spark, folder, **options)
    centers = wh.stg_distribution_centers
    return fulfillment.transit_by_distance(wh.lines, wh.stg_users, centers)
