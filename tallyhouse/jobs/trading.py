"""Executive reporting jobs: sales performance and KPIs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analyses import trading
from tallyhouse.config import BusinessSettings
from tallyhouse.plans.dashboard import publish_dashboard
from tallyhouse.plans.scenarios import STANDING_SCENARIOS, compare_scenarios
from tallyhouse.plans.warehouse import Warehouse


def weekly_business_review(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish sales for all complete weeks, with recent weeks in temp view `one_page_review`."""
    review = Warehouse(spark, folder, **options).publish("weekly_business_review")
    trading.one_page_review(review).createOrReplaceTempView("one_page_review")
    return review


def one_page_review(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the last twelve complete weeks of the weekly review, newest first."""
    return trading.one_page_review(
        Warehouse(spark, folder, **options).weekly_business_review
    )


def quarterly_review(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Roll up the weekly review to the last twelve quarters for board reporting."""
    return trading.quarterly_review(
        Warehouse(spark, folder, **options).weekly_business_review
    )


def new_vs_returning_by_quarter(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Compare quarterly revenue from new and returning customers."""
    return trading.new_vs_returning(
        Warehouse(spark, folder, **options).weekly_business_review
    )


def kpi_scorecard(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compare revenue, orders, margin and returning share for the latest and prior 12 weeks."""
    wh = Warehouse(spark, folder, **options)
    lines = trading.filter_scorecard_lines(wh.lines_by_customer_type, wh.config)
    return trading.scorecard(trading.weekly_review(lines, wh.config), wh.config)


def daily_trade(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return sales for every calendar day, with its season and prior-year same-weekday sales."""
    wh = Warehouse(spark, folder, **options)
    return trading.daily_trade(wh.lines, wh.dim_date)


def weekly_loss_exceptions(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute weekly return and cancellation rates and flag statistically significant changes."""
    wh = Warehouse(spark, folder, **options)
    return trading.loss_exceptions(wh.lines, wh.config)


def margin_drains(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Rank inventory holding, cancellations, returns and discounts by annual margin loss."""
    wh = Warehouse(spark, folder, **options)
    holding_rate = wh.settings.holding_rate
    return trading.margin_drains(
        wh.lines, wh.stg_inventory_items, wh.config, holding_rate
    )


def dashboard_publish(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish the dashboard's views, write its seven elements and return its charts."""
    return publish_dashboard(Warehouse(spark, folder, **options))


def planning_scenarios(
    spark: SparkSession,
    folder: str,
    scenarios: Mapping[str, BusinessSettings] = STANDING_SCENARIOS,
    **options,
) -> DataFrame:
    """Export six reports per scenario (named business settings) and compare their key metrics."""
    return compare_scenarios(Warehouse(spark, folder, **options), scenarios)
