"""Customer jobs: retention, lifetime value, segmentation and campaign targeting."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analyses import lifecycle, retention, rfm
from tallyhouse.marts.customers import estimate_vip_thresholds, build_monthly_segments
from tallyhouse.models.classification import evaluate_model
from tallyhouse.models.repeat_purchase import score_buyers
from tallyhouse.plans.warehouse import Warehouse


def customer_monthly_segments(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each customer's cumulative totals and lifecycle segment at each month end."""
    return build_monthly_segments(Warehouse(spark, folder, **options).spend_history)


def vip_cutoff_approx(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the approximate VIP spend threshold for each month."""
    return estimate_vip_thresholds(Warehouse(spark, folder, **options).spend_history)


def sales_by_segment_as_of(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Aggregate monthly sales by the buyer's point-in-time segment and previous segment."""
    wh = Warehouse(spark, folder, **options)
    return lifecycle.sales_by_segment(wh.lines, wh.dim_customers)


def segment_migration(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return yearly transitions between lifecycle segments, such as those out of VIP."""
    return lifecycle.segment_transitions(
        Warehouse(spark, folder, **options).dim_customers
    )


def lost_vips(spark: SparkSession, folder: str, **options) -> DataFrame:
    """List former VIPs to win back, with their spend and when they lost VIP status."""
    return lifecycle.lost_vips(Warehouse(spark, folder, **options).dim_customers)


def cohort_retention(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish monthly retention for each first-purchase month cohort."""
    return Warehouse(spark, folder, **options).publish("cohort_retention")


def retention_triangle(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Pivot each cohort's first-year retention to one column per month."""
    return retention.retention_triangle(
        Warehouse(spark, folder, **options).cohort_retention
    )


def repeat_rate_by_cohort_year(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Compare repeat rates by cohort year to show whether newer cohorts reorder sooner."""
    wh = Warehouse(spark, folder, **options)
    return retention.repeat_rates(wh.lines, wh.config)


def active_customers_trailing_year(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Count active, gained and churned customers by region and month."""
    wh = Warehouse(spark, folder, **options)
    return retention.active_customers(wh.line_outlines, wh.stg_users, wh.config)


def rfm_segments(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish each buyer's recency, frequency and monetary (RFM) scores and campaign segment."""
    return Warehouse(spark, folder, **options).publish("rfm_segments")


def rfm_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Summarise the size, value and return rate of each campaign segment."""
    return rfm.segment_summary(Warehouse(spark, folder, **options).rfm_segments)


def campaign_contact_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """List all buyers with their segment's campaign, in order of contact priority."""
    return rfm.campaign_list(Warehouse(spark, folder, **options).rfm_segments)


def second_purchase_nudges(spark: SparkSession, folder: str, **options) -> DataFrame:
    """List customers due a reminder: those whose only order was placed 30 to 60 days ago."""
    wh = Warehouse(spark, folder, **options)
    return retention.find_customers_due_reminder(wh.lines, wh.stg_users, wh.config)


def customer_value_curve(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish each buyer's orders, revenue and margin over their first 24 months."""
    return Warehouse(spark, folder, **options).publish("customer_value_curve")


def value_curve_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return customer value by month of tenure and the maximum allowable acquisition cost."""
    return Warehouse(spark, folder, **options).value_curve_summary


def repeat_purchase_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Predict one-year repeat purchase probability for recent new buyers and export metrics."""
    wh = Warehouse(spark, folder, **options)
    predictions = score_buyers(wh.lines, wh.stg_users, wh.config)
    metrics = evaluate_model(predictions, "came_back", "repeat_probability")
    wh.export_report("repeat_purchase_quality", metrics)
    return predictions
