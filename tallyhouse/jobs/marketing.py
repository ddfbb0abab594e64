"""Marketing and web analytics jobs: channel attribution, payback and funnel drop-off."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analyses import attribution, funnel, interest, payback, visits
from tallyhouse.models.journeys import compute_removal_effects
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.export import read_table


def attribution_by_customer(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish each buyer's first-touch, last-touch and signup channels."""
    return Warehouse(spark, folder, **options).publish("attribution_by_customer")


def attribution_by_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Attribute the same revenue to channels under first-touch, last-touch and signup models."""
    return attribution.credit_by_model(
        Warehouse(spark, folder, **options).attribution_by_customer
    )


def attribution_shift(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compare first-touch and last-touch credit for each channel."""
    return attribution.credit_shift(
        Warehouse(spark, folder, **options).attribution_by_customer
    )


def attribution_removal_effect(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Credit each channel by its removal effect: the first purchases lost without it."""
    wh = Warehouse(spark, folder, **options)
    return compute_removal_effects(wh.lines, wh.sessions())


def channel_agreement(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Measure agreement between buyers' signup and clickstream acquisition channels."""
    wh = Warehouse(spark, folder, **options)
    return attribution.channel_agreement(wh.attribution_by_customer)


def acquisition_ceiling_by_channel(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Compute each channel's customer acquisition cost (CAC) ceiling from customer value."""
    return _acquisition_ceilings(Warehouse(spark, folder, **options))


def channel_payback(
    spark: SparkSession, folder: str, spend_folder: str | None = None, **options
) -> DataFrame:
    """Return each channel's monthly CAC against its ceiling, with the payback period.

    Set `spend_folder` when `folder` has no `marketing_spend` table, as with a built warehouse.
    """
    wh = Warehouse(spark, folder, **options)
    spend = read_table(spark, spend_folder or folder, "marketing_spend")
    value_curve = wh.customer_value_curve
    ceilings = _acquisition_ceilings(wh)
    return payback.channel_payback(
        spend, value_curve, wh.stg_users, ceilings, wh.config
    )


def channel_reach_approx(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Estimate distinct sessions and customers per channel by month, quarter and year."""
    return visits.channel_reach(Warehouse(spark, folder, **options).page_views)


def funnel_sessions(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish each session with the deepest funnel step it reached."""
    return Warehouse(spark, folder, **options).publish("funnel_sessions")


def funnel_reach(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Count sessions that reach each funnel step and those that skip the previous step."""
    return funnel.step_reach(Warehouse(spark, folder, **options).sessions())


def funnel_by_channel(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compare each channel's traffic, conversion and visit depth with the site overall."""
    return funnel.by_channel(Warehouse(spark, folder, **options).sessions(counted=True))


def funnel_by_browser(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return conversion and exits by browser to detect browser-specific checkout failures."""
    return funnel.by_browser(Warehouse(spark, folder, **options).sessions("browser"))


def ordered_funnel(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute the sequential product, cart and purchase funnel by month and channel."""
    return funnel.ordered_funnel(Warehouse(spark, folder, **options).page_views)


def cart_recovery(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Match abandoned carts to the customer's next purchase to separate delayed and lost sales."""
    wh = Warehouse(spark, folder, **options)
    return interest.cart_recovery(wh.page_views, wh.lines)


def sessionize_events(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Assign each page view a visit and sequence number, using a 30-minute inactivity timeout."""
    return visits.sessionize_page_views(Warehouse(spark, folder, **options).page_views)


def page_transitions(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Summarise page type transitions within visits and the time between pages."""
    return visits.page_transitions(Warehouse(spark, folder, **options).page_views)


def _acquisition_ceilings(wh: Warehouse) -> DataFrame:
    touchpoints = wh.attribution_by_customer
    share = wh.settings.acquisition_share
    return attribution.acquisition_ceilings(touchpoints, wh.customer_value_curve, share)
