"""Buying and merchandising jobs: inventory, category growth and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analyses import baskets, categories, interest, stock
from tallyhouse.config import months_after
from tallyhouse.models import demand
from tallyhouse.models.recommendations import recommend
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.scratch import checkpoint


def stock_position(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish each stock line with its retail value, annual turnover and holding cost."""
    return Warehouse(spark, folder, **options).publish("stock_position")


def stock_by_category(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return inventory value and years of supply by category."""
    return Warehouse(spark, folder, **options).stock_by_category


def clearance_list(spark: SparkSession, folder: str, **options) -> DataFrame:
    """List the top 500 dead or overstocked lines by inventory value, with recommended actions."""
    return Warehouse(spark, folder, **options).clearance_list


def trapped_cash_concentration(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Count the stock lines that must be cleared to release each 10% of tied-up capital."""
    return stock.cash_concentration(Warehouse(spark, folder, **options).stock_position)


def stock_ageing(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Summarise inventory by age and price band, with the break-even markdown."""
    wh = Warehouse(spark, folder, **options)
    holding_rate = wh.settings.holding_rate
    return stock.stock_ageing(wh.stg_inventory_items, wh.dim_products, holding_rate)


def stock_by_month(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return month-end inventory and turnover by category to track inventory build-up."""
    wh = Warehouse(spark, folder, **options)
    return stock.stock_by_month(wh.stg_inventory_items, wh.stg_products, wh.config)


def replenishment_plan(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Plan transfers between distribution centers, then purchases, to cover 90 days of demand."""
    wh = Warehouse(spark, folder, **options)
    centers = wh.stg_distribution_centers
    return stock.plan_replenishment(
        wh.fact_inventory_snapshot, wh.stg_products, centers
    )


def stock_vs_growth(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compare inventory with growth to find underperforming categories that tie up capital."""
    wh = Warehouse(spark, folder, **options)
    return stock.compare_stock_to_growth(
        wh.stock_by_category,
        wh.category_growth,
        wh.stg_inventory_items,
        wh.stg_products,
        wh.config,
    )


def product_interest(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Count views and cart adds per product to distinguish low visibility from low demand."""
    wh = Warehouse(spark, folder, **options)
    inventory = wh.stg_inventory_items
    return interest.product_interest(
        wh.page_views, wh.lines, inventory, wh.stg_products
    )


def category_performance(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish each category's monthly sales compared with prior periods and total sales."""
    return Warehouse(spark, folder, **options).publish("category_performance")


def category_growth(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish five-year category growth against overall growth, with buying recommendations."""
    return Warehouse(spark, folder, **options).publish("category_growth")


def category_momentum(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return recent year-on-year growth by month for the ten largest categories."""
    wh = Warehouse(spark, folder, **options)
    return categories.compute_momentum(wh.category_performance, wh.config)


def category_demand_forecast(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Backtest the unit demand forecast on the latest six months and export error metrics."""
    wh = Warehouse(spark, folder, **options)
    train_end_month = months_after(wh.config.last_complete_month, -demand.SEASON_MONTHS)
    forecast = checkpoint(
        demand.forecast_demand(wh.category_performance, train_end_month)
    )
    wh.export_report(
        "category_demand_forecast_errors", demand.evaluate_forecast(forecast)
    )
    return forecast


def basket_size(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the share of orders and revenue by basket size."""
    return baskets.basket_sizes(Warehouse(spark, folder, **options).lines)


def basket_pairs(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish co-purchase frequency and lift for each category pair."""
    return Warehouse(spark, folder, **options).publish("basket_pairs")


def basket_top_pairs(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top 25 category pairs by lift that meet minimum support, with bundling advice."""
    wh = Warehouse(spark, folder, **options)
    return baskets.top_pairs_by_lift(wh.basket_pairs, limit=wh.settings.top_pairs)


def products_bought_together(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each product's top five co-purchased products for cross-selling."""
    wh = Warehouse(spark, folder, **options)
    top_n = wh.settings.top_partners
    return baskets.bought_together(wh.line_outlines, wh.stg_products, top_n)


def product_affinity_clusters(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Cluster products linked by repeated co-purchase to find candidate outfits."""
    wh = Warehouse(spark, folder, **options)
    return baskets.affinity_clusters(wh.line_outlines, wh.stg_products)


def complete_the_look_recommendations(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Recommend five in-stock products per customer that complement the purchases they kept."""
    wh = Warehouse(spark, folder, **options)
    inventory = wh.stg_inventory_items
    return recommend(wh.line_outlines, wh.stg_users, wh.stg_products, inventory)
