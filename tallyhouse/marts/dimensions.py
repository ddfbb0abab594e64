"""Date, product and distribution center dimensions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import (
    first_match,
    is_in,
    literal,
    money,
    month_start,
    named,
    total,
    week_start,
)
from tallyhouse.operators.joins import lookup_join

# Calendar months in each retail season.
RETAIL_SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}
# Peak trading runs from this month and day to the end of the year.
PEAK_TRADING_START = (11, 20)

# Exclusive upper bound on the list price for each price band.
PRICE_BANDS = {
    "1. Under $25": 25,
    "2. $25-$50": 50,
    "3. $50-$100": 100,
    "4. $100-$250": 250,
}
TOP_PRICE_BAND = "5. $250+"

# A product range is a category within a department, managed by a single retail buyer.
PRODUCT_RANGE = ["category", "department"]


def build_date_dimension(spark: SparkSession, config: AnalysisConfig) -> DataFrame:
    """Build one row per day from the calendar start date through the analysis date."""
    days = spark.range((config.as_of - config.calendar_start).days + 1, numPartitions=1)
    season_rules = {
        name: is_in("month_number", months) for name, months in RETAIL_SEASONS.items()
    }
    peak_month, peak_day = PEAK_TRADING_START
    return days.select(
        *named(
            date_key=f"date_add({literal(config.calendar_start)}, int(id))",
            year="bigint(year(date_key))",
            quarter="bigint(quarter(date_key))",
            month_number="bigint(month(date_key))",
            month_label="date_format(date_key, 'MMM yyyy')",
            month_start=month_start("date_key"),
            month_end="last_day(date_key)",
            week_start=week_start("date_key"),
            day_of_week="bigint(dayofweek(date_key))",
            day_name="date_format(date_key, 'EEE')",
            is_weekend="weekday(date_key) >= 5",
            retail_season=first_match(season_rules),
            is_peak_trading=f"date_key >= make_date(year(date_key), {peak_month}, {peak_day})",
            is_complete_day="true",
            is_complete_month=f"date_key <= {literal(config.last_complete_month_end)}",
        )
    )


def build_product_dimension(products: DataFrame, centers: DataFrame) -> DataFrame:
    """Enrich staged products with their center name and a price band for peer comparisons."""
    band_rules = {
        band: f"retail_price < {limit}" for band, limit in PRICE_BANDS.items()
    }
    return with_center_name(products, centers).selectExpr(
        "product_id",
        "product_name",
        "category",
        "brand",
        "department",
        "sku",
        "list_cost",
        "retail_price",
        "list_margin_amount",
        "list_margin_pct",
        f"{first_match(band_rules, TOP_PRICE_BAND)} AS price_band",
        "distribution_center_id",
        "distribution_center_name",
        "is_price_suspect",
        "has_missing_attributes",
    )


def build_center_dimension(centers: DataFrame, units: DataFrame) -> DataFrame:
    """Enrich staged distribution centers with on-hand stock and an all-time product count."""
    stock = units.groupBy("distribution_center_id").agg(
        *named(
            units="count_if(is_on_hand)",
            value=total("unit_cost", where="is_on_hand"),
            products="count(DISTINCT product_id)",
        )
    )
    return centers.join(stock, "distribution_center_id", "left").selectExpr(
        *centers.columns,
        "coalesce(units, 0) AS units_on_hand",
        f"{money('coalesce(value, 0)')} AS stock_value_at_cost",
        "coalesce(products, 0) AS products_stocked",
    )


def with_center_name(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the distribution center name, or null if the center ID is missing or unmatched."""
    center_names = centers.select("distribution_center_id", "distribution_center_name")
    return lookup_join(df, center_names, "distribution_center_id")


def join_product_attributes(
    df: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Join the given product attributes, dropping rows with no matching product."""
    join_type = "inner" if attributes else "semi"
    return lookup_join(
        df, products.select("product_id", *attributes), "product_id", how=join_type
    )


def join_customer_attributes(
    df: DataFrame, users: DataFrame, *attributes: str
) -> DataFrame:
    """Join the given customer attributes, dropping rows with no matching customer."""
    return lookup_join(df, users.select("user_id", *attributes), "user_id", how="inner")
