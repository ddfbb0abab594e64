"""Revenue and warehouse delivery performance by region and market.

`market_lines` parameters take the output of `lines_by_market`.
"""

from pyspark.sql import DataFrame

from tallyhouse.analyses.metrics import CANCELLATION_RATE, RETURN_RATE
from tallyhouse.config import DAYS_PER_YEAR, AnalysisConfig, BusinessSettings
from tallyhouse.functions import (
    literal,
    money,
    named,
    percent,
    percent_change,
    ratio,
    share_of_total,
    total,
)
from tallyhouse.marts.dimensions import join_customer_attributes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import Quantile, duration_quantiles, median
from tallyhouse.operators.reshape import stack_expr
from tallyhouse.staging.orders import filter_ordered_since

# Stock cover for a new warehouse, in years of demand: the current level and a 90-day level.
CURRENT_COVER_YEARS = "3.5"
LEAN_COVER_YEARS = "0.25"
DISTANCE_BAND_KM = 1000
EARTH_RADIUS_KM = 6371

_TRANSIT_HOURS_COLUMN = "hours_ship_to_delivery"
SHIPMENT_COLUMNS = (
    "order_item_id",
    "user_id",
    "region",
    "market",
    "country",
    "order_date",
    "bigint(year(order_date)) AS order_year",
    "sale_price",
    "net_revenue",
    "gross_margin",
    "is_cancelled",
    "is_returned",
    "is_net_sale",
    _TRANSIT_HOURS_COLUMN,
    "hours_order_to_delivery",
    "has_valid_ship_timeline",
    "distribution_center_name",
    "dc_state",
)


def lines_by_market(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Return the order lines of known customers with their region, market and country."""
    return join_customer_attributes(lines, users, "region", "market", "country")


def enrich_shipments(market_lines: DataFrame, centers: DataFrame) -> DataFrame:
    """Return each order line with its market and origin warehouse."""
    centers = centers.select(
        "distribution_center_id", "distribution_center_name", "dc_state"
    )
    return lookup_join(market_lines, centers, "distribution_center_id").selectExpr(
        *SHIPMENT_COLUMNS
    )


def by_region(market_lines: DataFrame) -> DataFrame:
    """Summarize sales, delivery times, returns and cancellations by region."""
    transit_quantiles = {
        f"median_{_TRANSIT_HOURS_COLUMN}": median(_TRANSIT_HOURS_COLUMN),
        f"p90_{_TRANSIT_HOURS_COLUMN}": Quantile(_TRANSIT_HOURS_COLUMN, 90),
    }
    region_totals = market_lines.groupBy("region").agg(
        *named(
            customers="count(DISTINCT user_id)",
            items_sold="count_if(is_net_sale)",
            net_revenue=total("net_revenue"),
            gross_margin=total("gross_margin"),
            return_rate_pct=RETURN_RATE,
            cancellation_rate_pct=CANCELLATION_RATE,
        )
    )
    return region_totals.join(
        duration_quantiles(market_lines, ["region"], **transit_quantiles), "region"
    ).selectExpr(
        "region",
        "customers",
        "items_sold",
        "net_revenue",
        "gross_margin",
        f"{share_of_total('net_revenue')} AS pct_of_revenue",
        f"{ratio('net_revenue', 'customers')} AS revenue_per_customer",
        *transit_quantiles,
        "return_rate_pct",
        "cancellation_rate_pct",
    )


def market_growth(
    market_lines: DataFrame,
    config: AnalysisConfig,
    max_markets: int = BusinessSettings.top_markets,
) -> DataFrame:
    """Compute growth for the last complete year's top markets, rounding revenue to whole units."""
    base_year, _, latest_year = config.comparison_years
    revenue_exprs = {
        f"revenue_{year}": total("net_revenue", where=f"year(order_date) = {year}")
        for year in config.comparison_years
    }
    rounded_revenue_exprs = {
        column: money(f"round(sum({column}))") for column in revenue_exprs
    }
    base_revenue = f"revenue_{base_year}"
    latest_revenue = f"revenue_{latest_year}"
    active_customers = (
        f"count(DISTINCT if(year(order_date) = {latest_year}, user_id, NULL))"
    )
    return (
        market_lines.filter(f"order_month <= {literal(config.last_complete_month)}")
        # Each customer has one region, so distinct counts are additive across a market's regions.
        .groupBy("market", "region")
        .agg(*named(customers=active_customers, **revenue_exprs))
        .groupBy("market")
        .agg(
            *named(
                region="min(region)",
                customers="sum(customers)",
                **rounded_revenue_exprs,
            )
        )
        .orderBy([latest_revenue, "market"], ascending=[False, True])
        .limit(max_markets)
        .selectExpr(
            "market",
            "region",
            *revenue_exprs,
            f"{percent_change(latest_revenue, base_revenue)} AS growth_{base_year}_to_{latest_year}_pct",
            f"customers AS active_customers_{latest_year}",
            f"bigint(rank() OVER (ORDER BY {latest_revenue} DESC)) AS rank_by_{latest_year}_revenue",
        )
    )


def evaluate_new_warehouse(
    market_lines: DataFrame,
    config: AnalysisConfig,
    region: str = BusinessSettings.region,
    home_region: str = BusinessSettings.home_region,
) -> DataFrame:
    """Return one row for `region`: annual demand, stock needed and transit time vs. `home_region`."""
    transit_medians = duration_quantiles(
        market_lines.filter(f"region IN ({literal(region)}, {literal(home_region)})"),
        keys=[],
        away=median(f"if(region = {literal(region)}, {_TRANSIT_HOURS_COLUMN}, NULL)"),
        home=median(
            f"if(region = {literal(home_region)}, {_TRANSIT_HOURS_COLUMN}, NULL)"
        ),
    )
    trailing_year_lines = filter_ordered_since(
        market_lines, config.trailing_start(DAYS_PER_YEAR)
    )
    demand = trailing_year_lines.filter(f"region = {literal(region)}").agg(
        *named(
            region=literal(region),
            customers_last_12m="count(DISTINCT user_id)",
            items_last_12m="count_if(is_net_sale)",
            revenue_last_12m=total("net_revenue"),
            margin_last_12m=total("gross_margin"),
        )
    )
    return demand.withColumn(
        "wait", transit_medians.selectExpr("struct(away, home)").scalar()
    ).select(
        *demand.columns,
        *named(
            units_at_current_cover=f"bigint(round(items_last_12m * {CURRENT_COVER_YEARS}))",
            units_at_90_day_cover=f"bigint(round(items_last_12m * {LEAN_COVER_YEARS}))",
            apac_median_hours="wait.away",
            us_median_hours="wait.home",
            delivery_gap_hours="wait.away - wait.home",
            delivery_gap_days="(wait.away - wait.home) / 24",
        ),
    )


def service_levels(market_lines: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute median hours per shipping leg by region and warehouse. Rank 1 is the slowest."""
    duration_columns = (
        _TRANSIT_HOURS_COLUMN,
        "hours_order_to_ship",
        "hours_order_to_delivery",
    )
    medians = {f"median_{column}": median(column) for column in duration_columns}
    lane_stats = duration_quantiles(
        market_lines.filter("shipped_at IS NOT NULL"),
        ["region", "distribution_center_id"],
        {"items_shipped": "1", "valid": "int(has_valid_ship_timeline)"},
        **medians,
    )
    rank = f"rank() OVER (PARTITION BY region ORDER BY median_{_TRANSIT_HOURS_COLUMN} DESC NULLS LAST)"
    return lane_stats.join(centers, "distribution_center_id").selectExpr(
        "region",
        "distribution_center_id",
        "distribution_center_name",
        "items_shipped",
        f"{percent('valid', 'items_shipped')} AS valid_timeline_pct",
        *medians,
        f"if(median_{_TRANSIT_HOURS_COLUMN} IS NULL, NULL, bigint({rank})) AS slowest_rank",
    )


def delivery_quantiles(market_lines: DataFrame) -> DataFrame:
    """Compute median and 90th percentile transit time per shipping lane, per market and overall.

    A histogram of whole hours per lane is as compact and mergeable as a quantile sketch, and gives
    exact results.
    """
    lane_keys = ["market", "distribution_center_id"]
    rollup_levels = [
        ("'lane'", *lane_keys),
        ("'market'", "market", "NULL"),
        ("'all'", "NULL", "NULL"),
    ]
    histogram = (
        market_lines.filter(f"{_TRANSIT_HOURS_COLUMN} IS NOT NULL")
        .groupBy(*lane_keys, _TRANSIT_HOURS_COLUMN)
        .count()
        .selectExpr(
            _TRANSIT_HOURS_COLUMN,
            "count",
            stack_expr(["level", *lane_keys], rollup_levels),
        )
    )
    return duration_quantiles(
        histogram,
        ["level", *lane_keys],
        {"deliveries": "count"},
        weight="count",
        median_hours=median(_TRANSIT_HOURS_COLUMN),
        p90_hours=Quantile(_TRANSIT_HOURS_COLUMN, 90),
    )


def transit_by_distance(
    lines: DataFrame, users: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute transit times by distance band for deliveries with valid coordinates at both ends.

    If transit times do not increase with distance, they cannot justify a closer warehouse.
    """

    def select_valid_coordinates(
        df: DataFrame, join_key: str, prefix: str
    ) -> DataFrame:
        valid_locations = df.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        return valid_locations.selectExpr(
            join_key,
            f"radians(latitude) AS {prefix}_lat",
            f"radians(longitude) AS {prefix}_lon",
        )

    deliveries = lines.filter(f"{_TRANSIT_HOURS_COLUMN} IS NOT NULL")
    for locations, join_key, prefix in (
        (users, "user_id", "to"),
        (centers, "distribution_center_id", "from"),
    ):
        deliveries = lookup_join(
            deliveries,
            select_valid_coordinates(locations, join_key, prefix),
            join_key,
            how="inner",
        )
    haversine = (
        "pow(sin((to_lat - from_lat) / 2), 2)"
        " + cos(from_lat) * cos(to_lat) * pow(sin((to_lon - from_lon) / 2), 2)"
    )
    distance_km = f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))"
    distance_band = (
        f"floor({distance_km} / {DISTANCE_BAND_KM}) * {DISTANCE_BAND_KM} AS from_km"
    )
    return duration_quantiles(
        deliveries.selectExpr(_TRANSIT_HOURS_COLUMN, distance_band),
        ["from_km"],
        {"deliveries": "1"},
        median_hours=median(_TRANSIT_HOURS_COLUMN),
        p90_hours=Quantile(_TRANSIT_HOURS_COLUMN, 90),
    )
