"""Inventory valuation, ageing, clearance and replenishment analyses."""

from pyspark.sql import DataFrame

from tallyhouse.config import DAYS_PER_YEAR, AnalysisConfig, BusinessSettings
from tallyhouse.functions import (
    capped_count,
    first_match,
    is_in,
    literal,
    mean,
    money,
    month_from_number,
    month_number,
    named,
    percent,
    ratio,
    share_of_total,
    total,
)
from tallyhouse.marts.dimensions import (
    PRODUCT_RANGE,
    with_center_name,
    join_product_attributes,
)
from tallyhouse.marts.inventory import DEAD_STOCK, OVERSTOCKED, SNAPSHOT_KEY
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import cumulative_totals_desc
from tallyhouse.operators.reshape import stack_expr
from tallyhouse.operators.stretches import explode_months, to_month_intervals
from tallyhouse.sources.scratch import checkpoint

DEMAND_PERIODS_PER_YEAR = 4
OLD_STOCK_DAYS = 730
OLDEST_AGE_BAND = 4

# Clearance action for an excess stock line; the first matching rule applies.
CLEARANCE_ACTIONS = {
    "Write off": "units_sold_lifetime = 0",
    "Deep clearance": f"avg_days_in_stock > {OLD_STOCK_DAYS}",
    "Markdown": "units_sold_90d = 0",
    "Slow markdown": "true",
}

_IS_EXCESS_STOCK = is_in("stock_status", (DEAD_STOCK, OVERSTOCKED))
_PRODUCT_COLUMNS = ("product_name", "category", "department", "brand", "price_band")


def holding_cost(stock_value: str, holding_rate: float) -> str:
    return f"{holding_rate} * double({stock_value})"


def stock_position(
    snapshot: DataFrame,
    products: DataFrame,
    centers: DataFrame,
    holding_rate: float = BusinessSettings.holding_rate,
) -> DataFrame:
    """Return each stock line of a known product with its retail value, turns and holding cost."""
    stock = with_center_name(
        join_product_attributes(snapshot, products, *_PRODUCT_COLUMNS, "retail_price"),
        centers,
    )
    return stock.selectExpr(*position_columns(holding_rate))


def position_columns(holding_rate: float) -> tuple[str, ...]:
    yearly_demand = f"{DEMAND_PERIODS_PER_YEAR} * units_sold_90d"
    return (
        "snapshot_date",
        "product_id",
        *_PRODUCT_COLUMNS,
        "distribution_center_id",
        "distribution_center_name",
        "units_on_hand",
        "stock_value_at_cost",
        f"{money('units_on_hand * retail_price')} AS stock_value_at_retail",
        "avg_days_in_stock",
        "units_sold_90d",
        "units_sold_lifetime",
        "net_revenue_90d",
        "days_of_cover",
        "stock_status",
        f"{ratio(yearly_demand, 'units_on_hand')} AS annualised_turns",
        f"{holding_cost('stock_value_at_cost', holding_rate)} AS annual_holding_cost",
    )


def stock_by_category(
    position: DataFrame, holding_rate: float = BusinessSettings.holding_rate
) -> DataFrame:
    """Aggregate the stock position by category and department, including years of supply."""
    is_dead_stock = f"stock_status = '{DEAD_STOCK}'"
    yearly_demand = f"{DEMAND_PERIODS_PER_YEAR} * sum(units_sold_90d)"
    return position.groupBy(PRODUCT_RANGE).agg(
        *named(
            units_on_hand="sum(units_on_hand)",
            stock_at_cost=total("stock_value_at_cost"),
            annual_holding_cost=holding_cost("sum(stock_value_at_cost)", holding_rate),
            units_sold_90d="sum(units_sold_90d)",
            revenue_90d=total("net_revenue_90d"),
            years_of_supply=ratio("sum(units_on_hand)", yearly_demand),
            dead_stock_lines=f"count_if({is_dead_stock})",
            dead_stock_at_cost=total("stock_value_at_cost", where=is_dead_stock),
            pct_of_total_stock_value=share_of_total("sum(stock_value_at_cost)"),
        )
    )


def clearance_list(
    position: DataFrame, top_n: int = BusinessSettings.clearance_lines
) -> DataFrame:
    """Return the `top_n` dead or overstocked lines by value at cost, with a clearance action."""
    candidates = checkpoint(position.filter(_IS_EXCESS_STOCK))
    total_excess_value = candidates.selectExpr("sum(stock_value_at_cost)").scalar()
    value_window = f"ORDER BY stock_value_at_cost DESC, {', '.join(SNAPSHOT_KEY)}"
    cumulative_value = f"sum(stock_value_at_cost) OVER ({value_window})"
    return (
        candidates.orderBy(
            ["stock_value_at_cost", *SNAPSHOT_KEY], ascending=[False, True, True]
        )
        .limit(top_n)
        .withColumn("trapped_cash", total_excess_value)
        .selectExpr(
            f"bigint(row_number() OVER ({value_window})) AS clearance_rank",
            *SNAPSHOT_KEY,
            "product_name",
            "category",
            "brand",
            "price_band",
            "distribution_center_name",
            "units_on_hand",
            "stock_value_at_cost",
            "stock_value_at_retail",
            "avg_days_in_stock",
            "units_sold_lifetime",
            f"{percent(cumulative_value, 'trapped_cash')} AS cumulative_pct_of_trapped_cash",
            f"{first_match(CLEARANCE_ACTIONS)} AS recommended_action",
        )
    )


def cash_concentration(position: DataFrame) -> DataFrame:
    """Count the largest dead or overstocked lines needed to reach each 10% of excess stock value.

    Lines of equal value are grouped. In the group where the running total reaches a target,
    integer division determines how many of its lines are needed.
    """
    values = position.filter(f"{_IS_EXCESS_STOCK} AND stock_value_at_cost > 0")
    values = checkpoint(values.selectExpr("stock_value_at_cost AS value"))
    grand_totals = values.selectExpr(
        "struct(count(*) AS lines, sum(value) AS cash)"
    ).scalar()
    return (
        cumulative_totals_desc(values, "value")
        .withColumn("overall", grand_totals)
        .selectExpr("*", "explode(sequence(10L, 100L, 10L)) AS target_pct")
        .selectExpr("*", "100 * amount_so_far - target_pct * overall.cash AS surplus")
        .filter("surplus >= 0 AND surplus < 100 * rows_here * value")
        .selectExpr("*", "surplus div (100 * value) AS spare_lines")
        .selectExpr(
            "target_pct",
            "rows_so_far - spare_lines AS lines_needed",
            f"{percent('lines_needed', 'overall.lines')} AS pct_of_lines",
            f"{money('amount_so_far - spare_lines * value')} AS cash_released",
            "value AS smallest_line_value",
        )
    )


def stock_ageing(
    units: DataFrame,
    products: DataFrame,
    holding_rate: float = BusinessSettings.holding_rate,
) -> DataFrame:
    """Aggregate on-hand stock by age in whole years and price band, for rule-based markdowns."""
    on_hand = join_product_attributes(
        units.filter("is_on_hand"), products, "price_band", "retail_price"
    )
    age_band = capped_count(f"days_in_stock div {DAYS_PER_YEAR}", OLDEST_AGE_BAND)
    return on_hand.groupBy(*named(years_in_stock=age_band), "price_band").agg(
        *named(
            units_on_hand="count(*)",
            stock_at_cost=total("unit_cost"),
            stock_at_retail=total("retail_price"),
            annual_holding_cost=holding_cost(total("unit_cost"), holding_rate),
            pct_of_total_stock_value=share_of_total(total("unit_cost")),
            break_even_markdown_pct=percent(
                "sum(retail_price - unit_cost)",
                total("retail_price", "unit_cost IS NOT NULL"),
            ),
        )
    )


def stock_by_month(
    units: DataFrame, products: DataFrame, config: AnalysisConfig
) -> DataFrame:
    """Compute closing stock and trailing twelve-month turns per product range and complete month.

    Stock is the running balance of each unit's inbound and outbound movements. A unit recorded
    as sold before it was received is treated as sold in the month of receipt.
    """
    outbound_month = (
        f"if(is_on_hand, NULL, {month_number('greatest(sold_date, stocked_date)')})"
    )
    movement_rows = [(month_number("stocked_date"), "true"), (outbound_month, "false")]
    monthly_movements = (
        join_product_attributes(units, products, *PRODUCT_RANGE)
        .selectExpr("*", stack_expr(["first_month", "is_arrival"], movement_rows))
        .filter("first_month IS NOT NULL")
        .groupBy(*PRODUCT_RANGE, "first_month")
        .agg(
            *named(
                units_in="count_if(is_arrival)",
                units_out="count_if(NOT is_arrival)",
                cost_in=total("unit_cost", where="is_arrival"),
                cost_out=total("unit_cost", where="NOT is_arrival"),
            )
        )
    )
    partition_key = ", ".join(PRODUCT_RANGE)
    balances = to_month_intervals(
        monthly_movements,
        partition_key,
        until=month_number(literal(config.last_complete_month)),
        units_on_hand="sum(units_in - units_out)",
        stock="sum(cost_in - cost_out)",
    )
    window = f"PARTITION BY {partition_key} ORDER BY month_start ROWS 11 PRECEDING"
    turns = ratio(
        f"12 * {mean('cost_of_units_sold', window)}", mean("stock_at_cost", window)
    )
    return (
        explode_months(balances)
        .selectExpr(
            *PRODUCT_RANGE,
            f"{month_from_number('month')} AS month_start",
            "if(month = first_month, units_in, 0) AS units_received",
            "if(month = first_month, units_out, 0) AS units_sold",
            "units_on_hand",
            f"{money('if(month = first_month, cost_out, 0)')} AS cost_of_units_sold",
            f"{money('stock')} AS stock_at_cost",
        )
        .selectExpr("*", f"{turns} AS yearly_turns")
    )


def plan_replenishment(
    snapshot: DataFrame, products: DataFrame, centers: DataFrame
) -> DataFrame:
    """Plan transfers and purchases to bring each understocked line up to 90 days of demand.

    Surplus above 90 days of demand at the product's other distribution centers is used first,
    starting with the line with the fewest days of cover. Any remaining shortfall is purchased.
    """
    priority_window = (
        "PARTITION BY product_id ORDER BY days_of_cover, distribution_center_id"
    )
    surplus = "sum(greatest(units_on_hand - units_sold_90d, 0)) OVER (PARTITION BY product_id)"
    understocked_lines = (
        lookup_join(snapshot, centers, "distribution_center_id", how="semi")
        .selectExpr("*", "greatest(units_sold_90d - units_on_hand, 0) AS short")
        .selectExpr(
            "*",
            f"{surplus} - (sum(short) OVER ({priority_window}) - short) AS still_spare",
        )
        .filter("short > 0")
    )
    return join_product_attributes(
        understocked_lines, products, "list_cost"
    ).selectExpr(
        *SNAPSHOT_KEY,
        "units_on_hand",
        "units_sold_90d",
        "days_of_cover",
        "least(short, greatest(still_spare, 0)) AS units_to_transfer",
        "short - units_to_transfer AS units_to_buy",
        f"{money('units_to_buy * list_cost')} AS purchase_cost",
    )


def compare_stock_to_growth(
    category_stock: DataFrame,
    category_growth: DataFrame,
    units: DataFrame,
    products: DataFrame,
    config: AnalysisConfig,
) -> DataFrame:
    """Compare each category's share of stock value with its sales share and growth."""
    sales_share_column = f"share_{config.last_complete_year}_pct"
    aged_units = units.filter(f"is_on_hand AND days_in_stock > {OLD_STOCK_DAYS}")
    aged_stock = (
        join_product_attributes(aged_units, products, *PRODUCT_RANGE)
        .groupBy(PRODUCT_RANGE)
        .agg(*named(old_stock=total("unit_cost")))
    )
    return (
        category_stock.join(category_growth, PRODUCT_RANGE, "left")
        .join(aged_stock, PRODUCT_RANGE, "left")
        .selectExpr(
            *PRODUCT_RANGE,
            "stock_at_cost",
            f"{money('coalesce(old_stock, 0)')} AS old_stock_at_cost",
            "bigint(rank() OVER (ORDER BY stock_at_cost DESC)) AS stock_rank",
            "years_of_supply",
            "pct_of_total_stock_value",
            "growth_vs_company_pts",
            sales_share_column,
            "share_shift_pts",
            f"pct_of_total_stock_value - {sales_share_column} AS stock_over_sales_pts",
            "buying_recommendation",
        )
    )
