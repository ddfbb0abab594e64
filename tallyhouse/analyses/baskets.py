"""Market basket analysis. A basket consists of the net sale lines of one order.

Only `basket_sizes` counts lines. The other analyses treat baskets as sets and ignore duplicates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from tallyhouse.config import BusinessSettings
from tallyhouse.functions import (
    capped_count,
    first_match,
    mean,
    money,
    named,
    percent,
    ratio,
    rounded_ratio,
    share_of_total,
    total,
)
from tallyhouse.marts.dimensions import join_product_attributes
from tallyhouse.operators.cooccurrence import Baskets

# Lift is observed over expected co-occurrence; these thresholds mark a meaningful association.
POSITIVE_LIFT_THRESHOLD = "1.2"
NEGATIVE_LIFT_THRESHOLD = "0.8"
MIN_PAIR_ORDERS = 30
MIN_EDGE_ORDERS = 2
LARGE_BASKET_SIZE = 4


def filter_basket_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("is_net_sale AND order_id IS NOT NULL")


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Summarize orders and revenue by basket size: one, two, three, or four or more items."""
    return (
        filter_basket_lines(lines)
        .groupBy("order_id")
        .agg(*named(items="count(*)", value=total("sale_price")))
        .groupBy(*named(basket_size=capped_count("items", LARGE_BASKET_SIZE)))
        .agg(
            *named(
                orders="count(*)",
                pct_of_orders=share_of_total("count(*)"),
                avg_order_value=mean("value"),
                net_revenue=total("value"),
                pct_of_revenue=share_of_total("sum(value)"),
            )
        )
    )


def category_pairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each pair of categories that share a basket.

    Each order is reduced to its set of categories, and orders are counted per set. Only distinct
    sets are exploded into pairs, which avoids a self-join on order lines. Pairing a category with
    itself gives the number of baskets that contain it.
    """
    category_set_counts = (
        join_product_attributes(filter_basket_lines(lines), products, "category")
        .groupBy("order_id")
        .agg(*named(mix="sort_array(collect_set(category))"))
        .groupBy("mix")
        .count()
    )
    self_pair_count = "max(if(category_a = category_b, orders_with_both, NULL))"
    return (
        category_set_counts.selectExpr("*", "posexplode(mix) AS (a, category_a)")
        .selectExpr("*", "posexplode(slice(mix, a + 1, size(mix))) AS (b, category_b)")
        .groupBy("category_a", "category_b")
        .agg(
            *named(orders_with_both="sum(count)", opened="sum(if(a + b = 0, count, 0))")
        )
        .selectExpr(
            "* EXCEPT (opened)",
            f"{self_pair_count} OVER (PARTITION BY category_a) AS orders_with_a",
            f"{self_pair_count} OVER (PARTITION BY category_b) AS orders_with_b",
            "sum(opened) OVER () AS total_orders",
        )
        .filter("category_a <> category_b")
        .select(
            "*",
            *named(
                support_pct=percent("orders_with_both", "total_orders"),
                confidence_a_to_b_pct=percent("orders_with_both", "orders_with_a"),
                expected_if_unrelated="double(orders_with_a) * orders_with_b / total_orders",
                lift="orders_with_both / expected_if_unrelated",
            ),
        )
    )


def top_pairs_by_lift(
    pairs: DataFrame,
    min_orders: int = MIN_PAIR_ORDERS,
    limit: int = BusinessSettings.top_pairs,
) -> DataFrame:
    """Return the highest-lift category pairs that appear in at least `min_orders` orders."""
    lift = rounded_ratio(
        "CAST(orders_with_both AS DECIMAL(38)) * total_orders",
        "CAST(orders_with_a AS DECIMAL(38)) * orders_with_b",
        places=2,
    )
    sort_columns = ["lift", "orders_with_both", "category_a", "category_b"]
    rank = "row_number() OVER (ORDER BY lift DESC, orders_with_both DESC, category_a, category_b)"
    verdict_conditions = {
        "Bundle": f"lift >= {POSITIVE_LIFT_THRESHOLD}",
        "Substitute": f"lift <= {NEGATIVE_LIFT_THRESHOLD}",
    }
    return (
        pairs.filter(f"orders_with_both >= {min_orders}")
        .selectExpr("* EXCEPT (lift)", f"{money(lift)} AS lift")
        .orderBy(sort_columns, ascending=[False, False, True, True])
        .limit(limit)
        .selectExpr(
            f"bigint({rank}) AS pair_rank",
            "category_a",
            "category_b",
            "orders_with_both",
            "expected_if_unrelated",
            "support_pct",
            "confidence_a_to_b_pct",
            "lift",
            f"{first_match(verdict_conditions, otherwise='Chance')} AS verdict",
        )
    )


def bought_together(
    lines: DataFrame, products: DataFrame, limit: int = BusinessSettings.top_partners
) -> DataFrame:
    """Return the most frequently co-purchased products for each product."""
    baskets = _product_baskets(lines, products)
    lift = ratio(
        f"double(shared) * {baskets.count}", "double(baskets) * partner_baskets"
    )
    return baskets.top_partners(limit).selectExpr(
        "item AS product_id",
        "bigint(rank) AS partner_rank",
        "partner AS partner_product_id",
        "shared AS orders_with_both",
        "baskets AS orders_with_product",
        f"{percent('shared', 'baskets')} AS confidence_pct",
        f"{lift} AS lift",
    )


def affinity_clusters(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cluster products that are co-purchased repeatedly and more often than expected by chance."""
    clusters = _product_baskets(lines, products).clusters(
        MIN_EDGE_ORDERS, Fraction(POSITIVE_LIFT_THRESHOLD)
    )
    return clusters.withColumnsRenamed({"item": "product_id", "cluster": "cluster_id"})


def _product_baskets(lines: DataFrame, products: DataFrame) -> Baskets:
    order_products = join_product_attributes(
        filter_basket_lines(lines).select("order_id", "product_id").distinct(), products
    )
    return Baskets(
        order_products.selectExpr("order_id AS basket", "product_id AS item")
    )
