"""Spark SQL definitions of the named views over the published marts.

A catalog can only store a view as SQL text. The rules, thresholds and formulas are imported from
the DataFrame code, and tests compare each view with its DataFrame equivalent.
"""

from tallyhouse.analyses import (
    cancellations,
    categories,
    fulfillment,
    funnel,
    returns,
    rfm,
    stock,
    trading,
)
from tallyhouse.analyses.attribution import IS_TOUCH, SESSION_ORDER
from tallyhouse.analyses.value import CURVE_MONTHS
from tallyhouse.config import AnalysisConfig, BusinessSettings
from tallyhouse.functions import (
    literal,
    magnitude,
    money,
    percent,
    ratio,
    total,
    week_start,
)


def view_definitions(
    db: str, config: AnalysisConfig, settings: BusinessSettings
) -> dict[str, str]:
    """Return the SQL query for each view in database `db`, in dependency order."""
    return {
        "dim_customers_current": _current_customers_sql(db),
        "cohort_retention": _cohort_retention_sql(db, config),
        "rfm_segments": _rfm_segments_sql(db, config),
        "customer_value_curve": _value_curve_sql(db, config),
        "stock_position": _stock_position_sql(db, settings),
        "attribution_by_customer": _attribution_sql(db),
        "basket_pairs": _basket_pairs_sql(db),
        "category_performance": _category_performance_sql(db, config, settings),
        "category_growth": _category_growth_sql(db, config),
        "returns_by_product": _returns_sql(db),
        "funnel_sessions": f"SELECT {_select_list(*funnel.SESSION_COLUMNS)} FROM {db}.fact_sessions",
        "weekly_business_review": _weekly_review_sql(db, config, settings),
        "fulfillment_by_market": _fulfillment_sql(db),
        "cancellation_items": _cancellation_items_sql(db),
    }


def _select_list(*columns: str, **expressions: str) -> str:
    return ", ".join(
        [*columns, *(f"{expr} AS {alias}" for alias, expr in expressions.items())]
    )


def _current_customers_sql(db: str) -> str:
    return f"SELECT * EXCEPT (valid_to, is_current) FROM {db}.dim_customers WHERE is_current"


def _purchase_months_sql(db: str, **measures: str) -> str:
    return f"""
        SELECT {_select_list("user_id", "order_month", **measures)},
            min(order_month) OVER (PARTITION BY user_id) AS cohort_month
        FROM {db}.fact_order_items
        WHERE is_net_sale AND user_id IS NOT NULL
        GROUP BY user_id, order_month"""


def _cohort_retention_sql(db: str, config: AnalysisConfig) -> str:
    return f"""
        WITH months AS (
            SELECT cohort_month, order_month, count(*) AS active, {total("revenue")} AS net_revenue
            FROM ({_purchase_months_sql(db, revenue=total("net_revenue"))})
            WHERE order_month <= {literal(config.last_complete_month)}
            GROUP BY ALL
        ), running AS (
            SELECT *, first(active) OVER so_far AS size, sum(net_revenue) OVER so_far AS earned
            FROM months
            WINDOW so_far AS (PARTITION BY cohort_month ORDER BY order_month)
        )
        SELECT cohort_month, bigint(year(cohort_month)) AS cohort_year, size AS cohort_customers,
            bigint(months_between(order_month, cohort_month)) AS months_since_first_purchase,
            active AS active_customers, {percent("active", "size")} AS retention_pct, net_revenue,
            {ratio("net_revenue", "size")} AS revenue_per_cohort_customer,
            {ratio("earned", "size")} AS cumulative_revenue_per_customer
        FROM running"""


def _rfm_segments_sql(db: str, config: AnalysisConfig) -> str:
    def ntile_sql(alias: str, bucket_expr: str, order_by: str) -> str:
        """Emulate `ntile` with per-bucket row numbers and offsets to avoid a single-task sort."""
        tile_size, remainder = (
            f"(everyone {op} {rfm.SCORE_LEVELS})" for op in ("DIV", "%")
        )
        return f"""
            SELECT user_id, 1 + greatest(
                place DIV ({tile_size} + 1), (place - {remainder}) DIV nullif({tile_size}, 0)) AS {alias}
            FROM (
                SELECT user_id, everyone,
                    below + row_number() OVER (PARTITION BY band ORDER BY {order_by}) - 1 AS place
                FROM buyers JOIN (
                    SELECT band, sum(size) OVER (ORDER BY band) - size AS below,
                        sum(size) OVER () AS everyone
                    FROM (SELECT {bucket_expr} AS band, count(*) AS size FROM buyers GROUP BY ALL)
                ) ON band = {bucket_expr}
            )"""

    return f"""
        WITH buyers AS (
            SELECT {_select_list("*", **rfm.BUYER_RATIOS)}
            FROM (
                SELECT {_select_list("user_id", **rfm.buyer_measures(config))}
                FROM {db}.fact_order_items
                WHERE user_id IS NOT NULL
                GROUP BY user_id
            )
            WHERE frequency_orders > 0
        )
        SELECT {_select_list("*", **rfm.SCORE_LABELS)}
        FROM buyers
        JOIN ({ntile_sql("r_score", "-recency_days", "user_id")}) USING (user_id)
        JOIN ({ntile_sql("f_score", "array(frequency_orders, -recency_days)", "user_id")})
            USING (user_id)
        JOIN ({ntile_sql("m_score", magnitude("monetary_value"), "monetary_value, user_id")})
            USING (user_id)"""


def _value_curve_sql(db: str, config: AnalysisConfig) -> str:
    monthly_purchases_sql = _purchase_months_sql(
        db,
        orders="count(DISTINCT order_id)",
        revenue=total("net_revenue"),
        margin=total("gross_margin"),
    )
    return f"""
        WITH running AS (
            SELECT *, int(months_between(order_month, cohort_month)) AS since,
                int(months_between(lead(order_month) OVER so_far, cohort_month)) AS next,
                sum(orders) OVER so_far AS all_orders, sum(revenue) OVER so_far AS all_revenue,
                sum(margin) OVER so_far AS all_margin
            FROM ({monthly_purchases_sql})
            WINDOW so_far AS (PARTITION BY user_id ORDER BY order_month)
        ), months AS (
            SELECT *, explode(sequence(since, least(next, {CURVE_MONTHS}) - 1)) AS step
            FROM running
            WHERE since < {CURVE_MONTHS}
        )
        SELECT user_id, cohort_month, bigint(year(cohort_month)) AS cohort_year,
            bigint(step) AS month_index, add_months(cohort_month, step) AS tenure_month,
            if(step = since, orders, 0) AS orders_in_month,
            {money("if(step = since, revenue, 0)")} AS net_revenue_in_month,
            {money("if(step = since, margin, 0)")} AS gross_margin_in_month,
            {money("all_revenue")} AS cumulative_net_revenue,
            {money("all_margin")} AS cumulative_gross_margin, all_orders AS cumulative_orders,
            tenure_month <= {literal(config.last_complete_month)} AS is_observed
        FROM months"""


def _stock_position_sql(db: str, settings: BusinessSettings) -> str:
    return f"""
        SELECT {_select_list(*stock.position_columns(settings.holding_rate))}
        FROM {db}.fact_inventory_snapshot
        JOIN (
            SELECT * EXCEPT (distribution_center_id, distribution_center_name)
            FROM {db}.dim_products
        ) USING (product_id)
        LEFT JOIN ({_center_names_sql(db)}) USING (distribution_center_id)"""


def _center_names_sql(db: str) -> str:
    return f"""
        SELECT distribution_center_id, distribution_center_name, dc_state
        FROM {db}.dim_distribution_centers"""


def _attribution_sql(db: str) -> str:
    sort_key = f"struct({_select_list(*SESSION_ORDER)})"
    return f"""
        WITH buyers AS (
            SELECT user_id, min(order_date) AS first_order_date, {total("net_revenue")} AS revenue,
                {total("gross_margin")} AS margin, count(DISTINCT order_id) AS orders
            FROM {db}.fact_order_items
            WHERE is_net_sale
            GROUP BY user_id
        ), journeys AS (
            SELECT user_id, first_order_date, revenue, margin, orders, count(*) AS touches,
                min_by(channel, {sort_key}) AS opener, max_by(channel, {sort_key}) AS closer
            FROM {db}.fact_sessions JOIN buyers USING (user_id)
            WHERE {IS_TOUCH}
            GROUP BY ALL
        )
        SELECT user_id, first_order_date, opener AS first_touch_channel,
            closer AS last_touch_channel, opener <> closer AS models_disagree,
            touches AS sessions_before_purchase, revenue AS lifetime_net_revenue,
            margin AS lifetime_gross_margin, orders AS lifetime_orders, signup_channel
        FROM journeys LEFT JOIN {db}.dim_customers_current USING (user_id)"""


def _basket_pairs_sql(db: str) -> str:
    category_order_count = "max(if(category_a = category_b, together, NULL))"
    return f"""
        WITH mixes AS (
            SELECT mix, count(*) AS orders
            FROM (
                SELECT sort_array(collect_set(category)) AS mix
                FROM {db}.fact_order_items JOIN {db}.dim_products USING (product_id)
                WHERE is_net_sale AND order_id IS NOT NULL
                GROUP BY order_id
            )
            GROUP BY mix
        ), pairs AS (
            SELECT category_a, category_b, sum(orders) AS together,
                sum(if(category_b = mix[0], orders, 0)) AS opened
            FROM mixes
            LATERAL VIEW explode(mix) AS category_a
            LATERAL VIEW explode(mix) AS category_b
            WHERE category_a <= category_b
            GROUP BY ALL
        ), counted AS (
            SELECT category_a, category_b, together AS orders_with_both,
                {category_order_count} OVER (PARTITION BY category_a) AS orders_with_a,
                {category_order_count} OVER (PARTITION BY category_b) AS orders_with_b,
                sum(opened) OVER () AS total_orders
            FROM pairs
        )
        SELECT *, {percent("orders_with_both", "total_orders")} AS support_pct,
            {percent("orders_with_both", "orders_with_a")} AS confidence_a_to_b_pct,
            double(orders_with_a) * orders_with_b / total_orders AS expected_if_unrelated,
            orders_with_both / expected_if_unrelated AS lift
        FROM counted
        WHERE category_a <> category_b"""


def _category_performance_sql(
    db: str, config: AnalysisConfig, settings: BusinessSettings
) -> str:
    return f"""
        SELECT {_select_list("*", **categories.monthly_comparisons(settings.calendar_offsets))}
        FROM (
            SELECT {_select_list("category", "department", "order_month", **categories.MONTHLY_MEASURES)}
            FROM {db}.fact_order_items JOIN {db}.dim_products USING (product_id)
            WHERE is_net_sale AND order_month <= {literal(config.last_complete_month)}
            GROUP BY category, department, order_month
        )"""


def _category_growth_sql(db: str, config: AnalysisConfig) -> str:
    growth_exprs = categories.build_growth_expressions(config)
    return f"""
        WITH years AS (
            SELECT {_select_list("category", "department", **growth_exprs.totals)}
            FROM {db}.category_performance
            GROUP BY ALL
        )
        SELECT {_select_list(*growth_exprs.columns)}
        FROM (
            SELECT {_select_list("*", **growth_exprs.comparisons)}
            FROM (SELECT {_select_list("*", **growth_exprs.company)} FROM years)
            WHERE {growth_exprs.has_base}
        )"""


def _returns_sql(db: str) -> str:
    return f"""
        SELECT {_select_list(*returns.PRODUCT_COLUMNS, *returns.PRODUCT_MEASURES)}
        FROM (
            SELECT {_select_list("product_id", **returns.PRODUCT_MEASURES)}
            FROM {db}.fact_order_items
            GROUP BY product_id
        ) JOIN {db}.dim_products USING (product_id)"""


def _weekly_review_sql(
    db: str, config: AnalysisConfig, settings: BusinessSettings
) -> str:
    return f"""
        WITH lines AS (
            SELECT *, {week_start("order_date")} AS week_start
            FROM {db}.fact_order_items
            WHERE {trading.in_complete_weeks(config)}
        ), waits AS (
            SELECT week_start, hours_ship_to_delivery AS hours,
                2 * sum(count(*)) OVER (PARTITION BY week_start ORDER BY hours_ship_to_delivery)
                    >= sum(count(*)) OVER (PARTITION BY week_start) AS is_past_half
            FROM lines
            WHERE hours_ship_to_delivery IS NOT NULL
            GROUP BY week_start, hours_ship_to_delivery
        )
        SELECT {_select_list(*trading.review_columns(config, settings.calendar_offsets))}
        FROM (SELECT {_select_list("week_start", **trading.WEEKLY_MEASURES)} FROM lines GROUP BY ALL)
        LEFT JOIN (
            SELECT week_start, min(hours) AS median_hours_ship_to_delivery
            FROM waits
            WHERE is_past_half
            GROUP BY week_start
        ) USING (week_start)"""


def _fulfillment_sql(db: str) -> str:
    return f"""
        SELECT {_select_list(*fulfillment.SHIPMENT_COLUMNS)}
        FROM {db}.fact_order_items
        JOIN {db}.dim_customers_current USING (user_id)
        LEFT JOIN ({_center_names_sql(db)}) USING (distribution_center_id)"""


def _cancellation_items_sql(db: str) -> str:
    return f"""
        WITH lines AS (
            SELECT line.*, category, department, brand, price_band,
                struct(user_id, order_date, order_id) AS order_day
            FROM {db}.fact_order_items line JOIN {db}.dim_products USING (product_id)
        ), days AS (
            SELECT order_day, user_id, order_id, count(*) AS items, {total("sale_price")} AS value
            FROM lines
            GROUP BY ALL
        ), order_days AS (
            SELECT order_day,
                nvl2(user_id, bigint(row_number() OVER history), NULL) AS order_position_all_orders,
                nvl2(order_id, sum(items) OVER whole, NULL) AS items_in_order,
                nvl2(order_id, {money("sum(value) OVER whole")}, NULL) AS order_value
            FROM days
            WINDOW history AS (PARTITION BY user_id ORDER BY order_day),
                whole AS (PARTITION BY order_id)
        )
        SELECT {_select_list(*cancellations.LINE_COLUMNS)}
        FROM lines
        JOIN order_days USING (order_day)
        LEFT JOIN {db}.dim_customers_current USING (user_id)
        LEFT JOIN ({_center_names_sql(db)}) USING (distribution_center_id)"""
