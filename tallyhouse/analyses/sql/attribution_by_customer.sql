-- Builds on: stg_order_items, fact_sessions, stg_users
WITH buyers AS (
    SELECT user_id, min(order_date) AS first_order_date,
        coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS lifetime_net_revenue,
        coalesce(sum(gross_margin), 0)::DECIMAL(18, 2) AS lifetime_gross_margin,
        count(DISTINCT order_id) AS lifetime_orders
    FROM stg_order_items
    WHERE is_net_sale
    GROUP BY ALL
), journeys AS (
    SELECT buyers.*, list(channel ORDER BY session_start_ts, session_id) AS path
    FROM buyers JOIN fact_sessions USING (user_id)
    WHERE session_date <= first_order_date
    GROUP BY ALL
)
SELECT user_id, first_order_date, path[1] AS first_touch_channel, path[-1] AS last_touch_channel,
    path[1] <> path[-1] AS models_disagree, len(path) AS sessions_before_purchase,
    COLUMNS('^lifetime'), signup_channel
FROM journeys LEFT JOIN stg_users USING (user_id)
