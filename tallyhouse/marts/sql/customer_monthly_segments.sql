-- Builds on: stg_users, customer_orders
WITH months AS (
    SELECT user_id,
        unnest(generate_series(date_trunc('month', min(least(signup_date, placed_on))),
            DATE '2026-09-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM stg_users LEFT JOIN customer_orders USING (user_id)
    GROUP BY user_id
), to_date AS (
    SELECT months.*,
        count(order_id) AS cum_orders,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS cum_net_revenue,
        max(placed_on) AS last_order_date,
        min(last_day(month_start) - placed_on) AS days_since_last_order
    FROM months
    LEFT JOIN customer_orders AS o
        ON o.user_id = months.user_id AND placed_on <= last_day(month_start)
    GROUP BY ALL
), lines AS (
    SELECT month_start,
        list(cum_net_revenue ORDER BY cum_net_revenue)[(9 * count(*) + 9) // 10] AS vip_cutoff
    FROM to_date
    WHERE cum_net_revenue > 0
    GROUP BY ALL
)
SELECT to_date.*, vip_cutoff,
    CASE
        WHEN last_order_date IS NULL THEN 'Prospect'
        WHEN days_since_last_order <= 90
            THEN if(cum_net_revenue >= vip_cutoff, 'VIP', if(cum_orders = 1, 'New', 'Active'))
        WHEN days_since_last_order <= 180 THEN 'Cooling'
        WHEN days_since_last_order <= 365 THEN 'At risk'
        ELSE 'Lapsed'
    END AS segment
FROM to_date LEFT JOIN lines USING (month_start)
