-- Builds on: stg_order_items, stg_users
SELECT user_id, min(order_date) AS first_order_date,
    DATE '2026-09-17' - first_order_date AS days_since_first_order,
    coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS first_order_value, region, signup_channel
FROM stg_order_items JOIN stg_users USING (user_id)
WHERE NOT is_cancelled AND order_id IS NOT NULL
GROUP BY user_id, region, signup_channel
HAVING count(DISTINCT order_id) = 1 AND days_since_first_order BETWEEN 30 AND 60
