-- Builds on: stg_users, stg_order_items
WITH customer_months AS (
    SELECT user_id, region,
        unnest(generate_series(DATE '2019-01-01', DATE '2026-08-01', INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM stg_users
), states AS (
    SELECT user_id, region, month_start,
        bool_or(date_diff('month', order_month, month_start) BETWEEN 0 AND 11) AS is_active,
        bool_or(date_diff('month', order_month, month_start) BETWEEN 1 AND 12) AS was_active
    FROM customer_months
    LEFT JOIN (FROM stg_order_items WHERE NOT is_cancelled) USING (user_id)
    GROUP BY ALL
)
SELECT month_start, region, count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (is_active AND NOT was_active) AS gained,
    count(*) FILTER (was_active AND NOT is_active) AS lost
FROM states
GROUP BY ALL
