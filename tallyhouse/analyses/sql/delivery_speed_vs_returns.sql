-- Builds on: stg_order_items, stg_users
SELECT region, hours_ship_to_delivery // 24 AS transit_days, count(*) AS items_delivered,
    count(*) FILTER (is_returned) AS items_returned,
    100 * items_returned / items_delivered AS return_rate_pct,
    return_rate_pct - min(region_rate) AS points_vs_region
FROM (
    SELECT *, avg(100 * is_returned::INT) OVER (PARTITION BY region) AS region_rate
    FROM stg_order_items JOIN stg_users USING (user_id)
    WHERE NOT is_cancelled AND hours_ship_to_delivery IS NOT NULL
)
GROUP BY region, transit_days
