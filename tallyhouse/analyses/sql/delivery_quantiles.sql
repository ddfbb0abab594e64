-- Builds on: stg_order_items, stg_users
SELECT ['lane', 'market', 'all'][1 + grouping(market) + grouping(distribution_center_id)] AS level,
    market, distribution_center_id, count(*) AS deliveries,
    list_sort(list(hours_ship_to_delivery))[(deliveries + 1) // 2] AS median_hours,
    list_sort(list(hours_ship_to_delivery))[(9 * deliveries + 9) // 10] AS p90_hours
FROM stg_order_items JOIN stg_users USING (user_id)
WHERE hours_ship_to_delivery IS NOT NULL
GROUP BY ROLLUP (market, distribution_center_id)
HAVING deliveries > 0
