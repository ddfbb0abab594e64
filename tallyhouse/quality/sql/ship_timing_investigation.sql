-- Builds on: dim_products
WITH tagged AS (
    SELECT shipped_at, delivered_at, date_sub('hour', created_at, shipped_at) AS lag,
        unnest(['overall', 'magnitude', 'status', 'year', 'warehouse']) AS section,
        unnest([
            'all',
            CASE
                WHEN lag >= 0 THEN 'valid' WHEN lag >= -1 THEN 'hour' WHEN lag >= -24 THEN 'day'
                WHEN lag >= -168 THEN 'week' ELSE 'longer'
            END,
            status,
            year(created_at AT TIME ZONE 'UTC')::VARCHAR,
            coalesce(distribution_center_name, 'unknown')
        ]) AS item
    FROM order_items LEFT JOIN dim_products USING (product_id)
    WHERE lag IS NOT NULL AND created_at <= '2026-09-17 23:59:59+00'
)
SELECT section, item, count(*) AS shipped_items,
    count(*) FILTER (lag < 0) AS invalid_items,
    count(delivered_at) FILTER (lag < 0) AS invalid_delivered,
    count(*) FILTER (lag < 0 AND delivered_at > shipped_at) AS invalid_delivered_after_ship,
    100 * invalid_items / shipped_items AS invalid_pct,
    quantile_disc(lag, 0.5) FILTER (lag >= 0) AS median_hours_order_to_ship,
    quantile_disc(date_sub('hour', shipped_at, delivered_at), 0.5) FILTER (lag >= 0)
        AS median_hours_ship_to_delivery
FROM tagged
GROUP BY section, item
