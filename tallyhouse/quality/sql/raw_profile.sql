-- Builds on: raw_load
WITH words (section, item) AS (
    SELECT 'order_headers.status', status FROM order_headers
    UNION ALL SELECT 'order_items.status', status FROM order_items
    UNION ALL SELECT 'web_events.event_type', event_type FROM web_events
    UNION ALL SELECT 'web_events.traffic_source', traffic_source FROM web_events
    UNION ALL SELECT 'shop_users.traffic_source', traffic_source FROM shop_users
    UNION ALL SELECT 'shop_users.country', country FROM shop_users
    UNION ALL SELECT 'products.department', department FROM products
    UNION ALL SELECT 'products.category', category FROM products
), amounts (section, item, amount) AS (
    SELECT section, item, count(*)::DOUBLE FROM words GROUP BY section, item
    QUALIFY section <> 'shop_users.country'
        OR row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, item NULLS FIRST) <= 15
    UNION SELECT 'row_count', table_name, row_count FROM raw_load
    UNION SELECT 'future_rows', 'order_headers', count(*) FROM order_headers
        WHERE created_at > '2026-09-17 23:59:59+00'
    UNION SELECT 'future_rows', 'order_items', count(*) FROM order_items
        WHERE created_at > '2026-09-17 23:59:59+00'
    UNION SELECT 'future_rows', 'web_events', count(*) FROM web_events
        WHERE created_at > '2026-09-17 23:59:59+00'
    UNION SELECT 'catalog',
        unnest(['brands', 'categories', 'min_price', 'max_price', 'list_margin_pct']),
        unnest([count(DISTINCT brand), count(DISTINCT category), min(retail_price),
            max(retail_price),
            100 * sum(retail_price - cost)::DOUBLE / nullif(sum(retail_price), 0)])
        FROM products
), labels (section, item, label) AS (
    SELECT unnest(['first_date', 'last_date']), table_name,
        unnest([min_created, max_created])::DATE::VARCHAR
    FROM raw_load WHERE table_name NOT IN ('products', 'distribution_centers')
    UNION SELECT 'last_past_date', 'order_headers',
        max(created_at AT TIME ZONE 'UTC')::DATE::VARCHAR
        FROM order_headers WHERE created_at <= '2026-09-17 23:59:59+00'
    UNION SELECT 'distribution_center', id::VARCHAR, name FROM distribution_centers
)
FROM amounts UNION ALL BY NAME FROM labels
