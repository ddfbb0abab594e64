WITH spans (table_name, row_count, earliest, latest) AS (
    SELECT 'shop_users', count(*), min(created_at), max(created_at) FROM shop_users
    UNION SELECT 'order_headers', count(*), min(created_at), max(created_at) FROM order_headers
    UNION SELECT 'order_items', count(*), min(created_at), max(created_at) FROM order_items
    UNION SELECT 'products', count(*), NULL, NULL FROM products
    UNION SELECT 'inventory_items', count(*), min(created_at), max(created_at) FROM inventory_items
    UNION SELECT 'distribution_centers', count(*), NULL, NULL FROM distribution_centers
    UNION SELECT 'web_events', count(*), min(created_at), max(created_at) FROM web_events
)
SELECT table_name, row_count,
    earliest AT TIME ZONE 'UTC' AS min_created, latest AT TIME ZONE 'UTC' AS max_created
FROM spans
