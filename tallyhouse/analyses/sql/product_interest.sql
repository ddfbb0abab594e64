-- Builds on: stg_events, stg_order_items, stg_inventory_items, dim_products
WITH events AS (
    SELECT *,
        last_value(
            CASE WHEN event_type = 'product' THEN split_part(coalesce(uri, ''), '?', 1) END IGNORE NULLS
        ) OVER (
            PARTITION BY session_id ORDER BY sequence_number NULLS LAST, event_id
        ) AS page
    FROM stg_events
), seen AS (
    SELECT page,
        count(*) FILTER (event_type = 'product') AS views,
        max(event_date) FILTER (event_type = 'product') AS last_viewed_date,
        count(DISTINCT session_id) FILTER (event_type = 'product') AS viewing,
        count(DISTINCT session_id) FILTER (event_type = 'cart') AS carting
    FROM events
    GROUP BY page
)
SELECT product_id, category, department, coalesce(views, 0) AS views, last_viewed_date,
    coalesce(viewing, 0) AS viewing_sessions, coalesce(carting, 0) AS carting_sessions,
    100 * carting / nullif(viewing, 0) AS cart_rate_pct,
    (SELECT count(*) FROM stg_order_items i WHERE i.product_id = p.product_id AND is_net_sale)
        AS items_sold,
    (SELECT count(*) FROM stg_inventory_items u WHERE u.product_id = p.product_id AND is_on_hand)
        AS units_on_hand
FROM dim_products p LEFT JOIN seen ON page = '/product/' || product_id
