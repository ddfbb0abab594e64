-- Builds on: stg_users, stg_orders, stg_order_items, stg_inventory_items, stg_events, stg_products
(SELECT 'top_markets' AS section, market AS item, count(*)::DOUBLE AS value
    FROM stg_users GROUP BY market ORDER BY value DESC, item LIMIT 8)
UNION VALUES
    ('row_count', 'stg_users', (SELECT count(*) FROM stg_users)),
    ('row_count', 'stg_orders', (SELECT count(*) FROM stg_orders)),
    ('row_count', 'stg_order_items', (SELECT count(*) FROM stg_order_items)),
    ('row_count', 'stg_inventory_items', (SELECT count(*) FROM stg_inventory_items)),
    ('row_count', 'stg_events', (SELECT count(*) FROM stg_events)),
    ('row_count', 'stg_products', (SELECT count(*) FROM stg_products)),
    ('mapping_gap', 'users', (SELECT count(*) FILTER (signup_channel = 'Unknown') FROM stg_users)),
    ('mapping_gap', 'events', (SELECT count(*) FILTER (channel = 'Unknown') FROM stg_events)),
    ('mapping_gap', 'items', (SELECT count(*) - count(unit_cost) FROM stg_order_items)),
    ('inventory', 'on_hand', (SELECT count(*) FILTER (is_on_hand) FROM stg_inventory_items)),
    ('inventory', 'sold', (SELECT count(*) FILTER (NOT is_on_hand) FROM stg_inventory_items))
UNION SELECT 'region', region, count(*) FROM stg_users GROUP BY region
UNION SELECT 'signup_channel', signup_channel, count(*) FROM stg_users GROUP BY signup_channel
UNION SELECT 'event_channel', channel, count(*) FROM stg_events GROUP BY channel
UNION SELECT 'money', item, value FROM (
    SELECT coalesce(sum(line.gross_revenue), 0)::DOUBLE AS gross_revenue,
        coalesce(sum(line.net_revenue), 0)::DOUBLE AS net_revenue,
        coalesce(sum(line.gross_margin), 0)::DOUBLE AS gross_margin,
        100 * coalesce(sum(line.gross_margin), 0)::DOUBLE / nullif(sum(line.net_revenue), 0)
            AS margin_pct,
        coalesce(sum(sale_price) FILTER (is_cancelled), 0)::DOUBLE AS lost_to_cancellations,
        coalesce(sum(sale_price) FILTER (is_returned), 0)::DOUBLE AS lost_to_returns,
        coalesce(sum(line.net_revenue), 0)::DOUBLE
            / nullif(count(DISTINCT order_id) FILTER (is_net_sale), 0) AS avg_order_value
    FROM stg_order_items AS line
) UNPIVOT INCLUDE NULLS (value FOR item IN (*))
UNION SELECT 'fulfillment', item, value FROM (
    SELECT count(*) FILTER (has_valid_ship_timeline) AS valid_timeline_items,
        quantile_disc(hours_ship_to_delivery, 0.5) AS median_hours_ship_to_delivery,
        quantile_disc(days_delivered_to_return, 0.5) AS median_days_delivered_to_return
    FROM stg_order_items
) UNPIVOT INCLUDE NULLS (value FOR item IN (*))
