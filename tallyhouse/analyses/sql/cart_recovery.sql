-- Builds on: fact_sessions, stg_events, stg_order_items
WITH carts AS (
    SELECT s.session_id, s.user_id, s.channel, max(event_ts) AS abandoned_ts
    FROM fact_sessions s JOIN stg_events e ON e.session_id = s.session_id AND event_type = 'cart'
    WHERE s.user_id IS NOT NULL AND NOT reached_purchase
    GROUP BY ALL
)
SELECT session_id, c.user_id, channel, abandoned_ts, order_ts IS NOT NULL AS bought_later,
    order_id AS next_order_id, order_ts AS next_order_ts,
    date_sub('hour', abandoned_ts, order_ts) AS hours_to_next_order
FROM carts c
LEFT JOIN stg_order_items i ON i.user_id = c.user_id AND is_net_sale AND order_ts >= abandoned_ts
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY order_ts, order_item_id) = 1
