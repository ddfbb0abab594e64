-- Builds on: dim_customers, fact_order_items, fact_sessions
SELECT sha256('shared-marts:' || user_id) AS customer_hash,
    count(valid_from) AS spells, max(segment) FILTER (is_current) AS segment,
    count(order_item_id) AS items, coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS net_revenue,
    count(session_id) AS sessions
FROM (
    SELECT user_id, valid_from, segment, is_current FROM dim_customers
    UNION ALL BY NAME SELECT user_id, order_item_id, net_revenue FROM fact_order_items
    UNION ALL BY NAME SELECT user_id, session_id FROM fact_sessions
)
GROUP BY user_id
