-- Builds on: stg_order_items
SELECT user_id, order_id,
    min(order_date) AS placed_on,
    coalesce(sum(net_revenue), 0) AS revenue,
    coalesce(sum(sale_price), 0) AS paid,
    bool_or(is_returned) AS has_return,
    row_number() OVER (PARTITION BY user_id ORDER BY placed_on, order_id) AS customer_order_seq
FROM stg_order_items
WHERE NOT is_cancelled AND user_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY user_id, order_id
