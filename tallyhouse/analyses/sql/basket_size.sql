-- Builds on: stg_order_items
SELECT ['1', '2', '3', '4+'][least(items, 4)] AS basket_size, count(*) AS orders,
    100 * orders / sum(orders) OVER () AS pct_of_orders, avg(paid) AS avg_order_value,
    sum(paid)::DECIMAL(18, 2) AS net_revenue,
    100 * net_revenue::DOUBLE / nullif(sum(net_revenue) OVER (), 0) AS pct_of_revenue
FROM (
    SELECT count(*) AS items, coalesce(sum(sale_price), 0) AS paid
    FROM stg_order_items
    WHERE is_net_sale AND order_id IS NOT NULL
    GROUP BY order_id
)
GROUP BY basket_size
