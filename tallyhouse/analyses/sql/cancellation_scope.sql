-- Builds on: cancellation_items
WITH whole_orders AS (
    SELECT min(order_year) AS placed_in, count(*) AS items, min(order_value) AS value,
        sum(sale_price) FILTER (is_cancelled) AS lost,
        if(bool_and(is_cancelled IS TRUE), 'Whole', if(bool_or(is_cancelled), 'Part', 'None'))
            AS cancellation_type
    FROM cancellation_items
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT cancellation_type, count(*) AS orders, 100 * orders / sum(orders) OVER () AS pct_of_orders,
    avg(items) AS avg_items_per_order, avg(value) AS avg_order_value,
    coalesce(sum(lost), 0)::DECIMAL(18, 2) AS revenue_lost,
    100 * count(*) FILTER (placed_in = 2019)
        / (SELECT sum(1) FROM whole_orders WHERE placed_in = 2019) AS pct_of_2019_orders,
    100 * count(*) FILTER (placed_in = 2025)
        / (SELECT sum(1) FROM whole_orders WHERE placed_in = 2025) AS pct_of_2025_orders
FROM whole_orders
GROUP BY cancellation_type
