-- Builds on: customer_orders, stg_order_items
WITH customers AS (
    SELECT if(has_return, 'Returned', 'Kept') AS first_order_experience, paid,
        ARRAY(
            SELECT order_date - placed_on FROM stg_order_items AS line
            WHERE is_net_sale AND line.user_id = customer_orders.user_id
        ) AS sale_days,
        unnest(['with_net_sale', 'all']) AS population
    FROM customer_orders
    WHERE customer_order_seq = 1 AND placed_on <= '2025-08-31'
)
SELECT population, first_order_experience, count(*) AS customers,
    avg(paid) AS avg_first_order_value,
    count(*) FILTER (list_has_any(sale_days, generate_series(1, 365))) AS came_back_within_a_year,
    100 * came_back_within_a_year / count(*) AS repeat_rate_pct
FROM customers
WHERE population = 'all' OR len(sale_days) > 0
GROUP BY population, first_order_experience
