-- Builds on: stg_order_items, dim_customers
SELECT order_month, coalesce(now.segment, 'Unknown') AS segment,
    coalesce(earlier.segment, 'Unknown') AS prior_segment,
    count(*) AS items_sold, count(DISTINCT line.user_id) AS customers,
    coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS net_revenue
FROM stg_order_items AS line
LEFT JOIN dim_customers AS now
    ON now.user_id = line.user_id AND order_date BETWEEN now.valid_from AND now.valid_to
LEFT JOIN dim_customers AS earlier ON earlier.user_id = line.user_id
    AND order_month - 1 BETWEEN earlier.valid_from AND earlier.valid_to
WHERE is_net_sale
GROUP BY ALL
