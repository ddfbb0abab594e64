-- Builds on: stg_order_items, dim_products, stg_users
SELECT order_item_id, order_id, user_id, order_date, order_month, year(order_date) AS order_year,
    dayname(order_date) AS order_day_name, is_cancelled, sale_price,
    if(user_id IS NULL, NULL, dense_rank() OVER history) AS order_position_all_orders,
    category, department, brand, price_band, center.name AS distribution_center_name,
    market, region, signup_channel, age, gender,
    nullif(count(order_id) OVER same_order, 0) AS items_in_order,
    if(order_id IS NULL, NULL, sum(coalesce(sale_price, 0)) OVER same_order)::DECIMAL(18, 2)
        AS order_value
FROM stg_order_items AS line
JOIN dim_products USING (product_id)
LEFT JOIN stg_users USING (user_id)
LEFT JOIN distribution_centers AS center ON center.id = line.distribution_center_id
WINDOW same_order AS (PARTITION BY order_id),
    history AS (PARTITION BY user_id ORDER BY order_date, order_id NULLS FIRST)
