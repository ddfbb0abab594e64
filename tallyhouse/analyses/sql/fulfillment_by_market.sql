-- Builds on: stg_order_items, stg_users, stg_distribution_centers
SELECT order_item_id, user_id, region, market, country, order_date, year(order_date) AS order_year,
    sale_price, net_revenue, gross_margin, is_cancelled, is_returned, is_net_sale,
    hours_ship_to_delivery, hours_order_to_delivery, has_valid_ship_timeline,
    distribution_center_name, dc_state
FROM stg_order_items
JOIN stg_users USING (user_id)
LEFT JOIN stg_distribution_centers USING (distribution_center_id)
