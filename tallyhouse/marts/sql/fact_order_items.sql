-- Builds on: stg_order_items, customer_orders
SELECT order_item_id, order_id, user_id, product_id, inventory_item_id, distribution_center_id,
    order_date, order_month, order_ts, item_status, customer_order_seq,
    customer_order_seq = 1 AS is_first_order,
    if(is_cancelled, 'Cancelled', if(is_first_order, 'New', 'Returning')) AS customer_type,
    sale_price, unit_cost, gross_revenue, net_revenue, gross_margin, discount_amount,
    is_cancelled, is_returned, is_net_sale,
    if(is_cancelled, sale_price, 0) AS revenue_lost_to_cancellation,
    if(is_returned, sale_price, 0) AS revenue_lost_to_return,
    if(is_returned, sale_price - unit_cost, 0)::DECIMAL(18, 2) AS margin_lost_to_return,
    shipped_at, delivered_at, returned_at, has_valid_ship_timeline, COLUMNS('^(hours|days)_')
FROM stg_order_items LEFT JOIN customer_orders USING (user_id, order_id)
