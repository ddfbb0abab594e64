-- Builds on: stg_inventory_items, stg_products
SELECT id AS order_item_id, order_id, user_id, line.product_id, inventory_item_id,
    unit.distribution_center_id, status AS item_status,
    created_at AT TIME ZONE 'UTC' AS order_ts,
    order_ts::DATE AS order_date,
    date_trunc('month', order_ts)::DATE AS order_month,
    COLUMNS('shipped_at|delivered_at|returned_at') AT TIME ZONE 'UTC',
    sale_price::DECIMAL(18, 2) AS sale_price,
    coalesce(unit.unit_cost, list_cost) AS unit_cost,
    item_status = 'Cancelled' AS is_cancelled,
    item_status = 'Returned' AS is_returned,
    NOT is_cancelled AND NOT is_returned AS is_net_sale,
    if(is_cancelled, 0, sale_price)::DECIMAL(18, 2) AS gross_revenue,
    if(NOT is_net_sale, 0, sale_price)::DECIMAL(18, 2) AS net_revenue,
    if(NOT is_net_sale, 0, sale_price - coalesce(unit.unit_cost, list_cost))::DECIMAL(18, 2)
        AS gross_margin,
    (retail_price - sale_price)::DECIMAL(18, 2) AS discount_amount,
    (shipped_at < created_at) IS NOT TRUE AS has_valid_ship_timeline,
    if(has_valid_ship_timeline, date_sub('hour', created_at, shipped_at), NULL)
        AS hours_order_to_ship,
    if(delivered_at < shipped_at, NULL, date_sub('hour', shipped_at, delivered_at))
        AS hours_ship_to_delivery,
    if(hours_order_to_ship IS NULL OR delivered_at < created_at, NULL,
        date_sub('hour', created_at, delivered_at)) AS hours_order_to_delivery,
    date_sub('hour', delivered_at, returned_at) // 24 AS days_delivered_to_return
FROM (SELECT DISTINCT * FROM order_items) AS line
LEFT JOIN stg_inventory_items AS unit USING (inventory_item_id)
LEFT JOIN stg_products ON stg_products.product_id = line.product_id
WHERE order_ts <= '2026-09-17 23:59:59'
