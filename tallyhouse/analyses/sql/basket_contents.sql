-- Builds on: stg_order_items, dim_products
SELECT DISTINCT order_id, product_id, category, count(DISTINCT order_id) OVER () AS total_orders
FROM stg_order_items JOIN dim_products USING (product_id)
WHERE is_net_sale AND order_id IS NOT NULL
