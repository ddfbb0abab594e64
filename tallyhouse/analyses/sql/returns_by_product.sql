-- Builds on: fact_order_items, dim_products
SELECT product_id, product_name, category, department, brand, price_band,
    count(*) FILTER (NOT is_cancelled) AS items_shipped,
    count(*) FILTER (is_returned) AS items_returned,
    count(*) FILTER (is_cancelled) AS items_cancelled,
    avg(100 * is_returned::INT) FILTER (NOT is_cancelled) AS return_rate_pct,
    coalesce(sum(COLUMNS('net_revenue|gross_margin|lost_to_return')), 0)::DECIMAL(18, 2),
    coalesce(sum(COLUMNS('lost_to_cancellation')), 0)::DECIMAL(18, 2),
    avg(days_delivered_to_return) AS avg_days_to_return
FROM fact_order_items JOIN dim_products USING (product_id)
GROUP BY ALL
