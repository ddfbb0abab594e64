-- Builds on: fact_inventory_snapshot, dim_products
SELECT snapshot_date, product_id, product_name, category, department, brand, price_band,
    stock.distribution_center_id, center.name AS distribution_center_name,
    units_on_hand, stock_value_at_cost,
    (units_on_hand * retail_price)::DECIMAL(18, 2) AS stock_value_at_retail,
    avg_days_in_stock, units_sold_90d, units_sold_lifetime, net_revenue_90d, days_of_cover,
    stock_status, 4 * units_sold_90d / nullif(units_on_hand, 0) AS annualised_turns,
    stock_value_at_cost::DOUBLE / 4 AS annual_holding_cost
FROM fact_inventory_snapshot AS stock
JOIN dim_products USING (product_id)
LEFT JOIN distribution_centers AS center ON center.id = stock.distribution_center_id
