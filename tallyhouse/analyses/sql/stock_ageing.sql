-- Builds on: stg_inventory_items, dim_products
SELECT ['0', '1', '2', '3', '4+'][1 + least(days_in_stock // 365, 4)] AS years_in_stock, price_band,
    count(*) AS units_on_hand,
    coalesce(sum(unit_cost), 0)::DECIMAL(18, 2) AS stock_at_cost,
    coalesce(sum(retail_price), 0)::DECIMAL(18, 2) AS stock_at_retail,
    stock_at_cost::DOUBLE / 4 AS annual_holding_cost,
    100 * stock_at_cost::DOUBLE / nullif(sum(stock_at_cost) OVER (), 0) AS pct_of_total_stock_value,
    100 * sum(retail_price - unit_cost)::DOUBLE
        / nullif(sum(retail_price) FILTER (unit_cost IS NOT NULL), 0) AS break_even_markdown_pct
FROM stg_inventory_items JOIN dim_products USING (product_id)
WHERE is_on_hand
GROUP BY years_in_stock, price_band
