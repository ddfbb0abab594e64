-- Builds on: stock_by_category, category_growth, stg_inventory_items, dim_products
WITH old AS (
    SELECT category, department, sum(unit_cost) AS cost
    FROM stg_inventory_items JOIN dim_products USING (product_id)
    WHERE is_on_hand AND days_in_stock > 730
    GROUP BY ALL
)
SELECT category, department, stock_at_cost, coalesce(cost, 0)::DECIMAL(18, 2) AS old_stock_at_cost,
    rank() OVER (ORDER BY stock_at_cost DESC) AS stock_rank, years_of_supply,
    pct_of_total_stock_value, growth_vs_company_pts, share_2025_pct, share_shift_pts,
    pct_of_total_stock_value - share_2025_pct AS stock_over_sales_pts, buying_recommendation
FROM stock_by_category NATURAL LEFT JOIN category_growth NATURAL LEFT JOIN old
