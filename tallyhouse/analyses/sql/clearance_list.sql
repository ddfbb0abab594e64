-- Builds on: stock_position
SELECT count(*) OVER so_far AS clearance_rank, product_id, distribution_center_id, product_name,
    category, brand, price_band, distribution_center_name, units_on_hand, stock_value_at_cost,
    stock_value_at_retail, avg_days_in_stock, units_sold_lifetime,
    100 * (sum(stock_value_at_cost) OVER so_far)::DOUBLE
        / nullif(sum(stock_value_at_cost) OVER (), 0) AS cumulative_pct_of_trapped_cash,
    CASE
        WHEN units_sold_lifetime = 0 THEN 'Write off'
        WHEN avg_days_in_stock > 730 THEN 'Deep clearance'
        ELSE if(units_sold_90d = 0, 'Markdown', 'Slow markdown')
    END AS recommended_action
FROM stock_position
WHERE stock_status IN ('Dead stock', 'Overstocked')
WINDOW so_far AS (ORDER BY stock_value_at_cost DESC, product_id, distribution_center_id NULLS FIRST)
QUALIFY clearance_rank <= 500
