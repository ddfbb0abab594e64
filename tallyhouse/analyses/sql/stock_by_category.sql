-- Builds on: stock_position
SELECT category, department, sum(units_on_hand)::BIGINT AS units_on_hand,
    sum(stock_value_at_cost)::DECIMAL(18, 2) AS stock_at_cost,
    stock_at_cost::DOUBLE / 4 AS annual_holding_cost,
    sum(units_sold_90d)::BIGINT AS units_sold_90d,
    sum(net_revenue_90d)::DECIMAL(18, 2) AS revenue_90d,
    sum(units_on_hand) / nullif(4 * sum(units_sold_90d), 0) AS years_of_supply,
    count(*) FILTER (stock_status = 'Dead stock') AS dead_stock_lines,
    coalesce(sum(stock_value_at_cost) FILTER (stock_status = 'Dead stock'), 0)::DECIMAL(18, 2)
        AS dead_stock_at_cost,
    100 * stock_at_cost::DOUBLE / nullif(sum(stock_at_cost) OVER (), 0) AS pct_of_total_stock_value
FROM stock_position
GROUP BY category, department
