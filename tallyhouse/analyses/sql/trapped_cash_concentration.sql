-- Builds on: stock_position
WITH running AS (
    SELECT stock_value_at_cost AS value, count(*) OVER so_far AS lines,
        sum(value) OVER so_far AS cash, count(*) OVER () AS all_lines,
        sum(value) OVER () AS all_cash
    FROM stock_position
    WHERE stock_status IN ('Dead stock', 'Overstocked') AND value > 0
    WINDOW so_far AS (ORDER BY stock_value_at_cost DESC, product_id, distribution_center_id)
)
SELECT target_pct, min(lines) AS lines_needed, min(100 * lines / all_lines) AS pct_of_lines,
    min(cash)::DECIMAL(18, 2) AS cash_released, max(value) AS smallest_line_value
FROM running
JOIN range(10, 101, 10) AS targets (target_pct) ON 100 * cash >= target_pct * all_cash
GROUP BY target_pct
