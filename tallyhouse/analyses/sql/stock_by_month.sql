-- Builds on: stg_inventory_items, stg_products
WITH units AS (
    SELECT category, department, unit_cost, date_trunc('month', stocked_date) AS came,
        if(is_on_hand, NULL, date_trunc('month', greatest(sold_date, stocked_date))) AS went
    FROM stg_inventory_items JOIN stg_products USING (product_id)
), months AS (
    SELECT category, department,
        unnest(generate_series(min(came), DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM units
    GROUP BY category, department
), balances AS (
    SELECT category, department, month_start,
        count(*) FILTER (came = month_start) AS units_received,
        count(*) FILTER (went = month_start) AS units_sold,
        count(*) FILTER (went IS NULL OR went > month_start) AS units_on_hand,
        coalesce(sum(unit_cost) FILTER (went = month_start), 0)::DECIMAL(18, 2)
            AS cost_of_units_sold,
        coalesce(sum(unit_cost) FILTER (went IS NULL OR went > month_start), 0)::DECIMAL(18, 2)
            AS stock_at_cost
    FROM months JOIN units USING (category, department)
    WHERE came <= month_start
    GROUP BY ALL
)
SELECT *,
    sum(cost_of_units_sold) OVER past_year::DOUBLE / nullif(sum(stock_at_cost) OVER past_year, 0)
        * 12 AS yearly_turns
FROM balances
WINDOW past_year AS (PARTITION BY category, department ORDER BY month_start ROWS 11 PRECEDING)
