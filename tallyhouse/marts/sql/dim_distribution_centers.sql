-- Builds on: stg_distribution_centers, stg_inventory_items
SELECT center.*,
    count(*) FILTER (is_on_hand) AS units_on_hand,
    coalesce(sum(unit_cost) FILTER (is_on_hand), 0)::DECIMAL(18, 2) AS stock_value_at_cost,
    count(DISTINCT product_id) AS products_stocked
FROM stg_distribution_centers AS center
NATURAL LEFT JOIN stg_inventory_items
GROUP BY ALL
