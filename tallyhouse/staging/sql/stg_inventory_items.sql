SELECT DISTINCT id AS inventory_item_id, product_id,
    created_at AT TIME ZONE 'UTC' AS stocked_ts, stocked_ts::DATE AS stocked_date,
    sold_at AT TIME ZONE 'UTC' AS sold_ts, sold_ts::DATE AS sold_date,
    cost::DECIMAL(18, 2) AS unit_cost,
    product_distribution_center_id AS distribution_center_id,
    (sold_ts <= '2026-09-17 23:59:59') IS NOT TRUE AS is_on_hand,
    DATE '2026-09-17' - stocked_date AS days_in_stock
FROM inventory_items
WHERE stocked_ts <= '2026-09-17 23:59:59'
