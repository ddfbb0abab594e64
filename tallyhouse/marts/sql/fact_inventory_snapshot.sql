-- Builds on: stg_inventory_items, stg_order_items
SELECT DATE '2026-09-17' AS snapshot_date, held.*, sold.*,
    units_sold_90d / 90 AS avg_daily_demand,
    90 * units_on_hand / nullif(units_sold_90d, 0) AS days_of_cover,
    CASE
        WHEN units_on_hand = 0 THEN 'Out of stock'
        WHEN days_of_cover IS NULL THEN 'Dead stock'
        WHEN days_of_cover < 14 THEN 'Stockout risk'
        WHEN days_of_cover > 180 THEN 'Overstocked'
        ELSE 'Healthy'
    END AS stock_status
FROM (
    SELECT product_id, distribution_center_id,
        count(*) FILTER (is_on_hand) AS units_on_hand,
        coalesce(sum(unit_cost) FILTER (is_on_hand), 0)::DECIMAL(18, 2) AS stock_value_at_cost,
        floor(avg(days_in_stock) FILTER (is_on_hand) + 0.5)::BIGINT AS avg_days_in_stock,
        count(*) - units_on_hand AS units_sold_lifetime
    FROM stg_inventory_items
    GROUP BY product_id, distribution_center_id
) AS held, LATERAL (
    SELECT count(*) AS units_sold_90d,
        coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS net_revenue_90d
    FROM stg_order_items AS line
    WHERE is_net_sale AND order_date >= '2026-06-20' AND line.product_id = held.product_id
        AND line.distribution_center_id = held.distribution_center_id
) AS sold
