-- Builds on: stg_order_items, stg_inventory_items
WITH past_year AS (
    FROM stg_order_items WHERE order_date >= '2025-09-18'
), drains AS (
    SELECT 'Holding stock' AS drain, sum(unit_cost) / 4 AS cost
    FROM stg_inventory_items WHERE is_on_hand
    UNION ALL
    SELECT 'Cancellations', sum(sale_price - unit_cost) FROM past_year WHERE is_cancelled
    UNION ALL
    SELECT 'Returns', sum(sale_price - unit_cost) FROM past_year WHERE is_returned
    UNION ALL
    SELECT 'Discounts', sum(discount_amount)
    FROM past_year WHERE is_net_sale AND discount_amount > 0
)
SELECT drain, coalesce(cost, 0)::DOUBLE AS yearly_cost,
    100 * yearly_cost / (SELECT nullif(sum(gross_margin), 0) FROM past_year) AS pct_of_gross_margin,
    rank() OVER (ORDER BY yearly_cost DESC) AS drain_rank
FROM drains
