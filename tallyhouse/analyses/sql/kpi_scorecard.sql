-- Builds on: fact_order_items
WITH periods AS (
    SELECT opens, [
        coalesce(sum(net_revenue), 0)::DOUBLE,
        count(DISTINCT (date_trunc('week', order_date), order_id))
            FILTER (is_net_sale AND order_id IS NOT NULL),
        100 * coalesce(sum(gross_margin), 0)::DOUBLE / nullif(sum(net_revenue), 0),
        100 * coalesce(sum(net_revenue) FILTER (customer_type = 'Returning'), 0)::DOUBLE
            / nullif(sum(net_revenue), 0)
    ] AS tiles
    FROM (VALUES (DATE '2026-03-30'), (DATE '2026-06-22')) AS starts (opens)
    LEFT JOIN fact_order_items ON order_date BETWEEN opens AND opens + 83
    GROUP BY opens
), tiles AS (
    SELECT unnest(['net_revenue', 'orders', 'margin_pct', 'returning_share_pct']) AS metric,
        unnest(arg_max(tiles, opens)) AS current_value,
        unnest(arg_min(tiles, opens)) AS previous_value
    FROM periods
)
SELECT *, current_value - previous_value AS change,
    100 * change / nullif(previous_value, 0) AS change_pct
FROM tiles
