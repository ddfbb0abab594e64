-- Builds on: cancellation_items
WITH rates AS (
    SELECT cut, value, count(*) AS items, count(*) FILTER (is_cancelled) AS cancelled,
        100 * cancelled / items AS cancellation_rate_pct,
        coalesce(sum(sale_price) FILTER (is_cancelled), 0)::DECIMAL(18, 2) AS revenue_lost
    FROM cancellation_items, LATERAL (VALUES
        ('overall', 'all'),
        ('order_position',
            if(order_position_all_orders > 2, '3+', order_position_all_orders::VARCHAR)),
        ('items_in_order', if(items_in_order > 3, '4+', items_in_order::VARCHAR)),
        ('region', region), ('market', market), ('signup_channel', signup_channel),
        ('price_band', price_band), ('department', department),
        ('warehouse', distribution_center_name), ('day_of_week', order_day_name),
        ('year', order_year::VARCHAR)
    ) AS cuts (cut, value)
    GROUP BY cut, value
    QUALIFY cut <> 'market'
        OR row_number() OVER (PARTITION BY cut ORDER BY items DESC, value NULLS FIRST) <= 8
)
SELECT *,
    cancellation_rate_pct - (SELECT 100 * cancelled / items FROM rates WHERE cut = 'overall')
        AS points_vs_average,
    (SELECT max(peer.cancellation_rate_pct) - min(peer.cancellation_rate_pct)
        FROM rates AS peer WHERE peer.cut = rates.cut) AS spread_within_cut
FROM rates
