-- Builds on: fact_order_items
SELECT date_trunc('week', order_date)::DATE AS week_start,
    week_start <= '2026-09-07' AS is_complete, count(*) AS items_ordered,
    count(*) FILTER (is_net_sale) AS items_sold, count(*) FILTER (is_cancelled) AS items_cancelled,
    count(*) FILTER (is_returned) AS items_returned,
    count(DISTINCT order_id) FILTER (is_net_sale) AS orders,
    coalesce(sum(COLUMNS('net_revenue|gross_margin|^revenue_lost')), 0)::DECIMAL(18, 2)
FROM fact_order_items
GROUP BY ALL
