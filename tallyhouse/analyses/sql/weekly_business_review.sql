-- Builds on: fact_order_items
WITH weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start,
        coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS revenue,
        coalesce(sum(gross_margin), 0)::DECIMAL(18, 2) AS margin,
        coalesce(sum(COLUMNS('^revenue_lost')), 0)::DECIMAL(18, 2),
        coalesce(sum(net_revenue) FILTER (customer_type = 'New'), 0) AS from_new,
        coalesce(sum(net_revenue) FILTER (customer_type = 'Returning'), 0) AS from_returning,
        count(DISTINCT order_id) FILTER (is_net_sale) AS orders,
        count(DISTINCT user_id) FILTER (is_net_sale) AS active_customers,
        count(DISTINCT user_id) FILTER (is_net_sale AND customer_type = 'New') AS new_customers,
        count(*) FILTER (is_net_sale) AS items_sold,
        avg(100 * is_returned::INT) FILTER (NOT is_cancelled) AS return_rate_pct,
        avg(if(is_cancelled, 100, 0)) AS cancellation_rate_pct,
        quantile_disc(hours_ship_to_delivery, 0.5) AS median_hours_ship_to_delivery
    FROM fact_order_items
    WHERE order_date BETWEEN '2019-01-01' AND '2026-09-13'
    GROUP BY ALL
)
SELECT week_start, revenue AS net_revenue, margin AS gross_margin,
    100 * margin::DOUBLE / nullif(revenue, 0) AS margin_pct,
    orders, active_customers, items_sold,
    revenue::DOUBLE / nullif(orders, 0) AS avg_order_value,
    items_sold / nullif(orders, 0) AS items_per_order,
    return_rate_pct, cancellation_rate_pct, COLUMNS('^revenue_lost'), new_customers,
    from_new::DECIMAL(18, 2) AS revenue_from_new_customers,
    from_returning::DECIMAL(18, 2) AS revenue_from_returning_customers,
    100 * from_new::DOUBLE / nullif(revenue, 0) AS pct_revenue_from_new_customers,
    median_hours_ship_to_delivery,
    past[-2] AS net_revenue_last_week,
    100 * (revenue - past[-2])::DOUBLE / nullif(past[-2], 0) AS revenue_wow_pct,
    past[-53] AS net_revenue_same_week_last_year,
    100 * (revenue - past[-53])::DOUBLE / nullif(past[-53], 0) AS revenue_yoy_pct,
    list_avg(list_reverse(past)[:4]) AS revenue_4_week_avg,
    week_start >= '2026-06-22' AS is_recent
FROM (SELECT *, list(revenue) OVER (ORDER BY week_start) AS past FROM weeks)
