-- Builds on: stg_order_items
WITH days AS (
    SELECT day::DATE AS date_key, left(dayname(day), 3) AS day_name,
        CASE
            WHEN month(day) BETWEEN 3 AND 5 THEN 'Spring'
            WHEN month(day) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(day) BETWEEN 9 AND 11 THEN 'Autumn'
            ELSE 'Winter'
        END AS retail_season,
        isodow(day) > 5 AS is_weekend, strftime(day, '%m-%d') >= '11-20' AS is_peak_trading,
        count(DISTINCT order_id) FILTER (is_net_sale) AS orders,
        count(*) FILTER (is_net_sale) AS items_sold,
        coalesce(sum(COLUMNS('net_revenue|gross_margin')), 0)::DECIMAL(18, 2)
    FROM generate_series(DATE '2019-01-01', DATE '2026-09-17', INTERVAL 1 DAY) AS calendar (day)
    LEFT JOIN stg_order_items ON order_date = day
    GROUP BY day
)
SELECT today.*, earlier.net_revenue AS net_revenue_same_day_last_year,
    100 * (today.net_revenue - earlier.net_revenue)::DOUBLE / nullif(earlier.net_revenue, 0)
        AS revenue_yoy_pct
FROM days AS today LEFT JOIN days AS earlier ON earlier.date_key = today.date_key - 364
