-- Builds on: fulfillment_by_market
SELECT 'Asia Pacific' AS region, count(DISTINCT user_id) FILTER (served) AS customers_last_12m,
    count(*) FILTER (served AND is_net_sale) AS items_last_12m,
    coalesce(sum(net_revenue) FILTER (served), 0)::DECIMAL(18, 2) AS revenue_last_12m,
    coalesce(sum(gross_margin) FILTER (served), 0)::DECIMAL(18, 2) AS margin_last_12m,
    (7 * items_last_12m + 1) // 2 AS units_at_current_cover,
    (items_last_12m + 2) // 4 AS units_at_90_day_cover,
    quantile_disc(hours_ship_to_delivery, 0.5) FILTER (is_away) AS apac_median_hours,
    quantile_disc(hours_ship_to_delivery, 0.5) FILTER (is_home) AS us_median_hours,
    apac_median_hours - us_median_hours AS delivery_gap_hours,
    delivery_gap_hours / 24 AS delivery_gap_days
FROM (
    SELECT *, region = 'Asia Pacific' AS is_away, region = 'North America' AS is_home,
        is_away AND order_date >= '2025-09-18' AS served
    FROM fulfillment_by_market
)
