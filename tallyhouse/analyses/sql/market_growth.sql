-- Builds on: fulfillment_by_market
SELECT market, min(region) AS region,
    round(coalesce(sum(net_revenue) FILTER (order_year = 2021), 0))::DECIMAL(18, 2) AS revenue_2021,
    round(coalesce(sum(net_revenue) FILTER (order_year = 2023), 0))::DECIMAL(18, 2) AS revenue_2023,
    round(coalesce(sum(net_revenue) FILTER (order_year = 2025), 0))::DECIMAL(18, 2) AS revenue_2025,
    100 * (revenue_2025 - revenue_2021)::DOUBLE / nullif(revenue_2021, 0)
        AS growth_2021_to_2025_pct,
    count(DISTINCT user_id) FILTER (order_year = 2025) AS active_customers_2025,
    rank() OVER (ORDER BY revenue_2025 DESC) AS rank_by_2025_revenue
FROM fulfillment_by_market
WHERE order_date <= '2026-08-31'
GROUP BY market
ORDER BY rank_by_2025_revenue, market
LIMIT 15
