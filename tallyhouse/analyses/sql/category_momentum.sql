-- Builds on: category_performance
SELECT order_month, category, department, net_revenue,
    net_revenue_same_month_last_year AS same_month_last_year,
    100 * (net_revenue - same_month_last_year)::DOUBLE / nullif(same_month_last_year, 0)
        AS yoy_growth_pct,
    revenue_3_month_avg, pct_of_company_revenue, items_sold
FROM (
    SELECT *, sum(net_revenue) OVER (PARTITION BY category, department) AS lifetime
    FROM category_performance
)
QUALIFY dense_rank() OVER (ORDER BY lifetime DESC, category, department) <= 10
    AND order_month >= '2025-10-01'
