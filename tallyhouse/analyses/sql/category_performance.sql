-- Builds on: stg_order_items, dim_products
WITH months AS (
    SELECT category, department, order_month, year(order_month) AS order_year,
        coalesce(sum(COLUMNS('net_revenue|gross_margin')), 0)::DECIMAL(18, 2),
        count(*) AS items_sold, count(DISTINCT user_id) AS customers
    FROM stg_order_items JOIN dim_products USING (product_id)
    WHERE is_net_sale AND order_month <= '2026-08-01'
    GROUP BY ALL
), in_context AS (
    SELECT *, sum(net_revenue) OVER (PARTITION BY order_month) AS company,
        list(net_revenue) OVER (PARTITION BY category, department ORDER BY order_month) AS past
    FROM months
)
SELECT * EXCLUDE (company, past), past[-13] AS net_revenue_same_month_last_year,
    past[-2] AS net_revenue_previous_month, list_avg(list_reverse(past)[:3]) AS revenue_3_month_avg,
    100 * net_revenue::DOUBLE / nullif(company, 0) AS pct_of_company_revenue
FROM in_context
