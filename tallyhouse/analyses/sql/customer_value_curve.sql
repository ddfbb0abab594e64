-- Builds on: stg_order_items
WITH sales AS (
    SELECT *, min(order_month) OVER (PARTITION BY user_id) AS cohort_month,
        date_diff('month', cohort_month, order_month) AS bought_in
    FROM stg_order_items
    WHERE is_net_sale AND user_id IS NOT NULL
)
SELECT user_id, cohort_month, year(cohort_month) AS cohort_year, month_index,
    (cohort_month + to_months(month_index))::DATE AS tenure_month,
    count(DISTINCT order_id) FILTER (bought_in = month_index) AS orders_in_month,
    coalesce(sum(net_revenue) FILTER (bought_in = month_index), 0)::DECIMAL(18, 2)
        AS net_revenue_in_month,
    coalesce(sum(gross_margin) FILTER (bought_in = month_index), 0)::DECIMAL(18, 2)
        AS gross_margin_in_month,
    coalesce(sum(net_revenue) FILTER (bought_in <= month_index), 0)::DECIMAL(18, 2)
        AS cumulative_net_revenue,
    coalesce(sum(gross_margin) FILTER (bought_in <= month_index), 0)::DECIMAL(18, 2)
        AS cumulative_gross_margin,
    count(DISTINCT (order_id, bought_in)) FILTER (bought_in <= month_index AND order_id IS NOT NULL)
        AS cumulative_orders,
    tenure_month <= '2026-08-01' AS is_observed
FROM (SELECT *, unnest(range(24)) AS month_index FROM sales)
GROUP BY user_id, cohort_month, month_index
