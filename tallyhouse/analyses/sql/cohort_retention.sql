-- Builds on: stg_order_items
WITH sales AS (
    SELECT user_id, order_month, coalesce(sale_price, 0) AS paid,
        min(order_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM stg_order_items
    WHERE is_net_sale AND user_id IS NOT NULL AND order_date < '2026-09-01'
), in_cohort AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_month) AS cohort_customers,
        sum(paid) OVER (PARTITION BY cohort_month ORDER BY order_month) AS paid_so_far
    FROM sales
)
SELECT cohort_month, year(cohort_month) AS cohort_year, cohort_customers,
    date_diff('month', cohort_month, order_month) AS months_since_first_purchase,
    count(DISTINCT user_id) AS active_customers,
    100 * active_customers / cohort_customers AS retention_pct,
    sum(paid)::DECIMAL(18, 2) AS net_revenue,
    net_revenue::DOUBLE / cohort_customers AS revenue_per_cohort_customer,
    paid_so_far::DOUBLE / cohort_customers AS cumulative_revenue_per_customer
FROM in_cohort
GROUP BY cohort_month, order_month, cohort_customers, paid_so_far
