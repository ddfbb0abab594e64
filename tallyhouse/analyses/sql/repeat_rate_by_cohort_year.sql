-- Builds on: stg_order_items
WITH sales AS (
    FROM stg_order_items WHERE is_net_sale AND user_id IS NOT NULL AND order_id IS NOT NULL
), diaries AS (
    SELECT user_id, list(day ORDER BY day) AS days
    FROM (SELECT user_id, min(order_date) AS day FROM sales GROUP BY user_id, order_id)
    GROUP BY user_id
), buyers AS (
    SELECT year(days[1]) AS cohort_year, DATE '2026-08-31' - days[1] AS watched,
        days[2] - days[1] AS gap,
        coalesce(sum(net_revenue) FILTER (order_date <= days[1] + 365), 0) AS revenue
    FROM diaries JOIN sales USING (user_id)
    GROUP BY user_id, days
)
SELECT cohort_year, count(*) AS customers_acquired,
    count(*) FILTER (watched >= 365) AS customers_with_full_year,
    avg(if(gap <= 90, 100, 0)) FILTER (watched >= 90) AS repeat_by_month_3_pct,
    avg(if(gap <= 180, 100, 0)) FILTER (watched >= 180) AS repeat_by_month_6_pct,
    avg(if(gap <= 365, 100, 0)) FILTER (watched >= 365) AS repeat_by_month_12_pct,
    avg(revenue) FILTER (watched >= 365) AS revenue_per_customer_first_12m,
    quantile_disc(gap, 0.5) FILTER (watched >= 365 AND gap <= 365) AS median_days_to_second_order
FROM buyers
GROUP BY cohort_year
