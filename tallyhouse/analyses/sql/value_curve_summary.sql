-- Builds on: customer_value_curve
SELECT month_index AS months_since_first_purchase, count(*) AS customers_observed,
    avg(cumulative_net_revenue) AS avg_cumulative_revenue,
    avg(cumulative_gross_margin) AS avg_cumulative_margin,
    quantile_disc(cumulative_gross_margin, 0.5) AS median_cumulative_margin,
    avg(cumulative_orders) AS avg_cumulative_orders,
    100 * avg_cumulative_margin / nullif(max(avg_cumulative_margin) OVER (), 0)
        AS pct_of_24_month_value,
    0.7 * avg_cumulative_margin AS max_affordable_cac
FROM customer_value_curve
WHERE is_observed
GROUP BY month_index
