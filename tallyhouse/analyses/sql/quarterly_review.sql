-- Builds on: weekly_business_review
WITH quarters AS (
    SELECT date_trunc('quarter', week_start)::DATE AS quarter_start,
        sum(COLUMNS('^net_revenue$|^gross_margin|^revenue_(from|lost)'))::DECIMAL(18, 2),
        sum(COLUMNS('^orders|^new_customers'))::BIGINT,
        avg(COLUMNS('^(pct_revenue_from_new_customers|.*_rate_pct)$')) AS "avg_\1"
    FROM weekly_business_review
    GROUP BY ALL
)
SELECT quarter_start, net_revenue, gross_margin,
    100 * gross_margin::DOUBLE / nullif(net_revenue, 0) AS margin_pct,
    orders, net_revenue::DOUBLE / nullif(orders, 0) AS avg_order_value,
    new_customers, COLUMNS('^revenue_from'),
    100 * revenue_from_returning_customers::DOUBLE / nullif(net_revenue, 0) AS returning_share_pct,
    avg_pct_revenue_from_new_customers, avg_return_rate_pct, avg_cancellation_rate_pct,
    COLUMNS('^revenue_lost'),
    100 * (net_revenue - earlier)::DOUBLE / nullif(earlier, 0) AS revenue_qoq_pct
FROM (SELECT *, lag(net_revenue) OVER (ORDER BY quarter_start) AS earlier FROM quarters)
ORDER BY quarter_start DESC
LIMIT 12
