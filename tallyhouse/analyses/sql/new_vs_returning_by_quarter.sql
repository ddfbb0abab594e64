-- Builds on: weekly_business_review
SELECT date_trunc('quarter', week_start)::DATE AS quarter_start,
    sum(COLUMNS('^revenue_from'))::DECIMAL(18, 2),
    100 * sum(revenue_from_returning_customers)::DOUBLE / nullif(sum(net_revenue), 0)
        AS returning_share_pct
FROM weekly_business_review
GROUP BY ALL
