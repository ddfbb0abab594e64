-- Builds on: model_credits
SELECT model, channel, count(*) AS customers_credited,
    sum(lifetime_net_revenue)::DECIMAL(18, 2) AS revenue_credited,
    sum(lifetime_gross_margin)::DECIMAL(18, 2) AS margin_credited,
    100 * revenue_credited::DOUBLE / nullif(sum(revenue_credited) OVER (PARTITION BY model), 0)
        AS pct_of_revenue,
    revenue_credited::DOUBLE / customers_credited AS revenue_per_customer
FROM model_credits
GROUP BY model, channel
