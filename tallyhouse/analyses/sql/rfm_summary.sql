-- Builds on: rfm_segments
SELECT rfm_segment, campaign_priority, count(*) AS customers,
    100 * customers / (SELECT count(*) FROM rfm_segments) AS pct_of_base,
    sum(monetary_value)::DECIMAL(18, 2) AS lifetime_net_revenue,
    100 * lifetime_net_revenue::DOUBLE / (SELECT nullif(sum(monetary_value), 0) FROM rfm_segments)
        AS pct_of_revenue,
    avg(monetary_value) AS avg_customer_value, avg(recency_days) AS avg_days_since_last_order,
    avg(frequency_orders) AS avg_orders,
    100 * sum(items_returned) / sum(items_shipped) AS return_rate_pct,
    sum(gross_margin)::DECIMAL(18, 2) AS lifetime_gross_margin
FROM rfm_segments
GROUP BY rfm_segment, campaign_priority
