-- Builds on: attribution_by_customer
SELECT signup_channel, first_touch_channel, count(*) AS customers,
    sum(lifetime_net_revenue)::DECIMAL(18, 2) AS net_revenue,
    100 * customers / sum(customers) OVER (PARTITION BY signup_channel) AS pct_of_signup_channel,
    100 * sum(customers) OVER (PARTITION BY first_touch_channel) / sum(customers) OVER ()
        AS pct_if_unrelated
FROM attribution_by_customer
WHERE signup_channel IS NOT NULL
GROUP BY signup_channel, first_touch_channel
