-- Builds on: model_credits, attribution_by_customer
WITH credit AS (
    SELECT channel,
        coalesce(sum(lifetime_net_revenue) FILTER (model = 'First touch'), 0) AS opened,
        coalesce(sum(lifetime_net_revenue) FILTER (model = 'Last touch'), 0) AS closed
    FROM model_credits
    WHERE model <> 'Signup record'
    GROUP BY channel
)
SELECT channel, opened::DECIMAL(18, 2) AS first_touch_revenue,
    closed::DECIMAL(18, 2) AS last_touch_revenue,
    (closed - opened)::DECIMAL(18, 2) AS credit_gained_by_last_touch,
    100 * (closed - opened)::DOUBLE / nullif(opened, 0) AS pct_difference,
    if(opened = 0 OR abs(closed - opened) <= 0.15 * abs(opened), 'Balanced',
        if(pct_difference > 0, 'Closer', 'Introducer')) AS channel_role,
    (SELECT avg(100 * models_disagree::INT) FROM attribution_by_customer)
        AS pct_of_customers_where_models_disagree,
    (SELECT avg(sessions_before_purchase) FROM attribution_by_customer)
        AS avg_sessions_before_first_purchase
FROM credit
