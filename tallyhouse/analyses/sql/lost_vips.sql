-- Builds on: dim_customers
SELECT user_id, now.market, now.segment, now.net_revenue_to_date, now.last_order_date,
    max(vip.valid_to) AS vip_until,
    count(*) AS vip_spells,
    sum(date_diff('month', vip.valid_from, vip.valid_to) + 1)::BIGINT AS months_as_vip
FROM dim_customers AS now JOIN dim_customers AS vip USING (user_id)
WHERE now.is_current AND now.segment <> 'VIP' AND vip.segment = 'VIP'
GROUP BY ALL
