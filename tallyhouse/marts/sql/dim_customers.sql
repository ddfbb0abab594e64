-- Builds on: customer_monthly_segments, stg_users
WITH runs AS (
    SELECT *, year(month_start) * 12 + month(month_start) - 1 AS number,
        number - row_number() OVER (PARTITION BY user_id, segment ORDER BY month_start) AS run
    FROM customer_monthly_segments
), last_months AS (
    SELECT *, min(month_start) OVER spell AS valid_from, min(number) OVER spell AS first_number,
        month_start = '2026-09-01' AS is_current
    FROM runs
    WINDOW spell AS (PARTITION BY user_id, segment, run)
    QUALIFY month_start = max(month_start) OVER spell
)
SELECT user_id * 131072 + first_number AS customer_sk, user_id, segment, valid_from,
    if(is_current, DATE '9999-12-31', last_day(month_start)) AS valid_to,
    is_current,
    least(valid_to, DATE '2026-09-17') - valid_from AS days_in_segment,
    age, gender, country, market, region, city, state, latitude, longitude, signup_date,
    signup_cohort_month, signup_channel, signup_channel_is_paid,
    cum_orders AS orders_to_date, cum_net_revenue AS net_revenue_to_date,
    last_order_date, days_since_last_order,
    cum_net_revenue::DOUBLE / nullif(cum_orders, 0) AS avg_order_value_to_date
FROM last_months JOIN stg_users USING (user_id)
