SELECT DISTINCT id AS event_id, user_id, session_id, sequence_number,
    created_at AT TIME ZONE 'UTC' AS event_ts,
    event_ts::DATE AS event_date,
    date_trunc('month', event_ts)::DATE AS event_month,
    event_type,
    list_position(['home', 'department', 'product', 'cart', 'purchase', 'cancel'], event_type)
        ::BIGINT AS funnel_step,
    CASE traffic_source
        WHEN 'Adwords' THEN 'Paid Search' WHEN 'Organic' THEN 'Organic'
        WHEN 'Facebook' THEN 'Paid Social' WHEN 'Email' THEN 'Email'
        WHEN 'YouTube' THEN 'Display & Video' ELSE 'Unknown'
    END AS channel,
    (traffic_source IN ('Adwords', 'Facebook', 'YouTube')) IS TRUE AS channel_is_paid,
    browser, city, state, postal_code, uri,
    user_id IS NOT NULL AS is_signed_in
FROM web_events
WHERE event_ts <= '2026-09-17 23:59:59'
