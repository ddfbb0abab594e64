-- Builds on: stg_events, fact_sessions
WITH paths AS (
    SELECT session_id,
        string_agg(funnel_step::VARCHAR, '' ORDER BY sequence_number NULLS LAST, event_id) AS path
    FROM stg_events
    GROUP BY session_id
)
SELECT session_month, channel, count(*) AS sessions, count(*) FILTER (path LIKE '%3%') AS viewed,
    count(*) FILTER (path LIKE '%3%4%') AS carted,
    count(*) FILTER (path LIKE '%3%4%5%') AS purchased,
    100 * carted / nullif(viewed, 0) AS product_to_cart_pct,
    100 * purchased / nullif(carted, 0) AS cart_to_purchase_pct
FROM fact_sessions JOIN paths USING (session_id)
GROUP BY session_month, channel
