-- Builds on: fact_sessions
SELECT session_id, session_date, session_month, channel, channel_is_paid, browser, is_signed_in,
    user_id, event_count, session_seconds, COLUMNS('^reached|^had'), items_purchased,
    CASE
        WHEN reached_purchase THEN 5
        WHEN reached_cart THEN 4
        WHEN reached_product THEN 3
        WHEN reached_department THEN 2
        ELSE 1
    END::BIGINT AS deepest_step,
    CASE deepest_step
        WHEN 1 THEN '1. Left from the landing page'
        WHEN 2 THEN '2. Left after browsing a department'
        WHEN 3 THEN '3. Left after viewing a product'
        WHEN 4 THEN '4. Abandoned at cart'
        WHEN 5 THEN '5. Purchased'
    END AS where_they_left
FROM fact_sessions
