-- Builds on: fact_sessions
SELECT session_id, session_date, session_start_ts, session_end_ts, session_seconds, channel,
    browser, user_id, event_count, max_funnel_step, reached_product, reached_cart,
    reached_purchase, items_purchased
FROM fact_sessions
