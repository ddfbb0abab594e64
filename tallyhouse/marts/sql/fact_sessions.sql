-- Builds on: stg_events
WITH journeys AS (
    SELECT session_id, min(event_ts) AS began, max(event_ts) AS ended,
        first(event ORDER BY sequence_number NULLS LAST, event_id) AS arrival,
        max(user_id) AS user_id, max(funnel_step) AS max_funnel_step,
        list(coalesce(event_type, '')) AS pages
    FROM stg_events AS event
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
SELECT session_id, began::DATE AS session_date, date_trunc('month', began)::DATE AS session_month,
    began AS session_start_ts, ended AS session_end_ts,
    date_sub('second', began, ended) AS session_seconds,
    arrival.channel, arrival.channel_is_paid, arrival.browser, arrival.state, arrival.city,
    user_id, user_id IS NOT NULL AS is_signed_in, len(pages) AS event_count, max_funnel_step,
    'home' IN pages AS reached_home,
    'department' IN pages AS reached_department,
    'product' IN pages AS reached_product,
    'cart' IN pages AS reached_cart,
    'purchase' IN pages AS reached_purchase,
    'cancel' IN pages AS had_cancel_event,
    reached_purchase::BIGINT AS converted,
    len([page FOR page IN pages IF page = 'purchase']) AS items_purchased
FROM journeys
