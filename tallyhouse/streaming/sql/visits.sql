-- Builds on: sessionize_events
SELECT visitor, visit_start_ts, max(event_ts) AS visit_end_ts, count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_events
FROM sessionize_events
GROUP BY ALL
