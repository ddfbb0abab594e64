-- Builds on: stg_events
WITH pauses AS (
    SELECT event_id, coalesce('u:' || user_id, 's:' || session_id) AS visitor, event_ts, event_type,
        event_ts - lag(event_ts) OVER (PARTITION BY visitor ORDER BY event_ts, event_id) AS pause
    FROM stg_events
    WHERE visitor IS NOT NULL
), numbered AS (
    SELECT * EXCLUDE (pause),
        1 + count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY visitor ORDER BY event_ts, event_id) AS visit_number
    FROM pauses
)
SELECT *, row_number() OVER visit AS page_number, first(event_ts) OVER visit AS visit_start_ts
FROM numbered
WINDOW visit AS (PARTITION BY visitor, visit_number ORDER BY event_ts, event_id)
