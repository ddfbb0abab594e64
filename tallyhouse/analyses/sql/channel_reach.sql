-- Builds on: stg_events
SELECT grain, date_trunc(grain, event_date)::DATE AS period_start, channel, count(*) AS events,
    count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS customers
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM stg_events)
GROUP BY ALL
