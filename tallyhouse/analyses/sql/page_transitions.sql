-- Builds on: sessionize_events
WITH pages AS (
    SELECT *,
        if(event_type IN ('home', 'department', 'product', 'cart', 'purchase', 'cancel'),
            event_type, 'other') AS page
    FROM sessionize_events
), moves AS (
    SELECT page AS from_page, lead(page, 1, 'exit') OVER visit AS to_page,
        date_sub('second', event_ts, lead(event_ts) OVER visit) AS seconds
    FROM pages
    WINDOW visit AS (PARTITION BY visitor, visit_number ORDER BY page_number)
    UNION ALL
    SELECT 'entry', page, NULL FROM pages WHERE page_number = 1
)
SELECT from_page, to_page, count(*) AS moves, quantile_disc(seconds, 0.5) AS median_seconds,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS pct_of_from_page
FROM moves
GROUP BY from_page, to_page
