-- Builds on: stg_order_items
WITH weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, measure,
        count(*) FILTER (is_lost) AS lost_items, count(*) AS items,
        100 * lost_items / items AS rate_pct
    FROM stg_order_items, LATERAL (VALUES
        ('return_rate', is_returned, NOT is_cancelled), ('cancellation_rate', is_cancelled, true)
    ) AS measures (measure, is_lost, counts)
    WHERE counts AND order_date BETWEEN '2019-01-01' AND '2026-09-13'
    GROUP BY week_start, measure
), compared AS (
    SELECT *, (
        SELECT 100 * sum(earlier.lost_items) / sum(earlier.items) FROM weeks AS earlier
        WHERE earlier.measure = weeks.measure
            AND weeks.week_start - earlier.week_start BETWEEN 1 AND 364
    ) AS usual_pct
    FROM weeks
)
SELECT *,
    (rate_pct - usual_pct) / nullif(sqrt(usual_pct * (100 - usual_pct) / items), 0)
        AS standard_errors,
    coalesce(abs(standard_errors) > 3, false) AS is_exception
FROM compared
