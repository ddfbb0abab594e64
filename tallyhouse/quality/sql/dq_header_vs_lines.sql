WITH headers AS (
    SELECT order_id, status, num_of_item,
        ARRAY(SELECT line.status FROM order_items line WHERE line.order_id = h.order_id) AS lines
    FROM order_headers AS h
)
FROM (VALUES
    ('line_count_mismatch', 'WATCH',
        (SELECT count(DISTINCT (order_id, num_of_item)) FROM headers
            WHERE num_of_item <> len(lines))),
    ('status_mismatch', 'WATCH',
        (SELECT count(DISTINCT (order_id, status)) FROM headers
            WHERE len(lines) > 0 AND list_contains(lines, status) IS NOT TRUE)),
    ('purchase_events_vs_items', 'INFO',
        (SELECT count(*) FILTER (event_type = 'purchase') FROM web_events)
            - (SELECT count(*) FROM order_items))
) AS results (check_name, severity, failing_rows)
