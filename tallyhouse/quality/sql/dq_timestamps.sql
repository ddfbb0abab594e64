-- Builds on: line_check_results
SELECT check_name, severity, count(*) FILTER (failed) AS failing_rows
FROM line_check_results
WHERE check_name <> 'price_not_positive'
GROUP BY ALL
UNION SELECT 'future_items_without_order', 'INFO', count(*)
    FROM order_items ANTI JOIN order_headers USING (order_id)
    WHERE created_at > '2026-09-17 23:59:59+00'
UNION SELECT 'sold_before_stocked', 'WATCH', count(*) FILTER (sold_at < created_at)
    FROM inventory_items
UNION SELECT 'future_events', 'BLOCKER', count(*) FILTER (created_at > '2026-09-17 23:59:59+00')
    FROM web_events
