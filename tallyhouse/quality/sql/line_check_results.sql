SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS order_month, checks.*
FROM order_items, LATERAL (VALUES
    ('shipped_before_ordered', 'BLOCKER', shipped_at < created_at),
    ('delivered_before_shipped', 'BLOCKER', delivered_at < shipped_at),
    ('future_items', 'BLOCKER', created_at > '2026-09-17 23:59:59+00'),
    ('price_not_positive', 'BLOCKER', sale_price <= 0),
    ('returned_before_delivered', 'WATCH', returned_at < delivered_at),
    ('returned_without_date', 'WATCH', status = 'Returned' AND returned_at IS NULL),
    ('return_date_without_status', 'WATCH', status <> 'Returned' AND returned_at IS NOT NULL),
    ('cancelled_but_shipped', 'WATCH', status = 'Cancelled' AND shipped_at IS NOT NULL)
) AS checks (check_name, severity, failed)
